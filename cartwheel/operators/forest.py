"""A forest of projection trees, the index for approximate neighbour search.

A tree halves the vectors again and again, each time at the median along the line between two
of them, until few enough are left.  Vectors that end in one leaf are close in many
directions at once, however many vectors there are, and what one tree separates another keeps
together.

The top of each tree is fitted on a small sample and cuts the vectors into cells of bounded
size.  The rest of the tree is grown inside each cell, one task for a cell of a tree.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.topk import best_columns, pairwise_scores

# Python workers need not have this package installed: tree code is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = 100_000      # vectors whose part of a tree is grown in one task, about
CELL_SAMPLE = 64    # sampled vectors for each cell


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 1)


def _project(vectors: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Places along a line.  Equal vectors get equal places, which a matrix product can't promise."""
    return (vectors * lines).sum(axis=1)


def _line(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The direction from one random vector to another, or any if they are equal."""
    line = np.subtract(*vectors[rng.integers(0, len(vectors), 2)])
    return line if line.any() else rng.normal(size=vectors.shape[1])


def fit_top(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Lines and medians of the first ``depth`` levels.  Node i has the children 2i and 2i + 1."""
    lines, medians = np.zeros((1 << depth, sample.shape[1])), np.zeros(1 << depth)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        lines[node] = _line(part, rng)
        at = _project(part, lines[node])
        order = np.argsort(at, kind="stable")
        half = len(part) // 2
        medians[node] = at[order[half]]
        # a part too small to halve is used on both sides
        parts[2 * node], parts[2 * node + 1] = part[order[:max(half, 1)]], part[order[half:]]
    return lines, medians


def find_cells(ids: np.ndarray, vectors: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each vector.  Vectors on a median are dealt to both sides by their ids, so a
    vector that very many products share does not fill one cell."""
    lines, medians = top
    node = np.ones(len(ids), np.int64)
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for level in range(len(medians).bit_length() - 1):
        at, median = _project(vectors, lines[node]), medians[node]
        coin = (mixed >> np.uint64(63 - level) & np.uint64(1)).astype(bool)
        node = 2 * node + ((at > median) | (at == median) & coin)
    return node


def find_leaves(vectors: np.ndarray, cell: int, size: int, rng: np.random.Generator) -> np.ndarray:
    """The leaf of each vector of a cell: halves of halves, down to ``size`` vectors or fewer."""
    leaves = np.empty(len(vectors), np.int64)
    todo = [(cell, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= size:
            leaves[rows] = node
            continue
        part = vectors[rows]
        order = np.argsort(_project(part, _line(part, rng)), kind="stable")
        half = len(rows) // 2
        todo += [(2 * node, rows[order[:half]]), (2 * node + 1, rows[order[half:]])]
    return leaves


def grow_forest(vectors: DataFrame, trees: int, leaf_size: int, seed: int, visit: Callable,
                schema: str, cell_size: int = CELL) -> DataFrame:
    """Apply ``visit(tree, leaves, ids, vectors, wanted)`` to every cell of every tree.

    ``vectors`` needs ``product_id``, ``vector`` and ``wanted``, a flag that is passed on.
    ``visit`` gets whole arrays and returns an Arrow table of the given schema.  The trees depend
    on the seed and the vectors alone, not on how these are stored.
    """
    total = vectors.count()
    depth = ceil(log2(max(total / cell_size, 1)))
    tops = [(np.zeros((1, 1)), np.zeros(1))] * trees
    if depth:
        share = F.pmod(F.xxhash64("product_id", F.lit(seed)), F.lit(total))
        sample = vectors.filter(share < (CELL_SAMPLE << depth)).orderBy("product_id").select("vector").toArrow()
        tops = [fit_top(_matrix(sample.column(0)), depth, np.random.default_rng([seed, tree]))
                for tree in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(tops)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch.column("product_id").to_numpy(), _matrix(batch.column("vector"))
            for tree, top in enumerate(shared.value):
                cells = find_cells(ids, matrix, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), tree, np.int32)), pa.array(cells), *batch.columns],
                    ["tree", "cell", *batch.schema.names])

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        tree, cell = (x.as_py() for x in key)
        rows = rows.sort_by("product_id")
        matrix = _matrix(rows.column("vector"))
        leaves = find_leaves(matrix, cell, leaf_size, np.random.default_rng([seed, tree, cell]))
        return visit(tree, leaves, rows.column("product_id").to_numpy(), matrix,
                     rows.column("wanted").to_numpy())
    return (vectors.select("product_id", "vector", "wanted")
            .mapInArrow(place, "tree int, cell long, product_id long, vector array<double>, wanted boolean")
            .groupBy("tree", "cell").applyInArrow(grow, schema))


def forest_leaves(vectors: DataFrame, trees: int, leaf_size: int, seed: int,
                  cell_size: int = CELL) -> DataFrame:
    """``product_id``, ``table`` (the tree) and ``bucket`` (its leaf) for every vector and tree."""
    def visit(tree: int, leaves: np.ndarray, ids: np.ndarray, *_: np.ndarray) -> pa.Table:
        return pa.table({"product_id": ids, "table": np.full(len(ids), tree, np.int32), "bucket": leaves})
    return grow_forest(vectors.withColumn("wanted", F.lit(False)), trees, leaf_size, seed, visit,
                       "product_id long, table int, bucket long", cell_size)


def forest_neighbours(vectors: DataFrame, k: int, trees: int, leaf_size: int, seed: int,
                      cell_size: int = CELL) -> DataFrame:
    """For every wanted vector, the k nearest in its leaf of each tree, by Euclidean distance.

    Returns ``anchor_id, product_id, distance``; a pair comes once for each tree that finds it.
    """
    def visit(tree: int, leaves: np.ndarray, ids: np.ndarray, matrix: np.ndarray,
              wanted: np.ndarray) -> pa.Table:
        found = [(ids[:0], ids[:0], np.empty(0))]
        order = np.argsort(leaves, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            anchors = rows[wanted[rows]]
            if len(anchors):
                distances = pairwise_scores(matrix[anchors], matrix[rows], "euclidean")
                for i, near in best_columns(distances, ids[rows], k, largest=False):
                    found.append((np.full(len(near), ids[anchors[i]]), ids[rows[near]], distances[i, near]))
        return pa.table(dict(zip(["anchor_id", "product_id", "distance"], map(np.concatenate, zip(*found)))))
    return grow_forest(vectors, trees, leaf_size, seed, visit,
                       "anchor_id long, product_id long, distance double", cell_size)
