"""Exact copies of documents, found by sorting their contents.

Texts that differ only in white space are copies.  A sample of the texts gives splitters,
which cut the order of all texts into ranges of about equal size.  Each range is sorted on its
own, spilling to disk as it needs.  Copies then stand next to each other, and comparing whole
neighbours is enough to find them.

A text that a third of all documents share would fill one range.  So the copies in each batch
of rows are first reduced to one, and the result is joined back to the rows batch by batch.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from math import ceil
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import Scratch

SPACES = " \t\n\v\f\r"
RANGE_BYTES = 128 << 20  # size of a range that a task sorts
SAMPLE = 20              # sampled texts for each range


def _splitters(docs: DataFrame, ranges: int, rows: int) -> list[bytes]:
    """Where to cut the order of normalised texts, from a sample of ``SAMPLE * ranges`` rows.

    A splitter is no longer than it must be to stand between two texts of the sample.
    """
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [after[:len(commonprefix([before, after])) + 1] for before, after in
                    zip(batch.column("before").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.binary())], ["cut"])
    sample = (docs.sample(min(1.0, SAMPLE * ranges / max(rows, 1)), seed=1)
              .select(F.translate("text", SPACES, "").cast("binary").alias("text")).distinct())
    order = Window.orderBy("text")  # the sample alone is sorted in one task
    cuts = (sample.select("text", F.lag("text").over(order).alias("before"),
                          F.row_number().over(order).alias("place"))
            .filter((F.col("place") % SAMPLE == 0) & F.col("before").isNotNull())
            .select("before", "text").mapInArrow(shorten, "cut binary"))
    return sorted(row.cut for row in cuts.collect())


def _best(rows: list[tuple]) -> int:
    """Of ``(chars, doc_id)`` rows, the place of the one that stays."""
    def order(i: int) -> tuple:
        chars, doc_id = rows[i][:2]
        return (-chars, doc_id is None, 0 if doc_id is None else doc_id, i)
    return min(range(len(rows)), key=order)


def _reduce(docs: DataFrame, cuts: list[bytes]) -> DataFrame:
    """One row per document, with the copies inside a batch sharing a ``run``.

    The row of a run that would stay has ``lead`` set.  It alone carries the normalised text,
    the range that the text belongs to and the number of rows in the run.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, chars = batch.column("doc_id").to_pylist(), batch.column("chars").to_pylist()
            found: dict[bytes, list[int]] = {}
            for i, text in enumerate(batch.column("text").to_pylist()):
                found.setdefault(text.translate(None, SPACES.encode()), []).append(i)
            out = [None] * len(ids)
            for text, places in found.items():
                digest = sha256(text).hexdigest()
                lead = places[_best([(chars[i], ids[i]) for i in places])]
                for i in places:
                    out[i] = (number, digest, False, None, None, None)
                out[lead] = (number, digest, True, text, bisect_right(shared.value, text), len(places))
                number += 1
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.string(), pa.bool_(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("chars"), *map(pa.array, columns, types)],
                ["doc_id", "chars", "run", "text_sha256", "lead", "text", "range", "rows"])
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.length(text).alias("chars"), text.cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, chars int, run long, text_sha256 string, "
             "lead boolean, text binary, range int, rows long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs in the order of their texts, the row that stays for each run."""
    last, group = None, []  # a text, and (chars, doc_id, run, rows) of its runs

    def closed() -> Iterator[tuple]:
        if group:
            _, keep_id, kept_run, _ = group[_best(group)]
            size = sum(rows for *_, rows in group)
            for *_, run, _ in group:
                yield run, kept_run, keep_id, size

    def table(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), ids, pa.int64()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), types)),
                                          ["run", "kept_run", "keep_id", "group_size"])
    for batch in batches:
        ids, found = batch.schema.field("doc_id").type, []
        rows = zip(*(batch.column(c).to_pylist() for c in ("chars", "doc_id", "run", "rows")))
        for text, row in zip(batch.column("text").to_pylist(), rows):
            if text != last:
                found += closed()
                last, group = text, []
            group.append(row)
        if found:
            yield table(found)
    if group:
        yield table(list(closed()))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space, and pick one of each.

    Of each group the longest original text stays (in characters), then the smallest
    ``doc_id``.  Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id of the row
    that stays), ``group_size`` (rows of the group), ``kept`` and ``text_sha256`` (of the text
    without white space).  A NULL text counts as empty.  Repeated rows are copies like any
    others, so exactly one row of a group is kept.  A row without an id stays only if no equally
    long copy has one.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "copies")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil((size or 0) / RANGE_BYTES))
    cuts = _splitters(docs.select("text").na.fill(""), ranges, rows)
    runs = scratch.keep(_reduce(docs, cuts))
    groups = (runs.filter("lead").select("range", "text", "chars", "doc_id", "run", "rows")
              .repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("text")
              .mapInArrow(_compare, f"run long, kept_run long, keep_id {dict(docs.dtypes)['doc_id']}, "
                                    "group_size long"))
    return (runs.select("doc_id", "run", "lead", "text_sha256").join(groups, "run")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("lead") & (F.col("run") == F.col("kept_run"))).alias("kept"), "text_sha256"))
