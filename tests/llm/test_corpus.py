"""Operators that compare documents, against brute force over small tables."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest

from cartwheel.llm.backoff import score_documents
from cartwheel.llm.decontamination import contained_items
from cartwheel.llm.graph import components as linked_nodes
from cartwheel.llm.overlap import overlap_components
from cartwheel.llm.tables import Scratch
from cartwheel.llm.text import shingles, words
from tests.conftest import data_dir


def components(rows, width, percent):
    """Smallest reachable id and set size of each row, comparing all pairs."""
    sets = [(i, set(shingles(text, width).tolist())) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


@pytest.mark.parametrize("folder, width, percent", [("odd", 4, 85), ("sf0.01", 5, 80)])
def test_overlap_components(spark, folder, width, percent):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = [tuple(r) for r in overlap_components(docs, width, percent).collect()]
    assert len(got) == len(rows) and set(got) == components(rows, width, percent)


def test_overlap_of_near_copies_and_odd_rows(spark):
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join("new%d" % i if k == 5 * i % 120 else w for k, w in enumerate(base)))
            for i in range(30)]
    rows += [(40, None), (41, ""), (42, " \n"), (43, "One two"), (44, "one\ttwo"), (45, "two one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "n")
    got = {tuple(r) for r in overlap_components(docs).collect()}
    assert got == components(rows, 4, 85)
    assert overlap_components(docs.limit(0)).count() == 0


def test_lists_of_rare_ngrams_are_not_copied_for_each_ngram(spark, monkeypatch):
    plans, keep = [], Scratch.keep

    def kept(self, df, *options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df, *options)
    monkeypatch.setattr(Scratch, "keep", kept)
    base = " ".join(f"w{i}" for i in range(120))
    docs = spark.createDataFrame([(i, f"{base} {i}") for i in range(5)], "doc_id long, text string")
    assert {r.component_id for r in overlap_components(docs).collect()} == {0}
    exploded = re.findall(r"Generate explode\((rare#\d+)\), \[([^]]*)\]", "\n".join(plans))
    assert exploded and not any(rare in carried for rare, carried in exploded)


def test_linked_nodes_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(30, 45)]
    links += [(60, 61), (61, 62), (62, 60), (60, 61), (70, 70)]
    found = linked_nodes(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    expected = {(i, 0) for i in range(21)} | {(i, 30) for i in [*range(30, 45), 50]}
    assert sorted(map(tuple, found.collect())) == sorted(expected | {(60, 60), (61, 60), (62, 60)})


def test_contained_items(spark):
    item = " ".join(f"q{i}" for i in range(30))
    cut = " ".join(f"q{i}" for i in range(3, 30))     # 23 of 26 n-grams
    half = " ".join(f"q{i}" for i in range(15))       # 11 of 26
    long = " ".join(f"z{i}" for i in range(5000))
    docs = spark.createDataFrame(
        [(1, f"{long} ({item.upper()}). {long}"), (2, f"{long} {cut}"), (3, half), (4, None), (5, ""),
         (None, item), (1, f"{long} ({item.upper()}). {long}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.common) for r in contained_items(docs, items).collect()}
    assert got == {(1, 7, 26), (2, 7, 23)}
    assert contained_items(docs.limit(0), items).count() == 0
    assert contained_items(docs, items.limit(0)).count() == 0


def test_backoff_scores(spark):
    texts = ["a b c a b", "a b c d", "d d d a", "x y", "one", "", None, "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = [words(t) for t in texts]
    single, pairs = Counter(), Counter()
    for w in every:
        single.update(w)
        pairs.update(zip(w, w[1:]))
    total = sum(single.values())
    for row in score_documents(docs).collect():
        w = every[row.doc_id]
        own, own_pairs = Counter(w), Counter(zip(w, w[1:]))
        want = 0.0
        for u, v in zip(w, w[1:]):
            rest = pairs[u, v] - own_pairs[u, v]
            others = max(single[v] - own[v], 1)
            want += (math.log(rest / max(single[u] - own[u], 1)) if rest else
                     math.log(0.4 * others / (total - len(w))))
        assert row.n_pairs == max(len(w) - 1, 0)
        assert row.score is None if len(w) < 2 else math.isclose(row.score, want / (len(w) - 1), rel_tol=1e-5)
    assert score_documents(docs.limit(0)).count() == 0


def test_backoff_counts_every_word_on_its_own(spark):
    # every word stands in two documents, next to other words in each
    size, width = 300_000, 1000
    rows = [" ".join(f"w{i}" for i in range(k, k + width)) for k in range(0, size, width)]
    rows += [" ".join(f"w{i}" for i in range(k, size, size // width)) for k in range(size // width)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    want = math.log(0.4 / (2 * size - width))
    assert all(math.isclose(r.score, want, rel_tol=1e-5) for r in score_documents(docs).collect())
