"""Stupid-backoff scores of documents against the n-gram counts of all the others.

A word w after u scores count(u w) / count(u), or 0.4 x count(w) / words if no other document
has the pair.  A document's own counts are left out; else every text would know itself.

Counts are exact.  Those of words and of pairs are partitioned by hash, as both tables grow with
the corpus.  Documents travel in chunks.  Each chunk first asks the partitions for the counts of its
words and meets the answers together with its texts.  Then it sends the distinct pairs of each
document to the partitions, where they are counted; the partial sums go back in one array for
each chunk and are added up per document.  The few words and pairs so frequent that they would
fill a partition, or be asked for by every chunk, are counted beforehand and never shuffled.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import chain, word_hashes, words

BACKOFF = 0.4
PARTITION_PAIRS = 1_500_000
SAMPLE_ROWS = 10_000   # rows searched for frequent words and pairs; a choice of route, not of result
# By length: in how many of these rows a word or pair is frequent, and how many are kept at most.
FREQUENT = {1: (3, 100_000), 2: (20, 20_000)}
SLICE_CHARS = 4 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Keys, texts and word hashes of some documents at a time, bounded by their length."""
    keys, texts, found, size = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            keys.append(key.as_py())
            texts.append(text.as_py())
            found.append(word_hashes(texts[-1]))
            size += 8 * len(found[-1])
            if size > SLICE_CHARS:
                yield keys, texts, found
                keys, texts, found, size = [], [], [], 0
    if keys:
        yield keys, texts, found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    """Slices with a number that no other task uses."""
    return enumerate(_slices(batches), TaskContext.get().partitionId() << 32)


def _frequent(docs: DataFrame, share: float, width: int) -> np.ndarray:
    """Hashes of the words or pairs that lead a bounded sample of rows, sorted."""
    least, most = FREQUENT[width]

    def count(batches):
        grams = [np.unique(chain(h, 2) if width == 2 else h)
                 for _, _, found in _slices(batches) for h in found if len(h) >= width]
        if grams:
            gram, rows = np.unique(np.concatenate(grams), return_counts=True)
            top = np.argsort(-rows, kind="stable")[:most]
            yield pa.RecordBatch.from_arrays([pa.array(gram[top].view(np.int64)), pa.array(rows[top])],
                                             ["gram", "rows"])
    rows = (docs.sample(share, seed=1).mapInArrow(count, "gram long, rows long")
            .groupBy("gram").agg(F.sum("rows").alias("rows"))
            .filter(F.col("rows") >= least).orderBy(F.desc("rows")).limit(most))
    return np.sort(rows.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def _frequent_counts(docs: DataFrame, single: np.ndarray, pairs: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, int]:
    """Counts over all rows: each frequent word, each frequent pair, and all words together."""
    size = len(single) + len(pairs) + 1

    def count(batches):
        total = np.zeros(size, np.int64)
        for _, _, found in _slices(batches):
            every = np.concatenate(found)
            at, known = _lookup(every, single)
            total += np.bincount(at[known], minlength=size)
            total[-1] += len(every)
            for h in found if len(pairs) else []:
                if len(h) > 1:
                    at, known = _lookup(chain(h, 2), pairs)
                    np.add.at(total, len(single) + at[known], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "count"])
    rows = (docs.mapInArrow(count, "place long, count long").groupBy("place")
            .agg(F.sum("count").alias("count")).toPandas())  # as many rows as FREQUENT allows, and one
    total = np.zeros(size, np.int64)
    total[rows["place"].to_numpy(np.int64)] = rows["count"]
    return total[:len(single)], total[len(single):-1], int(total[-1])


def _lookup(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _deal(values: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each partition that some of the hashes belong to, with their places."""
    part = (values % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    return zip(used.tolist(), np.split(order, starts[1:]))


def _document(hashes, counts, total, frequent, frequent_counts):
    """A document's pairs that must be counted, and what is known of its score already.

    ``counts`` has the count of each word in all documents.  Each pair has its own count in the
    document and its value if no other document has it.
    """
    _, inverse, own_words = np.unique(hashes, return_inverse=True, return_counts=True)
    others = np.maximum(counts - own_words[inverse], 1)
    before, after = np.log(others[:-1]), np.log(others[1:] / max(total - len(hashes), 1))
    pair, first, own = np.unique(chain(hashes, 2), return_index=True, return_counts=True)
    score = -(own * before[first]).sum()
    unseen = np.log(BACKOFF) + after[first] + before[first]
    at, known = _lookup(pair, frequent)
    rest = frequent_counts[at[known]] - own[known]
    score += (own[known] * np.where(rest > 0, np.log(np.maximum(rest, 1)), unseen[known])).sum()
    return pair[~known], own[~known], unseen[~known], score


def score_documents(docs: DataFrame) -> DataFrame:
    """The mean log score of each document's words under the counts of all other documents.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row: ``doc_id``, ``n_pairs``
    (pairs of neighbouring words) and ``score`` (natural log, mostly below 0; higher is more
    like the corpus).  A text with fewer than two words, or NULL, has 0 pairs and a NULL score.
    Repeated rows count as documents of their own and score alike.  ``docs`` should be a stored
    table: a task that is repeated after a loss must find its rows in the same order.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = docs.select("key", "text").filter("text IS NOT NULL")
    share = min(1.0, SAMPLE_ROWS / max(texts.count(), 1))
    single, frequent = (_frequent(texts, share, width) for width in (1, 2))
    single_counts, frequent_counts, total = _frequent_counts(texts, single, frequent)
    parts = max(total // PARTITION_PAIRS + 1, 8)
    word_parts = max((total - int(single_counts.sum())) // PARTITION_PAIRS + 1, 8)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((single, single_counts, frequent, frequent_counts))

    def ask(batches):
        for chunk, (_, _, found) in _chunks(batches):
            word, own = np.unique(np.concatenate(found), return_counts=True)
            rare = ~_lookup(word, shared.value[0])[1]
            word, own = word[rare], own[rare].astype(np.int32)
            out = [(part, chunk, word[mine].tobytes(), own[mine].tobytes())
                   for part, mine in _deal(word, word_parts)] if len(word) else []
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("part", "chunk", "word", "count"), row)) for row in out],
                pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("word", pa.binary()),
                           ("count", pa.binary())]))

    def count_words(group: pd.DataFrame) -> pd.DataFrame:
        word = np.frombuffer(b"".join(group["word"]), np.uint64)
        own = np.frombuffer(b"".join(group["count"]), np.int32)
        _, inverse = np.unique(word, return_inverse=True)
        count = np.bincount(inverse, own).astype(np.int64)[inverse]
        ends = np.cumsum([len(x) // 8 for x in group["word"]])[:-1]
        # in the order of the words, which the chunk knows
        return group[["chunk", "part"]].assign(count=[x.tobytes() for x in np.split(count, ends)])

    def pack(batches):
        for chunk, (keys, texts, _) in _chunks(batches):
            lines = b"\n".join(b" ".join(words(text)) for text in texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([np.array(keys, np.int64).tobytes()]),
                 pa.array([bz2.compress(lines)])], ["chunk", "keys", "texts"])

    def deal(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        single, single_counts, frequent, frequent_counts = shared.value
        chunk, keys, texts = packed[["chunk", "keys", "texts"]].iloc[0]
        found = [word_hashes(line.decode()) for line in bz2.decompress(texts).split(b"\n")]
        every = np.concatenate(found)
        word, inverse = np.unique(every, return_inverse=True)
        at, known = _lookup(word, single)
        count = np.zeros(len(word), np.int64)
        count[known] = single_counts[at[known]]
        rare = np.flatnonzero(~known)
        answer = dict(zip(answers["part"], answers["count"]))
        for part, mine in _deal(word[rare], word_parts) if len(rare) else []:
            count[rare[mine]] = np.frombuffer(answer[part], np.int64)
        counts = np.split(count[inverse], np.cumsum([len(h) for h in found])[:-1])
        long = [i for i, h in enumerate(found) if len(h) > 1]
        if not long:
            return pd.DataFrame()
        made = [_document(found[i], counts[i], total, frequent, frequent_counts) for i in long]
        keys = np.frombuffer(keys, np.int64)[long]
        row = np.repeat(np.arange(len(made), dtype=np.int32), [len(m[0]) for m in made])
        pair, own, unseen = (np.concatenate([m[i] for m in made]) for i in range(3))
        dealt = dict(_deal(pair, parts))
        # one part also carries the keys, with what is known already
        whole = int(keys[0]) % parts
        dealt.setdefault(whole, np.empty(0, np.int64))
        known = np.array([m[3] for m in made])
        return pd.DataFrame(
            [(part, chunk, keys.tobytes() if part == whole else b"",
              known.tobytes() if part == whole else b"", row[mine].tobytes(),
              pair[mine].tobytes(), own[mine].astype(np.int32).tobytes(),
              unseen[mine].astype(np.float32).tobytes()) for part, mine in dealt.items()],
            columns=["part", "chunk", "keys", "known", "row", "pair", "own", "unseen"])

    def join_counts(group: pd.DataFrame) -> pd.DataFrame:
        pair, own, unseen = (np.concatenate([np.frombuffer(x, t) for x in group[c]]) for c, t in
                             (("pair", np.uint64), ("own", np.int32), ("unseen", np.float32)))
        _, inverse = np.unique(pair, return_inverse=True)
        rest = np.bincount(inverse, own)[inverse] - own if len(pair) else own
        value = own * np.where(rest > 0, np.log(np.maximum(rest, 1)), unseen)
        rows, sums, at = [], [], 0
        for row in group["row"]:
            row, inverse = np.unique(np.frombuffer(row, np.int32), return_inverse=True)
            here = value[at:at + len(inverse)]
            rows.append(row.tobytes())
            sums.append(np.bincount(inverse, here, len(row)).astype(np.float32).tobytes())
            at += len(inverse)
        return group[["chunk", "keys", "known"]].assign(row=rows, sums=sums)

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), np.int64)
        row = np.frombuffer(b"".join(group["row"]), np.int32)
        sums = np.frombuffer(b"".join(group["sums"]), np.float32)
        known = np.frombuffer(b"".join(group["known"]))
        return pd.DataFrame({"key": keys, "score": known + np.bincount(row, sums, len(keys))})

    answers = (texts.mapInArrow(ask, "part int, chunk long, word binary, count binary")
               .groupBy("part").applyInPandas(count_words, "chunk long, part int, count binary"))
    scored = (texts.mapInArrow(pack, "chunk long, keys binary, texts binary").groupBy("chunk")
              .cogroup(answers.groupBy("chunk")).applyInPandas(
                  deal, "part int, chunk long, keys binary, known binary, row binary, "
                        "pair binary, own binary, unseen binary")
              .groupBy("part").applyInPandas(
                  join_counts, "chunk long, keys binary, known binary, row binary, sums binary")
              .groupBy("chunk").applyInPandas(add_up, "key long, score double")
              .groupBy("key").agg(F.sum("score").alias("score")))
    n_words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = docs.select("doc_id", "key", F.greatest(
        F.when(F.col("text").isNull(), 0).otherwise(n_words) - 1, F.lit(0)).cast("long").alias("n_pairs"))
    copies = sizes.groupBy("key").agg(F.count("*").alias("copies"))
    return (sizes.join(copies.join(scored, "key"), "key", "left")
            .select("doc_id", "n_pairs",
                    (F.col("score") / F.col("copies") / F.nullif("n_pairs", F.lit(0))).alias("score")))
