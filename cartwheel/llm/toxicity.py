"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: each sentence has a probability of being toxic, and a document is
toxic if any sentence is (noisy-or).  Training sees only whole documents' labels; afterwards
the sentence probabilities say where the offence is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
TRAINING_ROWS = 4_000   # labelled documents that are fitted, half of each label if there are
LEAST_DOCUMENTS = 5     # a word must occur in so many of them to get a weight
STEMS = (5, 7)          # lengths of the starts of words that count as words
STEPS = 300
RATE = 0.1              # largest change of a weight in a step
PENALTY = 1e-4          # on the sum of absolute weights
UNSEEN = 2              # new clean sentences add at most so many times what those of the sample add


def _sentences(text: str | None) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Spans of the sentences with words, hashes of all words, and the sentence of each hash.

    The starts of long words count as words, as endings vary.
    """
    spans, hashes, owner = [], [], []
    for match in SENTENCE.finditer(text or ""):
        found = WORD.findall(match[0].lower())
        if found:
            found += [word[:k] for k in STEMS for word in found if len(word) > k]
            owner += [len(spans)] * len(found)
            hashes += map(xxh3_64_intdigest, found)
            spans.append(match.span())
    return spans, np.array(hashes, np.uint64), np.array(owner, np.int64)


class ToxicityModel:
    """A weight for each known word; the log-odds of a sentence are their sum plus a bias.

    Even a clean sentence adds a little to the noisy-or.  ``usual`` is what to expect of it, and is
    taken off again for all sentences but one, so that long texts are not toxic by their length.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float, usual: float = 0.0):
        self.words = words  # sorted hashes
        self.weights = weights
        self.bias = bias
        self.usual = usual

    @classmethod
    def fit(cls, labels: DataFrame, docs: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
        """Learn from ``labels`` (``doc_id``, ``toxic`` 0/1) and the texts of ``docs``.

        A sample of at most ``rows`` labelled documents is fitted on the driver, as features.
        """
        labels = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
                  .agg(F.max("toxic").cast("int").alias("toxic")))
        chosen = [labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id")
                  .limit(rows // 2) for toxic in (0, 1)]

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = [_sentences(x.as_py()) for x in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.array([m[1].tobytes() for m in made]),
                     pa.array([m[2].astype(np.int32).tobytes() for m in made])],
                    ["toxic", "words", "owner"])
        found = (docs.select("doc_id", "text")
                 .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # ``rows`` at most
                 .select("toxic", "text")
                 .mapInArrow(features, "toxic int, words binary, owner binary").toPandas())
        return cls._learn(found["toxic"].to_numpy(np.float64),
                          [np.frombuffer(x, np.uint64) for x in found["words"]],
                          [np.frombuffer(x, np.int32) for x in found["owner"]])

    @classmethod
    def _learn(cls, toxic, words, owners) -> ToxicityModel:
        """Minimise the noisy-or log loss by gradient steps of adaptive size (Adam)."""
        seen = [np.unique(w) for w in words]
        known, count = np.unique(np.concatenate(seen or [np.empty(0, np.uint64)]), return_counts=True)
        known = known[count >= LEAST_DOCUMENTS]
        if not len(known) or len(set(toxic)) < 2:
            # nothing tells documents apart, so all get the share of toxic ones
            share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4)
            return cls(np.zeros(1, np.uint64), np.zeros(1), bias := float(np.log(share / (1 - share))),
                       float(np.logaddexp(0, bias)))
        column, sentence, document, start = [], [], [], 0
        for i, (w, owner) in enumerate(zip(words, owners)):
            at = np.minimum(np.searchsorted(known, w), len(known) - 1)
            hit = known[at] == w
            column.append(at[hit])
            sentence.append(owner[hit] + start)
            sentences = int(owner[-1]) + 1 if len(owner) else 0
            document.append(np.full(sentences, i))
            start += sentences
        column, sentence, document = map(np.concatenate, (column, sentence, document))
        weight = np.zeros(len(known) + 1)
        weight[-1] = -5.0
        mean, square = np.zeros_like(weight), np.zeros_like(weight)
        for step in range(1, STEPS + 1):
            odds = np.bincount(sentence, weight[column], minlength=start) + weight[-1]
            clean = np.bincount(document, np.logaddexp(0, odds), minlength=len(toxic))
            slope = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0)
            pull = slope[document] / (1 + np.exp(-np.clip(odds, -500, 500)))
            gradient = np.append(np.bincount(column, pull[sentence], minlength=len(known)), pull.sum())
            gradient /= len(toxic)
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            size = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            weight -= size * mean / (1 - 0.9 ** step)
            # the penalty takes the same from all weights and leaves most at 0
            weight[:-1] = np.sign(weight[:-1]) * np.maximum(np.abs(weight[:-1]) - size[:-1] * PENALTY, 0)
        added = np.logaddexp(0, np.bincount(sentence, weight[column], minlength=start) + weight[-1])
        clean = toxic[document] == 0
        return cls(known, weight[:-1], float(weight[-1]), UNSEEN * float(added[clean].mean()) if clean.any() else 0.0)

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's probability and its offending sentences (probability 0.5 or more)."""
        spans, words, owner = _sentences(text)
        if not spans:
            return float(1 / (1 + np.exp(-self.bias))), []
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        value = np.where(self.words[at] == words, self.weights[at], 0.0)
        odds = np.bincount(owner, value, minlength=len(spans)) + self.bias
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        offending = [{"start": spans[i][0], "end": spans[i][1], "score": float(chance[i])}
                     for i in np.flatnonzero(chance >= 0.5)]
        added = np.logaddexp(0, odds)
        # a document is at least as toxic as its worst sentence
        return float(-np.expm1(-max(added.max(), added.sum() - self.usual * (len(added) - 1)))), offending


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentences`` for every row of ``docs``.

    ``sentences`` lists the offending ones as ``start``, ``end`` (code points) and ``score``.
    Reads whole texts and nothing else.  A text that is NULL or has no word scores as one
    sentence without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shared.value.score(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([m[0] for m in made], pa.float64()),
                 pa.array([m[1] for m in made], kind)], ["doc_id", "score", "sentences"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, "
             "sentences array<struct<start:int,end:int,score:double>>")
