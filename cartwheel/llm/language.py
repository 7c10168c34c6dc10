"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import returning_memory

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
PIECE = 1 << 20  # characters handled at once, so a very long text needs little memory


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The hash buckets of all n-grams of a text in lower case, piece by piece."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(points), PIECE):
        for n in LENGTHS:
            piece = points[start:start + PIECE + n - 1]
            count = len(piece) - n + 1
            if count <= 0:
                continue
            code = np.full(count, n, np.uint32)
            for i in range(n):
                code = (code ^ piece[i:i + count]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            yield code & np.uint32(BUCKETS - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one task, by language; bucket -1 counts documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            mine = counts.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, np.int64))
            mine[BUCKETS] += 1
            for found in _buckets(text.as_py()):
                mine[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
    for lang, mine in counts.items():
        used = np.flatnonzero(mine)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(mine[used])],
            ["lang", "bucket", "count"])


class LanguageModel:
    """Languages with the log-probability of every n-gram bucket in each of them."""

    def __init__(self, languages: list[str], log_prior: np.ndarray, log_probability: np.ndarray):
        self.languages = languages
        self.log_prior = log_prior
        self.log_probability = log_probability  # one row per bucket, one column per language

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 0.5) -> LanguageModel:
        """Learn from all rows of ``examples`` (``text``, ``lang``) that have both.

        Tasks count n-grams into a fixed number of buckets, so what reaches the driver is one
        number per bucket and language, however many rows there are.
        """
        rows = (examples.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
                .mapInArrow(returning_memory(_count), "lang string, bucket long, count long")
                .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
        languages = sorted(rows["lang"].unique())
        counts = np.zeros((BUCKETS + 1, len(languages)))
        column = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
        counts[rows["bucket"].to_numpy(np.int64), column] = rows["count"]
        grams = counts[:BUCKETS] + smoothing
        return cls(languages, np.log(counts[BUCKETS] / max(counts[BUCKETS].sum(), 1)),
                   np.log(grams / grams.sum(axis=0)).astype(np.float32))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = self.log_prior.copy()
        for found in _buckets(text):
            total += self.log_probability[found].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) after them.

    Reads whole texts and nothing but the text.  A NULL text, or one without a letter, is
    ``und`` with score 0, as is every text if the model has seen no example.  Existing columns
    with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = f"{docs._jdf.schema().toDDL()}, lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    return docs.mapInArrow(returning_memory(run), schema)
