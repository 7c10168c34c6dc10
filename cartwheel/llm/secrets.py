"""Credentials in texts, told apart by how many owners share them.

A credential that many unrelated owners publish in texts of their own is an example copied from
some manual.  One that a single owner has is likely to be live, also if others hold copies of the
text it stands in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import Scratch, free_name, row_key
from cartwheel.llm.text import returning_memory

# Kind, pattern, group that holds the credential, its least length.
PATTERNS = [
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
    ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"), 0, 40),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"), 0, 35),
    ("pem", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 60),
]
FOUND = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
MASK = "[REDACTED]"


def find_credentials(text: str | None) -> list[dict]:
    """Everything in a text that has the form of a credential, by start and kind.

    Positions count code points.  ``value`` is a digest, so no credential leaves the text.
    """
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text or ""):
            if len(match[group]) >= least:
                value = hashlib.sha256(match[group].encode()).hexdigest()[:32]
                found.append({"start": match.start(), "rank": rank, "end": match.end(),
                              "kind": kind, "value": value})
    return sorted(found, key=lambda x: (x["start"], x["rank"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                               ("kind", pa.string()), ("value", pa.string())]))
    for batch in batches:
        found = pa.array([find_credentials(x.as_py()) for x in batch.column("text")], kind)
        keep = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), found],
                                         [*keep, "found"])


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = 3) -> DataFrame:
    """All credentials of each text, with how widely each is shared in the whole table.

    ``docs`` needs ``doc_id``, ``text`` and the columns that name the owner and the repository
    (by default each document is a repository of its source).  Returns one row per row of
    ``docs``: ``doc_id``, ``key`` (a hash of id and text) and ``spans``, an array of structs
    ``start, rank, end, kind, owners, repositories, texts, live``.  ``live`` is false if at
    least ``example_owners`` distinct owners have it, in as many distinct texts.  A NULL text has no
    span; a NULL owner or repository counts as none, so an unowned credential stays live.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    found = scratch.keep(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"),
                    F.col(repository).cast("string").alias("repository"), row_key().alias("key"),
                    F.xxhash64("text").alias("body"), "text")
        .mapInArrow(returning_memory(_scan), f"doc_id {dict(docs.dtypes)['doc_id']}, owner string, "
                           f"repository string, key long, body long, found {FOUND}"))
    each = found.select("key", "owner", "repository", "body", F.explode("found").alias("hit"))
    shared = (each.select(F.col("hit.value").alias("value"), "owner", "repository", "body").distinct()
              .groupBy("value").agg(F.countDistinct("owner").alias("owners"),
                                    F.countDistinct("repository").alias("repositories"),
                                    F.countDistinct("body").alias("texts")))
    spans = (each.select("key", "hit").distinct()
             .withColumn("value", F.col("hit.value")).join(shared, "value")
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
                 "hit.start", "hit.rank", "hit.end", "hit.kind", "owners", "repositories", "texts",
                 (F.least("owners", "texts") < example_owners).alias("live")))).alias("spans")))
    return (found.select("doc_id", "key").join(spans, "key", "left")
            .withColumn("spans", F.coalesce("spans", F.from_json(F.lit("[]"), spans.schema["spans"]
                                                                 .dataType))))


def _mask(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text with every span, or run of overlapping spans, replaced by the mask."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """All rows of ``docs`` with live-looking credentials masked; examples stay.

    Takes the options of :func:`scan_secrets`.  Other columns and rows are unchanged.
    """
    key, cut = free_name(docs, "row_key"), free_name(docs, "cuts")
    live = F.filter("spans", lambda s: s["live"])
    cuts = (scan_secrets(docs, **options).select(F.col("key").alias(key), live.alias("live"))
            .filter("size(live) > 0")
            .select(key, F.struct(*[F.col("live")[side].alias(side) for side in ("start", "end")]).alias(cut))
            .distinct())
    cuts = Scratch(docs.sparkSession, "redaction").keep(cuts)
    cuts = F.broadcast(cuts) if cuts.count() <= 100_000 else cuts

    @F.pandas_udf("string")
    def masked(text, start, end):
        return text.combine(start.combine(end, lambda a, b: list(zip(a, b))), _mask)
    joined = docs.withColumn(key, row_key()).join(cuts, key, "left")
    places = [F.coalesce(F.col(cut)[side], F.array()) for side in ("start", "end")]
    found = F.col(cut).isNotNull()  # other texts are not sent to Python
    text = F.when(found, masked(F.when(found, F.col("text")), *places)).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
