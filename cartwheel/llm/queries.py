"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.alignment import align_tokens, count_links, score_links
from cartwheel.llm.backoff import score_documents
from cartwheel.llm.copies import exact_copies
from cartwheel.llm.decontamination import contained_items
from cartwheel.llm.infilling import fill_in_middle, restore_text
from cartwheel.llm.language import LanguageModel, identify_language
from cartwheel.llm.overlap import overlap_components
from cartwheel.llm.pieces import encode_documents
from cartwheel.llm.secrets import PATTERNS, scan_secrets
from cartwheel.llm.sharding import assign_shards
from cartwheel.llm.tables import Scratch
from cartwheel.llm.toxicity import ToxicityModel, score_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BASE_KINDS = [kind for kind, *_ in PATTERNS[:3]]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out() -> Column:
    """A fifth of the documents, by id; models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_piece_model(folder: str | None = None, name: str = PIECE_MODEL) -> bytes:
    """The SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return overlap_components(_documents(spark, data_dir), width=4, percent=85)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like all others, by stupid backoff."""
    return score_documents(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes (text in UTF-8 plus 8 for each record)."""
    docs = _documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    placed, _ = assign_shards(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and how many look live."""
    found = scan_secrets(_documents(spark, data_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")
    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~_held_out()))
    return identify_language(docs.select("doc_id", _held_out().alias("held_out"), "text"), model
                             ).drop("text")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item's n-grams found."""
    return contained_items(_documents(spark, data_dir),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very text."""
    return encode_documents(_documents(spark, data_dir), read_piece_model())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that are not held out."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = ToxicityModel.fit(labels.filter(~_held_out()), docs)
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "sentences")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the output and of the text
    that it restores."""
    return fill_in_middle(_documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore_text(), 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of SentencePiece fit together in every document."""
    aligned = Scratch(spark, "alignment").keep(align_tokens(
        _documents(spark, data_dir), read_piece_model(name=BYTE_VOCABULARY), read_piece_model()), "zstd")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digests = aligned.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups",
                             F.col("n_groups").alias("n_links"), "links", digest.alias("groups_sha256"))
    return score_links(digests, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies apart from white space, and which copy stays."""
    return exact_copies(_documents(spark, data_dir))
