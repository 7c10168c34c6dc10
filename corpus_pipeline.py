"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the columns of
``docs``; the last one returns the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import contained_items
from cartwheel.llm.language import LanguageModel, identify_language
from cartwheel.llm.overlap import overlap_components
from cartwheel.llm.pieces import encode_documents
from cartwheel.llm.queries import read_piece_model
from cartwheel.llm.secrets import redact_secrets
from cartwheel.llm.tables import Scratch, free_name, row_key


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text is NULL or has no letter, and names the language of the others.

    A NULL ``lang`` becomes the likeliest of the languages that other documents are labelled
    with; it stays NULL if none is.
    """
    model = LanguageModel.fit(docs)
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return written
    # columns that have the names of the prediction's are put aside
    names = {c: free_name(docs, c) if c.lower() in ("lang_pred", "score") else c for c in docs.columns}
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return identify_language(written.withColumnsRenamed(names), model).select(
        *[lang if c == "lang" else F.col(name).alias(c) for c, name in names.items()])


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a key of their own, as ids may be repeated or missing."""
    return docs.select(row_key().alias("doc_id"), "text")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (5-word shingles, similarity 0.8).

    It is the one whose key, a hash of id and text, is the smallest.  Repeated rows are one
    document.  Documents that share an id but not their text are judged one by one.
    """
    scratch, key = Scratch(spark, "near_duplicates"), free_name(docs, "row_key")
    found = scratch.keep(overlap_components(_keyed(docs), width=5, percent=80).withColumnRenamed("doc_id", key))
    # written lists have a known size, so the texts are only shuffled if a list is too long to send
    extra = scratch.keep(found.filter(F.col("component_id") != F.col(key)).select(key))
    repeated = scratch.keep(found.groupBy(key).count().filter("count > 1").select(key))
    kept = docs.withColumn(key, row_key()).join(extra, key, "anti")
    once = kept.join(repeated, key, "semi").dropDuplicates([key])
    return kept.join(repeated, key, "anti").unionByName(once).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark, whether they have an id or not."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    key = free_name(docs, "row_key")
    leaks = Scratch(spark, "leaks").keep(
        contained_items(_keyed(docs), items).select(F.col("doc_id").alias(key)).distinct())
    return docs.withColumn(key, row_key()).join(leaks, key, "anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, with credentials that look live masked in their texts."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode_documents(docs, read_piece_model())


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each writes what it keeps."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
