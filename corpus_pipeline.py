"""Prepare a corpus for training: language, near duplicates, benchmarks, personal data, mix.

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last one adds where each document stands
in the training mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import contamination, fingerprints, language, mixing, personal_data
from churnscope.llm.storage import stored
from churnscope.sources.tables import read_table


# Cosine with a language from which a text counts more than the language given for it.
CLEAR = 0.5


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart whose ids are repeated or missing; written, so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of every document for the mix; drop those where it is neither given nor can be told.

    Where a text is clear, its own language replaces a wrong one that was given.
    If no document has a language, none can be learnt and all stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    found = docs.withColumn("_language", language.language_of(F.col("text"), profiles))
    told, clear = F.col("_language.lang_pred"), F.col("_language.score") >= CLEAR
    return (
        found.where(F.col("lang").isNotNull() | (told != language.UNKNOWN))
        .withColumn("lang", F.coalesce(F.when(clear, told), "lang", told))
        .drop("_language")
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, that with the smallest id.

    Rows without an id are compared too and come after all others; of rows that
    share the smallest id, one stays.
    """
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = fingerprints.group_near_duplicates(rows.select(order.alias("doc_id"), "text"), shingle=3, radius=2)
    copies = stored(groups.where("doc_id._row <> component_id._row").select("doc_id._row"), "copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows = numbered(docs)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    _, hits = contamination.find_contamination(texts, read_table(spark, tables_dir, "benchmark"))
    leaked = stored(hits.select(F.col("doc_id").alias("_row")).distinct(), "leaked")
    return rows.join(leaked, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each entry."""
    return docs.withColumn("text", personal_data.redact(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out the languages of every source to their target weights.

    Adds ``epoch``, ``place`` and ``weight``, the target share of a source's documents in one language.
    """
    added = ["epoch", "place", "weight"]
    parts = docs.drop(*added).withColumn("source", F.struct("source", "lang"))
    return mixing.plan_mix(parts, whole=True).select("document.*", *added).withColumn("source", F.col("source.source"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
