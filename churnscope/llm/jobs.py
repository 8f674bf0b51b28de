"""One entry per corpus job: ``(spark, tables_dir) -> DataFrame``.

Each function reads whole tables from ``tables_dir`` (one Parquet file or
folder per table, ``<tables_dir>/<name>.parquet``), applies one operator of
this package and derives the columns of the report from its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm import (
    centroids,
    contamination,
    embeddings,
    fingerprints,
    language,
    licenses,
    mixing,
    packing,
    periodicity,
    personal_data,
    quality,
    substrings,
)
from churnscope.sources.tables import read_table


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in windows of benchmark items, and which items."""
    sizes, hits = contamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    covered = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1),
    )
    per_document = hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(covered))).alias("hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return sizes.join(per_document, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.col("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce(F.col("hit"), F.lit(0)) > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix in which small sources weigh more than their size."""
    return mixing.plan_mix(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of documents it is nearly equal to."""
    groups = fingerprints.group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by profiles that a fifth of the documents have no part in."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language.learn_profiles(documents.where(~held_out))
    return language.identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), profiles).drop(
        "text"
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[
            (F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good, learnt from the rated ones."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return quality.grade_texts(documents, quality.learn_grades(documents, labels.select("doc_id", grade.alias("grade"))))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of nearly parallel embeddings; one vector of each group is kept."""
    links = embeddings.link_embeddings(read_table(spark, tables_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    documents = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    whole = documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")
    )
    cleaned = substrings.remove_repeats(documents).select(
        "doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    ).dropDuplicates(["doc_id"])  # a repeated row has equal results
    return whole.join(cleaned, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def periodic_stretches(documents: DataFrame) -> DataFrame:
    """Stretches that repeat their words at least four times in a row, and every text without the repetitions."""
    found = periodicity.collapse_runs(documents)
    # The longest run; of equal ones the first, then that with the smallest period.
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 2,048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    # The plan needs no ids, only their checksum.
    return packing.pack(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, and how tight the clusters are."""
    assigned, found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), dimensions=64, count=40)
    inertia = F.coalesce(F.sum("inertia").over(Window.partitionBy()), F.lit(0))
    clusters = found.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        inertia.alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
