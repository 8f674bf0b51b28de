"""Publishing report sections as stored tables that reload unchanged.

Each section's result is written as Parquet with the section name and the
run time recorded in a small index table; every section is then read back
and compared with what was written (same schema, same number of rows, same
sum of row hashes, taken while the rows are written, so that each section is
computed once), so a report that cannot be reloaded faithfully fails here
rather than downstream.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import business, profiling, quality, warehouse
from churnscope.sources.tables import read_warehouse


class ReloadMismatch(RuntimeError):
    """A stored section did not reload to the rows that were written."""


def _shape(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _content(df: DataFrame) -> list[Column]:
    """Row count and a sum of row hashes, which the order of rows does not change."""
    row = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(28,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row), F.lit(0)).alias("hashes")]


def publish(spark: SparkSession, sections: dict[str, Callable[[], DataFrame]], out_dir: str,
            label: str) -> DataFrame:
    """Write every section, reload and match it; return (label, result_rows) per section."""
    index = []
    for name, build in sections.items():
        started = time.time()
        result = build()
        path = os.path.join(out_dir, name)
        written = Observation()
        result.observe(written, *_content(result)).write.mode("overwrite").parquet(path)
        seconds = time.time() - started
        stored = spark.read.parquet(path)
        reloaded = stored.agg(*_content(stored)).first().asDict()
        if _shape(result) != _shape(stored) or reloaded != written.get:
            raise ReloadMismatch(name)
        index.append((name, reloaded["rows"], seconds))
    meta = spark.createDataFrame(index, f"{label} string, result_rows bigint, seconds double")
    meta.write.mode("overwrite").parquet(os.path.join(out_dir, "_index"))
    return meta.select(label, "result_rows")


def business_sections(tables: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    c, a, s, ch = (tables[n] for n in ("customers", "accounts", "services", "churn_status"))
    return {
        "overall_churn": lambda: business.overall_churn(ch),
        "revenue_lost": lambda: business.revenue_lost(a, ch),
        "churn_by_contract": lambda: business.churn_by_contract(a, ch),
        "churn_by_internet": lambda: business.churn_by_internet(s, ch, a),
        "churner_profile": lambda: business.churner_profile(c, a, ch),
        "churn_by_payment": lambda: business.churn_by_payment(a, ch),
        "top_churn_segments": lambda: business.top_churn_segments(a, ch),
        "churn_by_tech_support": lambda: business.churn_by_tech_support(s, ch),
        "new_customer_segment": lambda: business.new_customer_segment(c, a, s, ch),
        "churn_by_addon_count": lambda: business.churn_by_addon_count(s, ch, a),
        "churn_by_tenure": lambda: business.churn_by_tenure(c, ch),
        "churn_by_price_band": lambda: business.churn_by_price_band(a, c, ch),
        "churn_by_demographics": lambda: business.churn_by_demographics(c, ch),
        "revenue_risk_share": lambda: business.revenue_risk_share(a, s, ch),
        "quality_gate": lambda: quality.quality_gate(c, a, s),
    }


def business_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The fifteen business questions on one snapshot of the warehouse, published."""
    tables = read_warehouse(spark, tables_dir)
    return publish(spark, business_sections(tables), out_dir, "query_name")


def eda_sections(wide: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    feats = profiling.engineered_with_label(wide)
    matrix = profiling.correlation_matrix(feats)
    return {
        "quality_profile": lambda: quality.quality_profile(wide),
        "overall_kpis": lambda: profiling.overall_kpis(wide),
        "class_balance": lambda: profiling.class_balance(wide),
        "class_histograms": lambda: profiling.class_histograms(wide),
        "churn_by_category": lambda: profiling.churn_by_category(wide),
        "correlation_matrix": lambda: matrix,
        "target_correlation": lambda: profiling.target_correlation(matrix),
        "collinear_pairs": lambda: profiling.collinear_pairs(matrix),
        "segment_pivot": lambda: profiling.segment_pivot(wide),
        "worst_segment": lambda: profiling.worst_segment(profiling.segment_pivot(wide)),
        "mrr_lost_by_contract": lambda: profiling.mrr_lost_by_contract(wide),
    }


def eda_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Profile the book from one stored snapshot of customer_360, published by section.

    The view is written once and every section reads that copy, so the
    four-way join runs once and all sections see the same rows.
    """
    tables = read_warehouse(spark, tables_dir)
    snapshot = os.path.join(out_dir, "_customer_360")
    warehouse.customer_360(
        tables["customers"], tables["accounts"], tables["services"], tables["churn_status"]
    ).write.mode("overwrite").parquet(snapshot)
    wide = spark.read.parquet(snapshot)
    return publish(spark, eda_sections(wide), out_dir, "section").where(F.col("section") != "_index")
