"""Business questions and quality checks against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from churnscope import jobs
from churnscope.operators import business, quality, warehouse

from conftest import assert_same, data_dir, duck

CASES = [
    ("overall_churn", business.OVERALL_CHURN_SQL, False),
    ("revenue_lost", business.REVENUE_LOST_SQL, False),
    ("churn_by_contract", business.CHURN_BY_CONTRACT_SQL, True),
    ("churn_by_internet", business.CHURN_BY_INTERNET_SQL, True),
    ("churner_profile", business.CHURNER_PROFILE_SQL, False),
    ("churn_by_payment", business.CHURN_BY_PAYMENT_SQL, True),
    ("top_churn_segments", business.TOP_CHURN_SEGMENTS_SQL, True),
    ("churn_by_tech_support", business.CHURN_BY_TECH_SUPPORT_SQL, True),
    ("new_customer_segment", business.NEW_CUSTOMER_SEGMENT_SQL, False),
    ("churn_by_addon_count", business.CHURN_BY_ADDON_COUNT_SQL, True),
    ("churn_by_tenure", business.CHURN_BY_TENURE_SQL, True),
    ("churn_by_price_band", business.CHURN_BY_PRICE_BAND_SQL, True),
    ("churn_by_demographics", business.CHURN_BY_DEMOGRAPHICS_SQL, True),
    ("revenue_risk_share", business.REVENUE_RISK_SHARE_SQL, True),
    ("quality_gate", quality.QUALITY_GATE_SQL, False),
    ("customer_360", warehouse.CUSTOMER_360_SQL, False),
    ("check_constraints", quality.CHECK_CONSTRAINTS_SQL, False),
    ("check_primary_key", quality.CHECK_PRIMARY_KEY_SQL, False),
    ("check_foreign_key", quality.CHECK_FOREIGN_KEY_SQL, False),
    ("load_audit", quality.LOAD_AUDIT_SQL, False),
    ("quality_profile", quality.QUALITY_PROFILE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    tables = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql, ordered=ordered)


def test_half_up_rates(spark):
    from pyspark.sql import functions as F

    from churnscope.functions.rounding import pct, ratio_half_up

    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (-1, 8), (5, 0)], "n long, d long")
    got = df.select(ratio_half_up("n", "d", 2).alias("r"), pct(F.col("n"), F.col("d")).alias("p"))
    rows = [tuple(r) for r in got.collect()]
    assert rows == [(0.13, 12.5), (0.33, 33.33), (0.67, 66.67), (-0.13, -12.5), (None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,const",
    [("read_extract", "READ_EXTRACT_SQL"), ("rename_columns", "RENAME_COLUMNS_SQL"),
     ("derive_label", "DERIVE_LABEL_SQL"), ("normalize_tables", "NORMALIZE_TABLES_SQL")],
)
def test_extract_steps_match_reference_sql(spark, folder, name, const):
    tables = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), getattr(warehouse, const))


@pytest.mark.parametrize("name", [c[0] for c in CASES])
def test_whole_tables_are_not_copied_to_every_task(spark, capsys, name):
    getattr(jobs, name)(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "BroadcastHashJoin" not in plan
