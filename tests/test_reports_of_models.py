"""Operating points, book value, audits, samples and the tables behind explanations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import prep, quality
from churnscope.sources.tables import read_table

from conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_operating_points_and_book_value(spark, small):
    points = {r.operating_point: r for r in jobs.compare_operating_points(spark, small).collect()}
    chosen = jobs.best_threshold(spark, small).where("run_id = 'random_forest:oof'").first().threshold
    assert (points["default"].threshold, points["business"].threshold) == (0.5, chosen)
    rows = read_table(spark, small, "model_scores").where("run_id = 'random_forest:test'").collect()
    flagged = [r for r in rows if r.probability >= chosen]
    saved = sum(r.monthly_charges for r in flagged if r.churn_flag == 1)
    profit = 12 * 0.30 * saved - 35 * len(flagged)
    value = jobs.project_book_value(spark, small).first()
    assert value.test_rows == len(rows) and value.test_profit == pytest.approx(profit, abs=0.01)
    assert value.projected_annual_value == pytest.approx(profit * 500_000 / len(rows), abs=1)


def test_feature_audit_notices_faults(spark, small):
    features = jobs.engineer_features(spark, small)
    audit = jobs.feature_audit(spark, small).first()
    assert audit.passed and audit.feature_columns == 30 and audit.rows == features.count()
    assert not quality.feature_audit(features.withColumn("churn_flag", F.lit(1))).first().passed
    assert not quality.feature_audit(features.withColumn("tenure", F.lit(None).cast("int"))).first().passed
    assert not quality.feature_audit(features.withColumn("total_services", F.lit(7))).first().passed


def test_samples_do_not_depend_on_the_layout(spark, small):
    wide = jobs.customer_360(spark, small)
    draw = lambda rows, n, **more: sorted(r.customer_id for r in prep.sample_rows(rows, n, **more).collect())
    assert draw(wide, 50) == draw(wide.repartition(5, "tenure"), 50) != draw(wide, 50, seed=7)
    assert len(draw(wide, 10**6)) == wide.count()


def test_selected_customers_keep_their_reasons(spark, small):
    chosen = jobs.explain_selected(spark, small).collect()
    reasons = {(r.customer_id, r.churn_probability): r for r in jobs.reason_codes(spark, small).collect()}
    wide = jobs.customer_360(spark, small).where(jobs.new_customer_selection())
    assert len(chosen) == wide.count() > 0
    for r in chosen:
        same = reasons[r.customer_id, r.churn_probability]
        assert (r.risk_factors, r.protective_factors) == (same.risk_factors, same.protective_factors)
