"""Evaluation, scoring-request and profiling queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from churnscope import jobs
from churnscope.operators import evaluation, profiling, scoring

from conftest import assert_same, data_dir, duck

CASES = [
    ("classification_metrics", evaluation.CLASSIFICATION_METRICS_SQL),
    ("roc_auc", evaluation.ROC_AUC_SQL),
    ("average_precision", evaluation.AVERAGE_PRECISION_SQL),
    ("roc_curve", evaluation.ROC_CURVE_SQL),
    ("expected_profit", evaluation.EXPECTED_PROFIT_SQL),
    ("threshold_curve", evaluation.THRESHOLD_CURVE_SQL),
    ("best_threshold", evaluation.BEST_THRESHOLD_SQL),
    ("apply_defaults", scoring.APPLY_DEFAULTS_SQL),
    ("validate_requests", scoring.VALIDATE_REQUESTS_SQL),
    ("harmonize_services", scoring.HARMONIZE_SERVICES_SQL),
    ("estimate_total_charges", scoring.ESTIMATE_TOTAL_CHARGES_SQL),
    ("risk_bands", scoring.RISK_BANDS_SQL),
    ("outreach_fields", scoring.OUTREACH_FIELDS_SQL),
    ("batch_summary", scoring.BATCH_SUMMARY_SQL),
    ("overall_kpis", profiling.OVERALL_KPIS_SQL),
    ("class_balance", profiling.CLASS_BALANCE_SQL),
    ("churn_by_category", profiling.CHURN_BY_CATEGORY_SQL),
    ("segment_pivot", profiling.SEGMENT_PIVOT_SQL),
    ("worst_segment", profiling.WORST_SEGMENT_SQL),
    ("mrr_lost_by_contract", profiling.MRR_LOST_BY_CONTRACT_SQL),
    ("flag_lift", profiling.FLAG_LIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    tables = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)


def test_published_metric_case(spark):
    rows = [("r", 1, 0.9)] * 335 + [("r", 0, 0.9)] * 415 + [("r", 1, 0.1)] * 39 + [("r", 0, 0.1)] * 620
    df = spark.createDataFrame(rows, "run_id string, churn_flag int, probability double")
    got = evaluation.classification_metrics(df, thresholds=(0.31,)).collect()[0]
    assert (got.tn, got.fp, got.fn, got.tp) == (620, 415, 39, 335)
    assert (got.accuracy, got.precision, got.recall, got.f1) == (0.6778, 0.4467, 0.8957, 0.5961)


def test_auc_law_and_negation(spark):
    from pyspark.sql import functions as F

    scores = jobs._scores(spark, data_dir("sf0.01"))
    auc = {r.run_id: r.roc_auc for r in evaluation.roc_auc(scores).collect()}
    flipped = scores.withColumn("probability", -F.col("probability"))
    neg = {r.run_id: r.roc_auc for r in evaluation.roc_auc(flipped).collect()}
    squashed = scores.withColumn("probability", F.col("probability") ** 3)
    same = {r.run_id: r.roc_auc for r in evaluation.roc_auc(squashed).collect()}
    for run, value in auc.items():
        assert abs(neg[run] - (1 - value)) < 1e-9
        assert abs(same[run] - value) < 1e-9


def test_histograms_sum_to_rows(spark):
    from pyspark.sql import functions as F

    tables = data_dir("odd")
    hist = jobs.class_histograms(spark, tables)
    totals = {(r.column_name, r.churn): r.n for r in hist.groupBy("column_name", "churn").agg(F.sum("rows").alias("n")).collect()}
    wide = jobs.customer_360(spark, tables)
    for col in profiling.HIST_COLUMNS:
        for churn in ("Yes", "No"):
            want = wide.where((F.col("churn") == churn) & F.col(col).isNotNull()).count()
            assert totals.get((col, churn), 0) == want
    assert hist.groupBy("column_name", "churn").count().where("count != 30").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linear_attributions_match_reference_sql(spark, folder):
    from churnscope.operators import explain

    tables = data_dir(folder)
    assert_same(jobs.linear_attributions(spark, tables), duck(tables), explain.LINEAR_ATTRIBUTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_engineer_features_match_reference_sql(spark, folder):
    from churnscope.functions.features import ENGINEER_FEATURES_SQL

    tables = data_dir(folder)
    sql = ENGINEER_FEATURES_SQL
    assert_same(jobs.engineer_features(spark, tables), duck(tables), sql)


MORE = [
    ("recommend_action", "explain", "RECOMMEND_ACTION_SQL"),
    ("active_factors", "explain", "ACTIVE_FACTORS_SQL"),
    ("global_importance", "explain", "GLOBAL_IMPORTANCE_SQL"),
    ("correlation_matrix", "profiling", "CORRELATION_MATRIX_SQL"),
    ("target_correlation", "profiling", "TARGET_CORRELATION_SQL"),
    ("collinear_pairs", "profiling", "COLLINEAR_PAIRS_SQL"),
    ("feature_separation", "profiling", "FEATURE_SEPARATION_SQL"),
    ("service_depth_curve", "profiling", "SERVICE_DEPTH_CURVE_SQL"),
    ("class_weights", "prep", "CLASS_WEIGHTS_SQL"),
    ("standard_scale", "prep", "STANDARD_SCALE_SQL"),
    ("one_hot_encode", "prep", "ONE_HOT_ENCODE_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,const", MORE, ids=[m[0] for m in MORE])
def test_more_reference_sql(spark, folder, name, module, const):
    import importlib

    sql = getattr(importlib.import_module(f"churnscope.operators.{module}"), const)
    tables = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql, places=5)


def test_reason_codes_follow_the_walk(spark):
    """Reason lists equal a plain Python walk over each subscriber's active factors."""
    tables = data_dir("odd")
    factors = jobs.active_factors(spark, tables)
    from churnscope.operators.explain import LinearModel
    from churnscope.sources.tables import read_table

    model = LinearModel.from_table(read_table(spark, tables, "linear_model"))
    order = {s.name: s.index for s in model.slots}
    raw = {}
    wide = jobs.customer_360(spark, tables)
    from churnscope.functions.features import engineer_features
    from churnscope.operators.explain import with_linear_scores

    scored = with_linear_scores(engineer_features(wide), model).select("customer_id", "attributions").collect()
    for r in scored:
        raw.setdefault(r.customer_id, []).append(r.attributions)
    single = {cid for cid, v in raw.items() if len(v) == 1}
    by_customer = {}
    for r in factors.collect():
        if r.customer_id in single:
            by_customer.setdefault(r.customer_id, []).append(r)
    got = {r.customer_id: r for r in jobs.reason_codes(spark, tables).collect() if r.customer_id in single}
    for cid, rows in list(by_customer.items())[:400]:
        attrs = raw[cid][0]
        walk = sorted(rows, key=lambda f: (-abs(attrs[order[f.feature]]), order[f.feature]))
        seen, risk, prot = set(), [], []
        for f in walk:
            if f.concept in seen:
                continue
            seen.add(f.concept)
            impact = attrs[order[f.feature]]
            if impact > 0 and len(risk) < 3:
                risk.append(f.feature)
            elif impact < 0 and len(prot) < 3:
                prot.append(f.feature)
        assert [x.feature for x in got[cid].risk_factors] == risk
        assert [x.feature for x in got[cid].protective_factors] == prot
