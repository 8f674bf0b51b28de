"""Call lists, simulated offers, pockets of high churn, drift and differences between models."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.functions.features import CATEGORICAL_FEATURES, engineer_features
from churnscope.operators import business, evaluation, segments
from churnscope.operators.explain import LinearModel
from churnscope.plans import outreach
from churnscope.sources.tables import read_table

from conftest import assert_same, data_dir, duck


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_call_list_is_in_order_of_value(spark, tmp_path):
    # Made-up predictions with equal values and customers that are stored twice.
    rows = [(f"c{i % 70:02d}", (31 + i * 7 % 60) / 100, True, 100.0 * (i % 9), "ab"[i % 2]) for i in range(100)]
    rows.append(("quiet", 0.9, False, 999.0, "a"))
    schema = (
        "customer_id string, churn_probability double, flagged_for_outreach boolean, "
        "revenue_at_risk_annual double, recommended_action string"
    )
    got = outreach.call_list(spark, spark.createDataFrame(rows, schema), str(tmp_path / "a")).orderBy("priority").collect()
    best = {}
    for c, p, flagged, revenue, action in rows:
        if flagged:
            # Whole units of 1/10,000 dollar keep the value exact.
            exact = 30 * round(p * 100) * round(revenue) - 350_000
            cents = int(math.copysign((abs(exact) + 50) // 100, exact))
            best[c] = min(best.get(c, (math.inf,)), (-cents, -p, action))
    want = sorted((row[0], c, row) for c, row in best.items())
    assert [(r.priority, r.customer_id, r.recommended_action) for r in got] == [
        (i, c, row[2]) for i, (_, c, row) in enumerate(want, 1)
    ]
    total = 0
    for r, (cents, _, _) in zip(got, want):
        total -= cents
        assert (r.expected_value, r.total_value, r.total_cost) == (-cents / 100, total / 100, 35 * r.priority)
    none = spark.createDataFrame([], schema)
    assert outreach.call_list(spark, none, str(tmp_path / "b")).collect() == []


def test_segments_equal_a_search_of_all_combinations(spark, small):
    wide = jobs.customer_360(spark, small)
    staged = wide.withColumn("band", business.price_band(F.col("monthly_charges")))
    keep = ("senior", "band", "churn_flag", "money")
    staged = staged.withColumn("senior", F.col("senior_citizen")).withColumn("money", F.col("monthly_charges"))
    rows, stats = engineer_features(staged, keep=keep).collect(), {}
    for r in rows:
        held = [f"{n}={r[n]}" for n in CATEGORICAL_FEATURES if r[n] is not None]
        held += [f"charge_band={r.band}"] + ([f"senior_citizen={r.senior}"] if r.senior is not None else [])
        for size in range(4):
            for chosen in combinations(sorted(held), size):
                n, churned, lost = stats.get(chosen, (0, 0, 0))
                stats[chosen] = (n + 1, churned + r.churn_flag, lost + r.churn_flag * (r.money or 0))
    want = {}
    for chosen, (n, churned, lost) in stats.items():
        parents = [stats[chosen[:i] + chosen[i + 1 :]] for i in range(len(chosen))]
        if chosen and n >= 30 and all(churned * p[0] > p[1] * n for p in parents):
            want[chosen] = (n, churned, float(lost))
    got = segments.risk_segments(wide, least_rows=30).collect()
    assert len(got) == len(want) > 10
    assert {tuple(r.conditions): (r.customers, r.churned, r.mrr_at_risk) for r in got} == want
    assert segments.risk_segments(wide.limit(0)).collect() == []


def test_drift(spark, small):
    # The book as its own log of requests has not moved; a repeated delivery changes nothing.
    wide = jobs.customer_360(spark, small)
    log = wide.withColumn("request_id", F.xxhash64("customer_id", F.monotonically_increasing_id())).withColumn(
        "received_at", F.lit("2024-05-03 10:00:00").cast("timestamp")
    )
    same = segments.request_drift(log.union(log.limit(50)), wide).collect()
    assert len(same) == 17 and all(abs(r.psi) < 1e-12 and str(r.month) == "2024-05-01" for r in same)
    fibre = segments.request_drift(log.where("internet_service = 'Fiber optic'"), wide).where("feature = 'internet_service'")
    book_of = Counter(r.internet_service for r in wide.collect())
    total, want = sum(book_of.values()), 0
    for value, n in book_of.items():
        r, b = (1 if value == "Fiber optic" else 0.0001), max(n / total, 0.0001)
        want += (r - b) * math.log(r / b)
    assert fibre.first().psi == pytest.approx(want)
    assert {r.requests for r in jobs.request_drift(spark, small).groupBy("feature").agg(F.sum("requests").alias("requests")).collect()} == {
        jobs.validate_requests(spark, small).where("valid").select("request_id").distinct().count()
    }


def test_auc_difference(spark, small):
    for tables in (small, data_dir("odd")):
        assert_same(jobs.auc_difference(spark, tables), duck(tables), evaluation.AUC_DIFFERENCE_SQL)
