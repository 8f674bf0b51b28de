"""Merging extracts, rejects, current risks, the holdout and calibration."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import evaluation
from churnscope.plans import experiment, load
from churnscope.sources.tables import read_table, read_warehouse
from churnscope.streaming import current_risk, requests

from conftest import assert_same, data_dir, duck


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_merge_equals_reference(spark):
    folder = data_dir("sf0.01")
    assert_same(jobs.merge_extract(spark, folder), duck(folder), load.MERGE_EXTRACT_SQL)


def test_merging_again_only_replaces(spark, small, tmp_path):
    extract, target = read_table(spark, small, "subscriber_extract"), str(tmp_path)
    assert load.current_warehouse(spark, target) is None
    first = load.merge_extract(spark, read_warehouse(spark, small), extract, target)
    stored = load.current_warehouse(spark, target)
    second = load.merge_extract(spark, stored, extract.orderBy(F.rand(3)), target)
    renamed = first.withColumn("change", F.when(F.col("change") == "added", "replaced").otherwise(F.col("change")))
    assert sorted(map(str, second.collect())) == sorted(map(str, renamed.collect()))
    assert first.where("change = 'added'").count() > 0


def test_failed_merge_leaves_the_last_version(spark, small, tmp_path, monkeypatch):
    extract, target = read_table(spark, small, "subscriber_extract"), str(tmp_path)
    load.merge_extract(spark, read_warehouse(spark, small), extract, target)
    before = load.current_warehouse(spark, target)["accounts"].inputFiles()

    def fails(wide):
        raise RuntimeError("stopped")

    monkeypatch.setattr(load.warehouse, "normalize_tables", fails)
    with pytest.raises(RuntimeError, match="stopped"):
        load.merge_extract(spark, read_warehouse(spark, small), extract, target)
    assert load.current_warehouse(spark, target)["accounts"].inputFiles() == before


def test_every_extract_row_is_loaded_or_quarantined(spark):
    folder = data_dir("sf0.01")
    extract = read_table(spark, folder, "subscriber_extract")
    held = jobs.load_warehouse_quarantine(spark, folder)
    assert held.count() + jobs.load_warehouse(spark, folder).count() == extract.count()
    assert held.where("size(broken_rules) = 0").isEmpty()
    sent = held.drop("broken_rules")
    assert sent.columns == extract.columns and sent.exceptAll(extract).isEmpty()


def test_quarantine_names_rules_by_column(spark):
    # A made-up extract row with several faults.
    row = {c: "No" for c in read_table(spark, data_dir("sf0.001"), "subscriber_extract").columns}
    row |= {"customerID": "a", "gender": "male", "SeniorCitizen": "2", "tenure": "12.0", "Contract": "One year"}
    row |= {"MonthlyCharges": "1,204.50", "TotalCharges": "-1", "PaymentMethod": None}
    schema = ", ".join(f"{c} string" for c in row)
    checked = load.checked_extract(spark.createDataFrame([tuple(row.values())] * 2, schema)).first()
    assert checked.errors == [
        "customer_id_unique",
        "gender_allowed",
        "senior_citizen_allowed",
        "payment_method_not_null",
        "monthly_charges_not_null",
        "total_charges_non_negative",
    ]


def test_book_rejects_are_rows_as_stored(spark):
    folder = data_dir("sf0.01")
    wide = jobs.customer_360(spark, folder).drop("churn", "churn_flag")
    rejects = jobs.score_book_rejects(spark, folder)
    assert rejects.where("size(errors) = 0").isEmpty() and rejects.count() > 0
    assert rejects.count() + jobs.score_book(spark, folder).count() == wide.count()
    assert rejects.select(wide.columns).exceptAll(wide).isEmpty()


def test_current_risk_across_restarts(spark, small, tmp_path):
    log = read_table(spark, small, "scoring_requests")
    model, source = jobs._linear(spark, small), str(tmp_path / "log")
    parts = log.withColumn("part", F.pmod(F.hash("request_id", "received_at"), F.lit(2)))
    run = lambda: current_risk.start_current_risk(
        spark, source, log.schema, model, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_trigger=1
    ).awaitTermination()
    for part in (1, 0, 1):  # out of order, and one part comes again
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        run()
    got = current_risk.read_current_risk(spark, str(tmp_path / "out"))
    scored = requests.score_request_stream(spark, os.path.join(small, "scoring_requests.parquet"), model, str(tmp_path / "all"))
    times = log.select("request_id", "submitted_at").distinct()
    order = F.struct("submitted_at", "request_id")
    columns = [c for c in current_risk.COLUMNS if c not in ("customer_id", "requests")]
    want = (
        scored.where("customer_id is not null")
        .join(times, "request_id")
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*columns), order).alias("last"), F.count("*").alias("requests"))
        .select("customer_id", "last.*", "requests")
    )
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    rejects = requests.read_rejects(spark, str(tmp_path / "all" / "out"))
    assert rejects.count() + scored.count() == log.select("request_id").distinct().count()


def test_both_arms_carry_the_same_risk(spark):
    # Made-up predictions; many are equal, and some customers are stored twice.
    rows = [(f"c{i % 900}", round((i * 37 % 101) / 200 + 0.3, 4), i % 7 != 0) for i in range(1000)]
    frame = spark.createDataFrame(rows, "customer_id string, churn_probability double, flagged_for_outreach boolean")
    arms = lambda frame, seed: {tuple(r) for r in experiment.assign_arms(frame, seed=seed).collect()}
    got = arms(frame, 42)
    flagged = {c for c, _, f in rows if f}
    assert {c for c, _, _ in got} == flagged and len(got) == len(flagged)
    assert all(p == max(q for d, q, _ in rows if d == c) for c, p, _ in got)
    for q in {p for _, p, _ in got}:
        above = [arm for _, p, arm in got if p >= q]
        assert abs(above.count("holdout") - 0.2 * len(above)) <= 1
    assert arms(frame.orderBy(F.rand(1)).repartition(5), 42) == got != arms(frame, 7)


def test_calibration(spark, small):
    assert_same(jobs.calibration_curve(spark, small), duck(small), evaluation.CALIBRATION_CURVE_SQL)
    edge = spark.createDataFrame([("r", 1, p) for p in (0.0, 0.3, 0.7, 1.0, 0.7999999999999999)], "run_id string, churn_flag int, probability double")
    assert {(r.bin, r.scored) for r in evaluation.calibration_curve(edge).collect()} == {(0, 1), (3, 1), (7, 2), (9, 1)}


def test_id_counts_of_an_extract_are_not_copied_to_every_task(spark, small, capsys):
    jobs.normalize_tables(spark, small).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
