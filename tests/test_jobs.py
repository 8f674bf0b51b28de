"""End-to-end jobs: the warehouse load, deletes, published reports, book scoring and the stream."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import scoring, warehouse
from churnscope.operators.explain import LinearModel
from churnscope.plans import load
from churnscope.sources.tables import read_table
from churnscope.streaming import requests

from conftest import assert_same, data_dir, duck


def test_load_matches_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        tables = data_dir(folder)
        assert_same(jobs.load_warehouse(spark, tables), duck(tables), warehouse.LOAD_WAREHOUSE_SQL)


def test_strict_load_writes_nothing(spark):
    extract = warehouse.read_extract(spark, os.path.join(data_dir("odd"), "subscriber_extract.parquet"))
    out = tempfile.mkdtemp(prefix="strict-")
    try:
        load.load_warehouse(spark, extract, out, strict=True)
        raised = False
    except load.LoadRejected:
        raised = True
    assert raised and os.listdir(out) == []


def test_cascade_delete_matches_reference_sql(spark):
    tables = data_dir("odd")
    assert_same(jobs.cascade_delete(spark, tables), duck(tables), load.CASCADE_DELETE_SQL)


def test_reports_publish_every_section(spark):
    tables = data_dir("sf0.01")
    biz = {r.query_name: r.result_rows for r in jobs.business_report(spark, tables).collect()}
    assert len(biz) == 15 and biz["overall_churn"] == 1
    eda = {r.section: r.result_rows for r in jobs.eda_report(spark, tables).collect()}
    assert len(eda) == 11 and eda["correlation_matrix"] == 225


def test_stream_survives_restart(spark):
    source_file = os.path.join(data_dir("sf0.01"), "scoring_requests.parquet")
    table = pq.read_table(source_file)
    src = tempfile.mkdtemp(prefix="requests-")
    run = tempfile.mkdtemp(prefix="stream-")
    parts = 6
    step = (table.num_rows + parts - 1) // parts
    model = LinearModel.from_table(read_table(spark, data_dir("sf0.01"), "linear_model"))
    schema = spark.read.parquet(source_file).schema
    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i:03d}.parquet"))
        if i in (2, parts - 1):
            q = requests.start_request_stream(spark, src, schema, model, out, ck, files_per_trigger=1)
            q.awaitTermination()
    got = requests.read_predictions(spark, out)
    once = tempfile.mkdtemp(prefix="stream-once-")
    whole = requests.score_request_stream(spark, source_file, model, once)
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(r.request_id for r in got.select("request_id").collect()) == sorted(
        r.request_id for r in whole.select("request_id").collect()
    )
    valid = (
        jobs.validate_requests(spark, data_dir("sf0.01")).where("valid").select("request_id").distinct().count()
    )
    assert whole.count() == valid
    # The demo customer sends one profile over and over: one profile, one prediction.
    profile = [c for c in spark.read.parquet(source_file).columns if c not in ("request_id", "received_at", "submitted_at")]
    hot = whole.where(F.col("customer_id") == "CU000000000042").join(
        spark.read.parquet(source_file).select("request_id", *[F.col(c).alias(f"in_{c}") for c in profile]), "request_id"
    )
    spread = hot.groupBy(*[f"in_{c}" for c in profile]).agg(F.countDistinct("churn_probability").alias("n"))
    assert spread.where("n > 1").count() == 0
    shutil.rmtree(src)


def test_invalid_requests_are_set_aside(spark, tmp_path):
    requests_read = read_table(spark, data_dir("sf0.001"), "scoring_requests")
    defaulted = scoring.apply_defaults(requests_read)
    checked = scoring.check_batch(defaulted, str(tmp_path / "first"))
    rejects = spark.read.parquet(str(tmp_path / "first"))
    assert checked.count() == defaulted.count()
    assert rejects.count() == checked.where("not valid").count() > 0
    assert rejects.where("size(errors) = 0").isEmpty()
    with pytest.raises(ValueError, match="invalid requests"):
        scoring.check_batch(defaulted, str(tmp_path / "second"), fail_on_invalid=True)
