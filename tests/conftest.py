"""Shared fixtures: one local Spark session and a DuckDB runner over the same tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``odd`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "customers",
    "accounts",
    "services",
    "churn_status",
    "subscriber_extract",
    "scoring_requests",
    "model_scores",
    "linear_model",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, places=6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, places=6):
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, ordered=False, places=6):
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
