"""Warehouse tables and their schemas.

The warehouse is four Parquet tables keyed by ``customer_id``:
``customers``, ``accounts``, ``services`` and ``churn_status``. Reading them
with ``spark.read.parquet`` lets Catalyst prune columns and push filters
into the scan, so operators select only what they use.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_TABLES = ("customers", "accounts", "services", "churn_status")

# The six optional add-on services, in schema order.
ADDONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
# The four add-ons that protect the line (the streaming pair excluded).
PROTECTION_ADDONS = ADDONS[:4]

CUSTOMERS_COLUMNS = ("customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure")
SERVICES_COLUMNS = ("customer_id", "phone_service", "multiple_lines", "internet_service") + ADDONS
ACCOUNTS_COLUMNS = (
    "customer_id",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
)
CHURN_COLUMNS = ("customer_id", "churn", "churn_flag")

# Column order of the wide customer view.
WIDE_COLUMNS = (
    CUSTOMERS_COLUMNS
    + SERVICES_COLUMNS[1:]
    + ACCOUNTS_COLUMNS[1:]
    + CHURN_COLUMNS[1:]
)

MONEY = T.DecimalType(10, 2)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name in ("senior_citizen", "tenure", "churn_flag")
            else MONEY
            if name in ("monthly_charges", "total_charges")
            else T.StringType(),
            True,
        )
        for name in WIDE_COLUMNS
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four warehouse tables, by name."""
    return {name: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES}


def spread(rows: DataFrame, rows_a_task: int = 25_000) -> DataFrame:
    """The same rows, dealt evenly over all cores and over more tasks the more rows there are.

    Small files with many rows are read by few tasks, which is too few where a row takes much work.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_a_task)))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. A cluster must set it to storage
    every executor can reach. Only a local-mode session without the
    setting gets a fresh folder of its own, which is then recorded in the
    session so later calls agree.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="churnscope-")
    return _LOCAL_DIRS[key]


_LOCAL_DIRS: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder and return it."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
