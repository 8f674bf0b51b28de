"""Loading the raw extract into the warehouse, and deleting customers from it.

``load_warehouse`` is a full refresh: every extract row is typed and
checked, failing rows go to a quarantine table with the rules they break,
and passing rows are split into the four tables, which replace their
earlier contents. In strict mode nothing is written when any row fails.
The load audit of the written tables is stored with them.

``merge_extract`` brings stored tables up to date with an extract instead of
replacing them, as a new version that becomes visible at once.

``cascade_delete`` removes a set of customers and every child row with
their ids, writing the four reduced tables to a new location and leaving
the originals untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import quality, warehouse
from churnscope.sources.tables import WAREHOUSE_TABLES, WIDE_COLUMNS, read_warehouse


class LoadRejected(RuntimeError):
    """Raised in strict mode when extract rows break the schema rules."""


def checked_extract(extract: DataFrame) -> DataFrame:
    """Typed extract rows with ``errors`` and, as ``sent``, the row as it came; the input is the raw all-string extract."""
    return warehouse.load_rule_errors(warehouse.typed_extract(extract.withColumn("sent", F.struct(*extract.columns))))


def check_and_quarantine(spark: SparkSession, extract: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write checked rows once, and failing ones with their ``broken_rules`` to a quarantine table; return the passing."""
    if strict and not checked_extract(extract).where(F.size("errors") > 0).isEmpty():
        raise LoadRejected("extract rows break the schema rules; nothing was written")
    path = os.path.join(out_dir, "checked")
    checked_extract(extract).write.mode("overwrite").parquet(path)
    checked = spark.read.parquet(path)
    failing = checked.where(F.size("errors") > 0)
    failing.select("sent.*", F.col("errors").alias("broken_rules")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine")
    )
    return checked.where(F.size("errors") == 0).select(*WIDE_COLUMNS)


def load_warehouse(spark: SparkSession, extract: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Load the extract into ``out_dir``; return the passing rows in the wide layout."""
    passing = check_and_quarantine(spark, extract, out_dir, strict)
    for name, table in warehouse.normalize_tables(passing).items():
        table.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    written = read_warehouse(spark, out_dir)
    quality.load_audit(written).write.mode("overwrite").parquet(os.path.join(out_dir, "load_audit"))
    return warehouse.customer_360(
        written["customers"], written["accounts"], written["services"], written["churn_status"]
    )


MANIFEST = "version bigint, folder string"


def current_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame] | None:
    """The four tables of the newest version that was published in ``warehouse_dir``; None before the first."""
    newest = _newest(spark, warehouse_dir)
    return newest and read_warehouse(spark, f"{warehouse_dir}/{newest.folder}")


def _newest(spark: SparkSession, warehouse_dir: str) -> Row | None:
    manifest = f"{warehouse_dir}/manifest"
    spark.createDataFrame([], MANIFEST).write.mode("append").parquet(manifest)  # so that the folder exists
    return spark.read.schema(MANIFEST).parquet(manifest).orderBy(F.desc("version")).first()


def merge_extract(spark: SparkSession, stored: dict[str, DataFrame], extract: DataFrame, warehouse_dir: str) -> DataFrame:
    """Merge the valid rows of an extract into the stored tables, as a new version in ``warehouse_dir``.

    Customers of the extract take the place of all their stored rows; all other
    rows stay as they are. The new tables, the quarantine and ``changes`` (one row
    for each merged customer) are written to a folder of their own. Only then does
    one row of the manifest name that folder, so readers see all four new tables or
    none, and a merge that fails leaves the last version in place.

    Returns the merged wide view with ``change``: 'added', 'replaced' or 'kept'.
    """
    newest = _newest(spark, warehouse_dir)
    version = newest.version + 1 if newest else 1
    folder = f"version-{version:06d}-{uuid.uuid4().hex[:8]}"
    out_dir = f"{warehouse_dir}/{folder}"
    passing = check_and_quarantine(spark, extract, out_dir)
    known = stored["customers"].select("customer_id").distinct().withColumn("known", F.lit(True))
    change = F.when(F.col("known"), "replaced").otherwise("added").alias("change")
    passing.select("customer_id").join(known, "customer_id", "left").select("customer_id", change).write.parquet(f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")
    for name, new in warehouse.normalize_tables(passing).items():
        kept = stored[name].join(changes, "customer_id", "left_anti")
        kept.select(new.columns).unionByName(new).write.parquet(f"{out_dir}/{name}.parquet")
    spark.createDataFrame([(version, folder)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{warehouse_dir}/manifest")
    merged = read_warehouse(spark, out_dir)
    wide = warehouse.customer_360(*[merged[name] for name in WAREHOUSE_TABLES])
    return wide.join(changes, "customer_id", "left").select(*WIDE_COLUMNS, F.coalesce("change", F.lit("kept")).alias("change"))


def cascade_delete(
    spark: SparkSession, tables: dict[str, DataFrame], ids: DataFrame, out_dir: str
) -> DataFrame:
    """Drop every row whose customer_id is in ``ids`` from all four tables; report counts.

    The id set is joined as a left anti-join; when it is small, adaptive
    execution broadcasts it at run time.
    """
    doomed = ids.select("customer_id").distinct()
    rows = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        before = df.count()
        df.join(doomed, "customer_id", "left_anti").write.mode("overwrite").parquet(
            os.path.join(out_dir, f"{name}.parquet")
        )
        after = spark.read.parquet(os.path.join(out_dir, f"{name}.parquet")).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


_STORED = ", ".join(
    f"{name}_left AS (SELECT * FROM {name} WHERE customer_id NOT IN (SELECT customer_id FROM passing))"
    for name in WAREHOUSE_TABLES
)
MERGE_EXTRACT_SQL = f"""
WITH passing AS ({warehouse.LOAD_WAREHOUSE_SQL}), {_STORED}
SELECT {", ".join(WIDE_COLUMNS)}, 'kept' AS change
FROM customers_left JOIN accounts_left USING (customer_id)
JOIN services_left USING (customer_id) JOIN churn_status_left USING (customer_id)
UNION ALL
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'replaced' ELSE 'added' END FROM passing
"""

CASCADE_DELETE_SQL = """
WITH doomed AS (SELECT DISTINCT customer_id FROM customers WHERE tenure < 0)
SELECT 'customers' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM doomed)) AS rows_deleted,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM doomed)) AS rows_after
FROM customers
UNION ALL
SELECT 'accounts', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM doomed)),
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM doomed)) FROM accounts
UNION ALL
SELECT 'services', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM doomed)),
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM doomed)) FROM services
UNION ALL
SELECT 'churn_status', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM doomed)),
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM doomed)) FROM churn_status
"""
