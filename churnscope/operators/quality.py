"""Data-quality checks over the warehouse and the wide view.

Parquet enforces no keys or CHECK rules, so these operators state them:
NOT NULL, allowed values and ranges (``check_constraints``), unique keys
(``check_primary_key``), child rows without a customer
(``check_foreign_key``), plus the one-row gates and audits run before
loading and before modelling. Every check is a single aggregate or an
anti-join; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.features import NUMERIC_FEATURES, engineer_features
from churnscope.functions.rounding import pct
from churnscope.operators.warehouse import ALLOWED_VALUES, customer_360

KEY = "customer_id"

# Non-key columns of each table that must not be NULL.
NOT_NULL_COLUMNS = {
    "customers": ("gender", "senior_citizen", "partner", "dependents", "tenure"),
    "accounts": ("contract", "paperless_billing", "payment_method", "monthly_charges"),
    "services": (
        "phone_service",
        "multiple_lines",
        "internet_service",
        "online_security",
        "online_backup",
        "device_protection",
        "tech_support",
        "streaming_tv",
        "streaming_movies",
    ),
    "churn_status": ("churn", "churn_flag"),
}
ALLOWED_COLUMNS = {
    "customers": ("gender", "senior_citizen", "partner", "dependents"),
    "accounts": ("contract", "paperless_billing"),
    "services": ("phone_service", "internet_service"),
    "churn_status": ("churn", "churn_flag"),
}
NON_NEGATIVE_COLUMNS = {
    "customers": ("tenure",),
    "accounts": ("monthly_charges", "total_charges"),
    "services": (),
    "churn_status": (),
}
CHILD_TABLES = ("accounts", "services", "churn_status")


def constraint_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violation predicate) for every rule of a table.

    Allowed-value and range rules pass on NULL, as an SQL CHECK does.
    """
    rules: list[tuple[str, str, Column]] = []
    for c in NOT_NULL_COLUMNS[table]:
        rules.append((c, "not_null", F.col(c).isNull()))
    for c in ALLOWED_COLUMNS[table]:
        rules.append((c, "allowed", ~F.col(c).isin(list(ALLOWED_VALUES[c]))))
    for c in NON_NEGATIVE_COLUMNS[table]:
        rules.append((c, "non_negative", F.col(c) < 0))
    return rules


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, column and rule, over stored rows (repeats count)."""
    parts = []
    for table, df in tables.items():
        rules = constraint_rules(table)
        counts = df.agg(
            *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"v{i}") for i, (_, _, p) in enumerate(rules)]
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"v{i}").cast("long").alias("violations"),
                )
                for i, (c, rule, _) in enumerate(rules)
            ]
        )
        parts.append(counts.select(F.inline(entries)))
    return reduce(DataFrame.unionByName, parts)


def _allowed_sql(col: str) -> str:
    values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in ALLOWED_VALUES[col])
    return f"{col} NOT IN ({values})"


def _constraints_sql() -> str:
    selects = []
    for table in NOT_NULL_COLUMNS:
        for c in NOT_NULL_COLUMNS[table]:
            selects.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}"
            )
        for c in ALLOWED_COLUMNS[table]:
            selects.append(
                f"SELECT '{table}', '{c}', 'allowed', "
                f"count(*) FILTER (WHERE {_allowed_sql(c)}) FROM {table}"
            )
        for c in NON_NEGATIVE_COLUMNS[table]:
            selects.append(
                f"SELECT '{table}', '{c}', 'non_negative', count(*) FILTER (WHERE {c} < 0) FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


CHECK_CONSTRAINTS_SQL = _constraints_sql()


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ``customer_id`` held by two or more rows of a table."""
    parts = [
        df.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), KEY, "copies")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, customer_id, count(*) AS copies FROM {t} "
    f"GROUP BY customer_id HAVING count(*) > 1"
    for t in NOT_NULL_COLUMNS
)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows (accounts, services, churn_status) whose id is not in customers."""
    parents = tables["customers"].select(KEY)
    parts = [
        tables[name]
        .select(KEY)
        .join(parents.hint("merge"), KEY, "left_anti")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .select(F.lit(name).alias("table_name"), KEY, "child_rows")
        for name in CHILD_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, customer_id, count(*) AS child_rows FROM {t} "
    f"WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id"
    for t in CHILD_TABLES
)


def quality_gate(customers: DataFrame, accounts: DataFrame, services: DataFrame) -> DataFrame:
    """One-row gate over the warehouse, run before any modelling.

    Each figure is an aggregate of one table (or one join), attached to a
    single row as a scalar subquery.
    """
    c = customers.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct(KEY)).alias("duplicate_ids"),
        F.count_if(F.col("tenure") == 0).alias("zero_tenure_customers"),
    )
    null_totals = accounts.agg(F.count_if(F.col("total_charges").isNull()))
    non_positive = accounts.agg(F.count_if(F.col("monthly_charges") <= 0))
    unexplained = (
        accounts.where(F.col("total_charges").isNull())
        .select(KEY)
        .join(customers.where(F.col("tenure") != 0).select(KEY).hint("merge"), KEY)
        .agg(F.count(F.lit(1)))
    )
    missing = customers.select(KEY).join(services.select(KEY).hint("merge"), KEY, "left_anti").agg(F.count(F.lit(1)))
    return c.select(
        F.col("row_count").cast("long"),
        F.col("duplicate_ids").cast("long"),
        null_totals.scalar().cast("long").alias("null_total_charges"),
        unexplained.scalar().cast("long").alias("unexplained_nulls"),
        F.col("zero_tenure_customers").cast("long"),
        non_positive.scalar().cast("long").alias("non_positive_charges"),
        missing.scalar().cast("long").alias("customers_missing_services"),
    )


QUALITY_GATE_SQL = """
SELECT (SELECT count(*) FROM customers) AS row_count,
       (SELECT count(*) - count(DISTINCT customer_id) FROM customers) AS duplicate_ids,
       (SELECT count(*) FROM accounts WHERE total_charges IS NULL) AS null_total_charges,
       (SELECT count(*) FROM accounts a JOIN customers c USING (customer_id)
         WHERE a.total_charges IS NULL AND c.tenure <> 0) AS unexplained_nulls,
       (SELECT count(*) FROM customers WHERE tenure = 0) AS zero_tenure_customers,
       (SELECT count(*) FROM accounts WHERE monthly_charges <= 0) AS non_positive_charges,
       (SELECT count(*) FROM customers c
         WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.customer_id = c.customer_id))
         AS customers_missing_services
"""


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Post-load integrity audit, one row per check; counts held as doubles."""
    customers, accounts = tables["customers"], tables["accounts"]
    wide = customer_360(customers, accounts, tables["services"], tables["churn_status"])
    figures: list[tuple[str, DataFrame]] = [
        (f"{name}_rows", df.agg(F.count(F.lit(1)).cast("double").alias("value")))
        for name, df in tables.items()
    ]
    figures += [
        ("customer_360_rows", wide.agg(F.count(F.lit(1)).cast("double").alias("value"))),
        (
            "duplicate_ids",
            customers.agg((F.count(F.lit(1)) - F.count_distinct(KEY)).cast("double").alias("value")),
        ),
        (
            "orphan_accounts",
            accounts.select(KEY)
            .join(customers.select(KEY).hint("merge"), KEY, "left_anti")
            .agg(F.count(F.lit(1)).cast("double").alias("value")),
        ),
        (
            "null_total_charges",
            accounts.agg(F.count_if(F.col("total_charges").isNull()).cast("double").alias("value")),
        ),
        (
            "churn_rate_pct",
            tables["churn_status"].agg(
                pct(F.sum("churn_flag"), F.count(F.lit(1))).alias("value")
            ),
        ),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("value")) for name, df in figures]
    return reduce(DataFrame.unionByName, parts)


LOAD_AUDIT_SQL = """
SELECT 'customers_rows' AS check_name, CAST(count(*) AS DOUBLE) AS value FROM customers
UNION ALL SELECT 'accounts_rows', count(*) FROM accounts
UNION ALL SELECT 'services_rows', count(*) FROM services
UNION ALL SELECT 'churn_status_rows', count(*) FROM churn_status
UNION ALL SELECT 'customer_360_rows', count(*) FROM customers JOIN services USING (customer_id)
  JOIN accounts USING (customer_id) JOIN churn_status USING (customer_id)
UNION ALL SELECT 'duplicate_ids', count(*) - count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'orphan_accounts', count(*) FROM accounts a
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
UNION ALL SELECT 'null_total_charges', count(*) FROM accounts WHERE total_charges IS NULL
UNION ALL SELECT 'churn_rate_pct',
  CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * CAST(sum(churn_flag) AS BIGINT) + count(*))
       // (2 * count(*)) AS DOUBLE) / 100 END FROM churn_status
"""


def quality_profile(wide: DataFrame) -> DataFrame:
    """One-row profile of the wide view before modelling."""
    missing = F.col("total_charges").isNull()
    return wide.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(KEY)).alias("duplicate_customer_ids"),
        F.count_if(missing).alias("missing_total_charges"),
        F.coalesce(
            F.bool_and(F.when(missing, F.coalesce(F.col("tenure") == 0, F.lit(False)))), F.lit(True)
        ).alias("missing_all_tenure_zero"),
        F.count_if(F.col("tenure") == 0).alias("zero_tenure_customers"),
        F.count_if(F.col("monthly_charges") <= 0).alias("negative_or_zero_charges"),
    )


QUALITY_PROFILE_SQL = f"""
WITH v AS (
  SELECT c.customer_id, c.tenure, a.monthly_charges, a.total_charges
  FROM customers c JOIN services s USING (customer_id)
  JOIN accounts a USING (customer_id) JOIN churn_status ch USING (customer_id)
)
SELECT count(*) AS rows,
       count(*) - count(DISTINCT customer_id) AS duplicate_customer_ids,
       count(*) FILTER (WHERE total_charges IS NULL) AS missing_total_charges,
       coalesce(bool_and(coalesce(tenure = 0, false)) FILTER (WHERE total_charges IS NULL), true)
         AS missing_all_tenure_zero,
       count(*) FILTER (WHERE tenure = 0) AS zero_tenure_customers,
       count(*) FILTER (WHERE monthly_charges <= 0) AS negative_or_zero_charges
FROM v
"""


def feature_audit(features: DataFrame) -> DataFrame:
    """One-row check of an engineered feature frame (``customer_id`` plus features)."""
    feature_columns = [c for c in features.columns if c != KEY]
    has_label = any(c in ("churn", "churn_flag") for c in feature_columns)
    null_cells = reduce(
        lambda a, b: a + b,
        [F.col(c).isNull().cast("long") for c in NUMERIC_FEATURES if c in feature_columns],
        F.lit(0).cast("long"),
    )
    lo, hi = F.min("total_services"), F.max("total_services")
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(feature_columns)).alias("feature_columns"),
        F.lit(has_label).alias("has_label"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("long").alias("null_cells"),
        F.count_if(F.col("tenure_group").isNull()).alias("null_labels"),
        lo.alias("min_total_services"),
        hi.alias("max_total_services"),
    ).withColumn(
        "passed",
        (~F.col("has_label"))
        & (F.col("null_cells") == 0)
        & F.coalesce(
            (F.col("min_total_services") >= 0) & (F.col("max_total_services") <= 6), F.lit(True)
        ),
    )


def feature_audit_of_view(wide: DataFrame) -> DataFrame:
    return feature_audit(engineer_features(wide))
