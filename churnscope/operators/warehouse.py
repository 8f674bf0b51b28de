"""The raw extract, the warehouse tables and the wide customer view.

The extract arrives as a flat file with source headers and every value as
text. Loading renames the headers, coerces the numeric text, derives the
0/1 churn label, checks the schema rules and splits each passing row into
the four warehouse tables. ``customer_360`` joins the four back into the
wide view every later report, feature and scoring step reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.tables import (
    ACCOUNTS_COLUMNS,
    CHURN_COLUMNS,
    CUSTOMERS_COLUMNS,
    MONEY,
    SERVICES_COLUMNS,
    WIDE_COLUMNS,
)

KEY = "customer_id"

# Source headers of the extract and the warehouse column each becomes.
EXTRACT_HEADERS = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

EXTRACT_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in EXTRACT_HEADERS])

# Allowed values of the checked text and flag columns of the warehouse.
YES_NO = ("Yes", "No")
ALLOWED_VALUES = {
    "gender": ("Male", "Female"),
    "senior_citizen": (0, 1),
    "partner": YES_NO,
    "dependents": YES_NO,
    "phone_service": YES_NO,
    "paperless_billing": YES_NO,
    "churn": YES_NO,
    "internet_service": ("DSL", "Fiber optic", "No"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "churn_flag": (0, 1),
}
NON_NEGATIVE = ("tenure", "monthly_charges", "total_charges")

# Whitespace that Python's str.strip removes, as a regular-expression class.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_extract(
    spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True
) -> DataFrame:
    """Read the raw extract with an explicit all-string schema (no inference)."""
    reader = spark.read.schema(EXTRACT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", header).csv(path)
    return reader.format(fmt).load(path)


def rename_columns(extract: DataFrame, mapping: dict[str, str] = EXTRACT_HEADERS) -> DataFrame:
    """Source headers to snake_case warehouse names."""
    return extract.withColumnsRenamed({k: v for k, v in mapping.items() if k in extract.columns})


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def coerce_numeric(c: Column, to: T.DataType) -> Column:
    """Numeric text to a number: stripped; blank or unparsable text becomes NULL."""
    text = strip_text(c)
    as_double = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if isinstance(to, T.IntegerType):
        return as_double.try_cast("int")
    if isinstance(to, T.DecimalType):
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(to))
    return as_double.try_cast(to)


def derive_label(churn: Column) -> Column:
    """1 when the churn text is exactly 'Yes', otherwise 0 (NULL included)."""
    return churn.eqNullSafe("Yes").cast("int")


def typed_extract(extract: DataFrame) -> DataFrame:
    """Rename, coerce numeric text and add ``churn_flag``; other text is kept as sent.

    A column ``sent``, which may hold the row as it came, is kept.
    """
    renamed = rename_columns(extract)
    return renamed.select(
        *[
            coerce_numeric(F.col(c), T.IntegerType()).alias(c)
            if c in ("senior_citizen", "tenure")
            else coerce_numeric(F.col(c), MONEY).alias(c)
            if c in ("monthly_charges", "total_charges")
            else F.col(c)
            for c in WIDE_COLUMNS
            if c != "churn_flag"
        ],
        derive_label(F.col("churn")).alias("churn_flag"),
        *[c for c in renamed.columns if c == "sent"],
    )


def load_rule_errors(typed: DataFrame) -> DataFrame:
    """Add ``errors``: every schema rule the row breaks, uniqueness first and then by column.

    A ``customer_id`` on two or more extract rows fails all of them. Rows
    are counted per id with a partial (map-side) aggregate joined back on
    the key, so even an id holding a large share of the rows is counted
    without gathering its rows in one task. There are nearly as many ids as
    rows, so the hint keeps their counts from being copied to every task. The
    other rules are checked first: what needs only their outcome then joins
    ids and errors, not whole rows.
    """
    checks: list[Column] = []
    for c in WIDE_COLUMNS:
        if c != "total_charges":
            checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}_not_null")))
        if c in ALLOWED_VALUES:
            checks.append(F.when(~F.col(c).isin(list(ALLOWED_VALUES[c])), F.lit(f"{c}_allowed")))
        if c in NON_NEGATIVE:
            checks.append(F.when(F.col(c) < 0, F.lit(f"{c}_non_negative")))
    copies = typed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_copies")).hint("merge")
    checked = typed.withColumn("errors", F.array_compact(F.array(*checks)))
    joined = checked.join(copies, checked[KEY].eqNullSafe(copies[KEY]), "left").drop(copies[KEY])
    repeated = F.concat(F.array(F.lit("customer_id_unique")), "errors")
    return joined.withColumn("errors", F.when(F.col("_copies") > 1, repeated).otherwise(F.col("errors"))).drop("_copies")


def normalize_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """Split wide rows vertically into the four warehouse tables (no deduplication)."""
    return {
        "customers": wide.select(*CUSTOMERS_COLUMNS),
        "accounts": wide.select(*ACCOUNTS_COLUMNS),
        "services": wide.select(*SERVICES_COLUMNS),
        "churn_status": wide.select(*CHURN_COLUMNS),
    }


def customer_360(
    customers: DataFrame, accounts: DataFrame, services: DataFrame, churn_status: DataFrame
) -> DataFrame:
    """The wide view: four-way inner join on ``customer_id`` as stored.

    Repeated keys multiply rows, as an SQL join does. All three joins use
    the same key, so each table is hash-partitioned once and the joins
    reuse that partitioning. The hint keeps whole tables, whose files are much
    smaller than their rows in memory, from being copied to every task.
    """
    return (
        customers.select(*CUSTOMERS_COLUMNS)
        .join(services.select(*SERVICES_COLUMNS).hint("merge"), KEY)
        .join(accounts.select(*ACCOUNTS_COLUMNS).hint("merge"), KEY)
        .join(churn_status.select(*CHURN_COLUMNS).hint("merge"), KEY)
        .select(*WIDE_COLUMNS)
    )


CUSTOMER_360_SQL = """
SELECT c.customer_id, c.gender, c.senior_citizen, c.partner, c.dependents, c.tenure,
       s.phone_service, s.multiple_lines, s.internet_service, s.online_security,
       s.online_backup, s.device_protection, s.tech_support, s.streaming_tv,
       s.streaming_movies, a.contract, a.paperless_billing, a.payment_method,
       a.monthly_charges, a.total_charges, ch.churn, ch.churn_flag
FROM customers c JOIN services s USING (customer_id)
JOIN accounts a USING (customer_id)
JOIN churn_status ch USING (customer_id)
"""


def _sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_number(col: str, target: str) -> str:
    text = _sql_strip(col)
    guard = f"regexp_full_match({text}, '{NUMBER_PATTERN[1:-1]}')"
    if target == "INTEGER":
        value = f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"
    else:
        value = f"TRY_CAST({text} AS {target})"
    return f"CASE WHEN {guard} THEN {value} END"


LOAD_WAREHOUSE_SQL = f"""
WITH typed AS (
  SELECT customerID AS customer_id, gender,
         {_sql_number('SeniorCitizen', 'INTEGER')} AS senior_citizen,
         Partner AS partner, Dependents AS dependents,
         {_sql_number('tenure', 'INTEGER')} AS tenure,
         PhoneService AS phone_service, MultipleLines AS multiple_lines,
         InternetService AS internet_service, OnlineSecurity AS online_security,
         OnlineBackup AS online_backup, DeviceProtection AS device_protection,
         TechSupport AS tech_support, StreamingTV AS streaming_tv,
         StreamingMovies AS streaming_movies, Contract AS contract,
         PaperlessBilling AS paperless_billing, PaymentMethod AS payment_method,
         {_sql_number('MonthlyCharges', 'DECIMAL(10,2)')} AS monthly_charges,
         {_sql_number('TotalCharges', 'DECIMAL(10,2)')} AS total_charges,
         Churn AS churn,
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag,
         count(*) OVER (PARTITION BY customerID) AS copies
  FROM subscriber_extract
)
SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service,
       multiple_lines, internet_service, online_security, online_backup, device_protection,
       tech_support, streaming_tv, streaming_movies, contract, paperless_billing,
       payment_method, monthly_charges, total_charges, churn, churn_flag
FROM typed
WHERE copies = 1
  AND gender IN ('Male', 'Female') AND senior_citizen IN (0, 1)
  AND partner IN ('Yes', 'No') AND dependents IN ('Yes', 'No')
  AND tenure >= 0 AND phone_service IN ('Yes', 'No')
  AND multiple_lines IS NOT NULL AND internet_service IN ('DSL', 'Fiber optic', 'No')
  AND online_security IS NOT NULL AND online_backup IS NOT NULL
  AND device_protection IS NOT NULL AND tech_support IS NOT NULL
  AND streaming_tv IS NOT NULL AND streaming_movies IS NOT NULL
  AND contract IN ('Month-to-month', 'One year', 'Two year')
  AND paperless_billing IN ('Yes', 'No') AND payment_method IS NOT NULL
  AND monthly_charges >= 0 AND (total_charges IS NULL OR total_charges >= 0)
  AND churn IN ('Yes', 'No')
"""


READ_EXTRACT_SQL = "SELECT * FROM subscriber_extract"

RENAME_COLUMNS_SQL = "SELECT " + ", ".join(f"{k} AS {v}" for k, v in EXTRACT_HEADERS.items()) + " FROM subscriber_extract"

DERIVE_LABEL_SQL = """
SELECT customerID AS customer_id, Churn AS churn, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag
FROM subscriber_extract
"""

NORMALIZE_TABLES_SQL = f"""
WITH passing AS ({LOAD_WAREHOUSE_SQL})
SELECT t.table_name, (SELECT count(*) FROM passing) AS rows
FROM (VALUES ('customers'), ('accounts'), ('services'), ('churn_status')) t(table_name)
"""
