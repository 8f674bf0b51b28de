"""The 30 model features, as row-wise Column expressions.

The same expressions serve training and scoring, so a subscriber gets the
same features wherever they are computed. Everything here is a projection:
no shuffle, and all of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.rounding import rint_places
from churnscope.sources.tables import ADDONS, PROTECTION_ADDONS

# The 14 numeric features, in model order.
NUMERIC_FEATURES = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "total_services",
    "protection_services",
    "avg_monthly_spend_ratio",
    "charge_trend_delta",
    "contract_ord",
    "tenure_group_ord",
    "senior_citizen",
    "new_customer_risk_flag",
    "manual_payment_flag",
    "no_protection_flag",
    "is_fiber",
)
# The 16 categorical features, in model order.
CATEGORICAL_FEATURES = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "payment_method",
    "contract",
    "tenure_group",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# Numeric features that are really 0/1 facts.
FLAG_FEATURES = (
    "senior_citizen",
    "new_customer_risk_flag",
    "manual_payment_flag",
    "no_protection_flag",
    "is_fiber",
)
DOUBLE_FEATURES = ("monthly_charges", "total_charges", "avg_monthly_spend_ratio", "charge_trend_delta")

# Contract terms in order of length; the index is the ordinal.
CONTRACT_ORDER = ("Month-to-month", "One year", "Two year")
# Lifecycle bins of tenure in months, right-closed: 0-12, 13-24, 25-48, 49+.
TENURE_GROUPS = ("0-12", "13-24", "25-48", "49+")
MANUAL_PAYMENTS = ("Electronic check", "Mailed check")
# Customers with a shorter tenure are new.
NEW_CUSTOMER_MONTHS = 6

# Whitespace that Python's str.strip removes, as a regular-expression class.
_WS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
YES_STRIPPED = f"^{_WS}*Yes{_WS}*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_int(c: Column | str) -> Column:
    """Integer feature; missing becomes 0."""
    return F.coalesce(_c(c).try_cast("double").try_cast("int"), F.lit(0))


def clean_double(c: Column | str) -> Column:
    """Double feature; missing or NaN becomes 0."""
    d = _c(c).try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def is_yes_stripped(c: Column | str) -> Column:
    """1 when the value is 'Yes' after stripping white space, else 0."""
    return F.coalesce(_c(c).rlike(YES_STRIPPED).cast("int"), F.lit(0))


def count_yes(columns: tuple[str, ...]) -> Column:
    total = F.lit(0)
    for name in columns:
        total = total + is_yes_stripped(name)
    return total.cast("int")


def spend_ratio(total: Column, monthly: Column, tenure: Column) -> Column:
    """Historical mean monthly spend: total / max(tenure, 1), 4 places half even; the
    monthly charge when tenure is 0."""
    return F.when(tenure == 0, monthly).otherwise(
        rint_places(total / F.greatest(tenure, F.lit(1)), 4)
    )


def contract_ord(contract: Column) -> Column:
    return F.when(contract == "One year", 1).when(contract == "Two year", 2).otherwise(0)


def tenure_group(tenure: Column) -> Column:
    """Right-closed lifecycle bin; NULL for a negative tenure."""
    return (
        F.when(tenure < 0, F.lit(None).cast("string"))
        .when(tenure <= 12, "0-12")
        .when(tenure <= 24, "13-24")
        .when(tenure <= 48, "25-48")
        .otherwise("49+")
    )


def tenure_group_ord(group: Column) -> Column:
    return (
        F.when(group == "13-24", 1).when(group == "25-48", 2).when(group == "49+", 3).otherwise(0)
    )


def flag(condition: Column) -> Column:
    """A 0/1 integer that is 0 when the condition is NULL."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def engineer_features(rows: DataFrame, keep: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Subscriber rows to ``keep`` columns plus the 30 features in model order.

    The label is never among the outputs; ``keep`` chooses the pass-through
    columns (the id by default).
    """
    tenure = clean_int("tenure")
    monthly = clean_double("monthly_charges")
    total = clean_double("total_charges")
    staged = rows.select(
        *[F.col(k) for k in keep],
        tenure.alias("tenure"),
        monthly.alias("monthly_charges"),
        total.alias("total_charges"),
        count_yes(ADDONS).alias("total_services"),
        count_yes(PROTECTION_ADDONS).alias("protection_services"),
        clean_int("senior_citizen").alias("senior_citizen"),
        *[F.col(c) for c in CATEGORICAL_FEATURES if c != "tenure_group"],
    )
    t = F.col("tenure")
    ratio = spend_ratio(F.col("total_charges"), F.col("monthly_charges"), t)
    group = tenure_group(t)
    internet = F.col("internet_service")
    derived = staged.select(
        *[F.col(k) for k in keep],
        "tenure",
        "monthly_charges",
        "total_charges",
        "total_services",
        "protection_services",
        ratio.alias("avg_monthly_spend_ratio"),
        contract_ord(F.col("contract")).alias("contract_ord"),
        tenure_group_ord(group).alias("tenure_group_ord"),
        "senior_citizen",
        flag((t < NEW_CUSTOMER_MONTHS) & (F.col("contract") == "Month-to-month") & (F.col("tech_support") == "No")).alias(
            "new_customer_risk_flag"
        ),
        flag(F.col("payment_method").isin(*MANUAL_PAYMENTS)).alias("manual_payment_flag"),
        flag(~internet.eqNullSafe("No") & (F.col("protection_services") == 0)).alias(
            "no_protection_flag"
        ),
        flag(internet == "Fiber optic").alias("is_fiber"),
        *[F.col(c) for c in CATEGORICAL_FEATURES if c != "tenure_group"],
        group.alias("tenure_group"),
    )
    delta = rint_places(F.col("monthly_charges") - F.col("avg_monthly_spend_ratio"), 4)
    return derived.select(
        *[F.col(k) for k in keep],
        *[
            delta.alias(c) if c == "charge_trend_delta" else F.col(c)
            for c in FEATURES
        ],
    )


def _sql_yes(col: str) -> str:
    return f"coalesce(CAST(regexp_full_match({col}, '{YES_STRIPPED[1:-1]}') AS INTEGER), 0)"


def engineer_features_sql(source: str = "v", keep: tuple[str, ...] = ("customer_id",)) -> str:
    """DuckDB reference SQL of ``engineer_features`` over a relation ``source``."""
    kept = ", ".join(keep)
    ts = " + ".join(_sql_yes(a) for a in ADDONS)
    ps = " + ".join(_sql_yes(a) for a in PROTECTION_ADDONS)
    cats = ", ".join(c for c in CATEGORICAL_FEATURES if c != "tenure_group")
    return f"""
    WITH s AS (
      SELECT {kept},
             coalesce(TRY_CAST(trunc(TRY_CAST(tenure AS DOUBLE)) AS INTEGER), 0) AS tenure,
             coalesce(CASE WHEN isnan(TRY_CAST(monthly_charges AS DOUBLE)) THEN 0.0
                           ELSE TRY_CAST(monthly_charges AS DOUBLE) END, 0.0) AS monthly_charges,
             coalesce(CASE WHEN isnan(TRY_CAST(total_charges AS DOUBLE)) THEN 0.0
                           ELSE TRY_CAST(total_charges AS DOUBLE) END, 0.0) AS total_charges,
             CAST({ts} AS INTEGER) AS total_services,
             CAST({ps} AS INTEGER) AS protection_services,
             coalesce(TRY_CAST(trunc(TRY_CAST(senior_citizen AS DOUBLE)) AS INTEGER), 0) AS senior_citizen,
             {cats}
      FROM {source}
    ), d AS (
      SELECT *,
             CASE WHEN tenure = 0 THEN monthly_charges
                  ELSE round_even(total_charges / greatest(tenure, 1) * 10000, 0) / 10000 END
               AS avg_monthly_spend_ratio,
             CASE WHEN tenure < 0 THEN NULL WHEN tenure <= 12 THEN '0-12'
                  WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48'
                  ELSE '49+' END AS tenure_group
      FROM s
    )
    SELECT {kept}, tenure, monthly_charges, total_charges, total_services,
           protection_services, avg_monthly_spend_ratio,
           round_even((monthly_charges - avg_monthly_spend_ratio) * 10000, 0) / 10000
             AS charge_trend_delta,
           CAST(CASE contract WHEN 'One year' THEN 1 WHEN 'Two year' THEN 2 ELSE 0 END AS INTEGER)
             AS contract_ord,
           CAST(CASE tenure_group WHEN '13-24' THEN 1 WHEN '25-48' THEN 2 WHEN '49+' THEN 3
                ELSE 0 END AS INTEGER) AS tenure_group_ord,
           senior_citizen,
           CAST(coalesce(tenure < 6 AND contract = 'Month-to-month' AND tech_support = 'No', false)
                AS INTEGER) AS new_customer_risk_flag,
           CAST(coalesce(payment_method IN ('Electronic check', 'Mailed check'), false) AS INTEGER)
             AS manual_payment_flag,
           CAST(coalesce(internet_service IS DISTINCT FROM 'No' AND protection_services = 0, false)
                AS INTEGER) AS no_protection_flag,
           CAST(coalesce(internet_service = 'Fiber optic', false) AS INTEGER) AS is_fiber,
           {cats}, tenure_group
    FROM d
    """


def _engineer_features_of_view_sql() -> str:
    from churnscope.operators.warehouse import CUSTOMER_360_SQL

    return f"WITH v AS ({CUSTOMER_360_SQL}) SELECT * FROM ({engineer_features_sql('v')})"


ENGINEER_FEATURES_SQL = _engineer_features_of_view_sql()
