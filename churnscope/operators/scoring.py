"""Scoring requests and scored rows: defaults, validation, bands and outreach fields.

A scoring request carries the subscriber fields with the warehouse's
names. Omitted (NULL) fields take the service defaults, every row is
validated against the declared value lists and ranges (all errors listed,
none raised), and scored rows get a risk band, an integer risk score, an
outreach flag and the annual revenue at risk. All of it is row-wise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.tables import ADDONS

# Service defaults for omitted request fields.
REQUEST_DEFAULTS = {
    "gender": "Female",
    "senior_citizen": 0,
    "partner": "No",
    "dependents": "No",
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "Fiber optic",
    "online_security": "No",
    "online_backup": "No",
    "device_protection": "No",
    "tech_support": "No",
    "streaming_tv": "No",
    "streaming_movies": "No",
    "contract": "Month-to-month",
    "paperless_billing": "Yes",
    "payment_method": "Electronic check",
}
REQUEST_FIELDS = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *ADDONS,
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
)
# Declared value lists of the request's text fields, in field order.
YES_NO = ("Yes", "No")
ADDON_VALUES = ("Yes", "No", "No internet service")
REQUEST_VALUE_LISTS = {
    "gender": ("Male", "Female"),
    "partner": YES_NO,
    "dependents": YES_NO,
    "phone_service": YES_NO,
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **{a: ADDON_VALUES for a in ADDONS},
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": YES_NO,
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}
TENURE_RANGE = (0, 120)
MONTHLY_RANGE = (0, 500)

# Outreach threshold and the medium band's floor as a share of it.
DECISION_THRESHOLD = 0.31
MEDIUM_SHARE = 0.6


def apply_defaults(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "customer_id")) -> DataFrame:
    """Fill omitted fields with the declared defaults; other values pass unchanged."""
    out = [F.col(k) for k in keep]
    for f in REQUEST_FIELDS:
        if f in REQUEST_DEFAULTS:
            out.append(F.coalesce(F.col(f), F.lit(REQUEST_DEFAULTS[f])).alias(f))
        else:
            out.append(F.col(f))
    return requests.select(*out)


def request_errors(prefix: str = "") -> Column:
    """Array of every rule a defaulted request breaks, in a fixed order."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    lo_t, hi_t = TENURE_RANGE
    lo_m, hi_m = MONTHLY_RANGE
    checks = [
        F.when(c("tenure").isNull(), F.lit("tenure_missing")),
        F.when((c("tenure") < lo_t) | (c("tenure") > hi_t), F.lit("tenure_range")),
        F.when(c("monthly_charges").isNull(), F.lit("monthly_charges_missing")),
        F.when(
            (c("monthly_charges") < lo_m) | (c("monthly_charges") > hi_m), F.lit("monthly_charges_range")
        ),
        F.when(c("total_charges") < 0, F.lit("total_charges_range")),
        F.when(~c("senior_citizen").isin(0, 1), F.lit("senior_citizen_range")),
    ]
    for f, values in REQUEST_VALUE_LISTS.items():
        checks.append(F.when(~F.coalesce(c(f).isin(*values), F.lit(False)), F.lit(f"{f}_invalid")))
    return F.array_compact(F.array(*checks))


def validate_requests(defaulted: DataFrame, keep: tuple[str, ...] = ("request_id", "customer_id")) -> DataFrame:
    """``errors`` (empty when valid) and ``valid`` per defaulted request."""
    errors = request_errors()
    return defaulted.select(*keep, errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


def check_batch(defaulted: DataFrame, rejects_path: str, fail_on_invalid: bool = False) -> DataFrame:
    """``validate_requests`` of a batch, whose invalid requests are written to ``rejects_path``.

    The reject table holds every column of the request and its ``errors``. With
    ``fail_on_invalid`` a batch with any invalid request raises ``ValueError``,
    after the table is written.
    """
    whole = validate_requests(defaulted, keep=tuple(defaulted.columns))
    whole.where("not valid").drop("valid").write.parquet(rejects_path)
    if fail_on_invalid and (rejected := defaulted.sparkSession.read.parquet(rejects_path).count()):
        raise ValueError(f"{rejected} invalid requests, listed in {rejects_path}")
    return validate_requests(defaulted)


def with_validation(defaulted: DataFrame) -> DataFrame:
    """All columns plus ``errors`` and ``valid``."""
    return defaulted.withColumn("errors", request_errors()).withColumn("valid", F.size("errors") == 0)


def harmonize_services(defaulted: DataFrame) -> DataFrame:
    """Make add-ons and multiple lines agree with internet and phone service (opt-in)."""
    no_internet = F.col("internet_service") == "No"
    no_phone = F.col("phone_service") == "No"
    replaced = {
        a: F.when(no_internet, F.lit("No internet service")).otherwise(F.col(a)) for a in ADDONS
    }
    replaced["multiple_lines"] = F.when(no_phone, F.lit("No phone service")).otherwise(
        F.col("multiple_lines")
    )
    return defaulted.withColumns(replaced)


def estimate_total_charges(defaulted: DataFrame) -> DataFrame:
    """A missing total becomes monthly x tenure, 2 places; ``estimated`` marks the fill."""
    estimate = F.round(F.col("monthly_charges") * F.col("tenure"), 2)
    missing = F.col("total_charges").isNull()
    return defaulted.withColumns(
        {
            "total_charges": F.when(missing, estimate).otherwise(F.col("total_charges")),
            "estimated": missing & estimate.isNotNull(),
        }
    )


def medium_floor(threshold: float = DECISION_THRESHOLD) -> float:
    return round(MEDIUM_SHARE * threshold, 3)


def risk_level(p: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """High at or above the threshold, Medium at or above 0.6 of it (3 places), else Low."""
    return (
        F.when(p >= F.lit(threshold), "High")
        .when(p >= F.lit(medium_floor(threshold)), "Medium")
        .otherwise("Low")
    )


def outreach_columns(p: Column, monthly: Column, threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """risk_score (100 p, ties to even), flagged_for_outreach, revenue_at_risk_annual."""
    return [
        F.rint(p * 100).cast("int").alias("risk_score"),
        (p >= F.lit(threshold)).alias("flagged_for_outreach"),
        F.round(monthly * 12, 2).alias("revenue_at_risk_annual"),
    ]


def risk_bands(scored: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    p = F.round(F.col("probability"), 4)
    return scored.select("run_id", "customer_id", p.alias("p"), risk_level(p, threshold).alias("risk_level"))


def outreach_fields(scored: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    p = F.round(F.col("probability"), 4)
    return scored.select(
        "run_id", "customer_id", *outreach_columns(p, F.col("monthly_charges").cast("double"), threshold)
    )


def batch_summary(
    scored: DataFrame, by: tuple[str, ...] = ("run_id",), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Scored, flagged, rows per band and annual revenue of the flagged rows.

    With ``by`` empty the whole frame is one batch and an empty frame gives
    a row of zeros.
    """
    p = F.round(F.col("probability"), 4)
    level = risk_level(p, threshold)
    flagged = p >= F.lit(threshold)
    revenue = F.round(F.col("monthly_charges").cast("double") * 12, 2)
    aggs = [
        F.count(F.lit(1)).alias("scored"),
        F.count_if(flagged).alias("flagged_for_outreach"),
        F.count_if(level == "High").alias("high_risk"),
        F.count_if(level == "Medium").alias("medium_risk"),
        F.count_if(level == "Low").alias("low_risk"),
        F.round(F.coalesce(F.sum(F.when(flagged, revenue)), F.lit(0.0)), 2).alias("annual_revenue_at_risk"),
    ]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.select(
        *by,
        *[F.col(c).cast("long") for c in ("scored", "flagged_for_outreach", "high_risk", "medium_risk", "low_risk")],
        "annual_revenue_at_risk",
    )


# --- DuckDB reference SQL over ``scoring_requests`` and ``model_scores`` -------


def _defaults_sql() -> str:
    parts = ["request_id", "customer_id"]
    for f in REQUEST_FIELDS:
        if f in REQUEST_DEFAULTS:
            v = REQUEST_DEFAULTS[f]
            lit = f"'{v}'" if isinstance(v, str) else str(v)
            parts.append(f"coalesce({f}, {lit}) AS {f}")
        else:
            parts.append(f)
    return "SELECT " + ", ".join(parts) + " FROM scoring_requests"


APPLY_DEFAULTS_SQL = _defaults_sql()


def _errors_sql() -> str:
    items = [
        "CASE WHEN tenure IS NULL THEN 'tenure_missing' END",
        "CASE WHEN tenure < 0 OR tenure > 120 THEN 'tenure_range' END",
        "CASE WHEN monthly_charges IS NULL THEN 'monthly_charges_missing' END",
        "CASE WHEN monthly_charges < 0 OR monthly_charges > 500 THEN 'monthly_charges_range' END",
        "CASE WHEN total_charges < 0 THEN 'total_charges_range' END",
        "CASE WHEN senior_citizen NOT IN (0, 1) THEN 'senior_citizen_range' END",
    ]
    for f, values in REQUEST_VALUE_LISTS.items():
        vs = ", ".join(f"'{v}'" for v in values)
        items.append(f"CASE WHEN coalesce({f} IN ({vs}), false) THEN NULL ELSE '{f}_invalid' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


VALIDATE_REQUESTS_SQL = f"""
WITH d AS ({APPLY_DEFAULTS_SQL})
SELECT request_id, customer_id, {_errors_sql()} AS errors,
       len({_errors_sql()}) = 0 AS valid
FROM d
"""

HARMONIZE_SERVICES_SQL = f"""
WITH d AS ({APPLY_DEFAULTS_SQL})
SELECT request_id, phone_service,
       CASE WHEN phone_service = 'No' THEN 'No phone service' ELSE multiple_lines END AS multiple_lines,
       internet_service,
       {", ".join(f"CASE WHEN internet_service = 'No' THEN 'No internet service' ELSE {a} END AS {a}" for a in ADDONS)}
FROM d
"""

ESTIMATE_TOTAL_CHARGES_SQL = f"""
WITH d AS ({APPLY_DEFAULTS_SQL})
SELECT request_id,
       CASE WHEN total_charges IS NULL THEN round(monthly_charges * tenure, 2) ELSE total_charges END
         AS total_charges,
       total_charges IS NULL AND monthly_charges IS NOT NULL AND tenure IS NOT NULL AS estimated
FROM d
"""

RISK_BANDS_SQL = """
SELECT run_id, customer_id, round(probability, 4) AS p,
       CASE WHEN round(probability, 4) >= 0.31 THEN 'High'
            WHEN round(probability, 4) >= 0.186 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM model_scores
"""

OUTREACH_FIELDS_SQL = """
SELECT run_id, customer_id,
       CAST(round_even(round(probability, 4) * 100, 0) AS INTEGER) AS risk_score,
       round(probability, 4) >= 0.31 AS flagged_for_outreach,
       round(monthly_charges * 12, 2) AS revenue_at_risk_annual
FROM model_scores
"""

BATCH_SUMMARY_SQL = """
WITH b AS (SELECT run_id, round(probability, 4) AS p, round(monthly_charges * 12, 2) AS rev
           FROM model_scores)
SELECT run_id, count(*) AS scored,
       count(*) FILTER (WHERE p >= 0.31) AS flagged_for_outreach,
       count(*) FILTER (WHERE p >= 0.31) AS high_risk,
       count(*) FILTER (WHERE p < 0.31 AND p >= 0.186) AS medium_risk,
       count(*) FILTER (WHERE p < 0.186) AS low_risk,
       round(coalesce(sum(rev) FILTER (WHERE p >= 0.31), 0), 2) AS annual_revenue_at_risk
FROM b GROUP BY run_id
"""
