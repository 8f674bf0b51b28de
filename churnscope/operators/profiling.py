"""Exploratory statistics of the subscriber book: the tables behind the EDA report.

Every section reads the wide view (or its engineered features) and is one
aggregate pass: per-column statistics are unpivoted into long rows and
grouped once instead of looping over columns, so each section costs one
scan and at most one small shuffle. Small derived tables (per-class
ranges, 225 correlations, one row per contract) are bounded by the
schema, not by the data.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.features import NUMERIC_FEATURES, engineer_features
from churnscope.functions.rounding import cents, pct, ratio_half_up, round_half_up
from churnscope.functions.sqlfrag import hu, rate
from churnscope.operators.business import addon_count_exact

HIST_COLUMNS = ("tenure", "monthly_charges", "total_charges")
HIST_BINS = 30
CATEGORY_COLUMNS = (
    "contract",
    "internet_service",
    "payment_method",
    "tech_support",
    "online_security",
    "paperless_billing",
    "dependents",
    "partner",
    "senior_citizen",
)
PIVOT_BANDS = (("0-12", "0_12"), ("13-24", "13_24"), ("25-48", "25_48"), ("49+", "49_plus"))
SEPARATION_FEATURES = (
    "total_services",
    "protection_services",
    "charge_trend_delta",
    "new_customer_risk_flag",
    "manual_payment_flag",
    "no_protection_flag",
    "is_fiber",
    "contract_ord",
    "tenure_group_ord",
)
CORRELATION_VARIABLES = NUMERIC_FEATURES + ("churn_flag",)

_WIDE_SQL = """
  SELECT c.customer_id, c.gender, c.senior_citizen, c.partner, c.dependents, c.tenure,
         s.phone_service, s.multiple_lines, s.internet_service, s.online_security,
         s.online_backup, s.device_protection, s.tech_support, s.streaming_tv,
         s.streaming_movies, a.contract, a.paperless_billing, a.payment_method,
         a.monthly_charges, a.total_charges, ch.churn, ch.churn_flag
  FROM customers c JOIN services s USING (customer_id)
  JOIN accounts a USING (customer_id) JOIN churn_status ch USING (customer_id)
"""


def engineered_with_label(wide: DataFrame) -> DataFrame:
    return engineer_features(wide, keep=("customer_id", "churn_flag"))


def overall_kpis(wide: DataFrame) -> DataFrame:
    """Size, churn, recurring revenue, revenue at risk, and tenure and bill by class."""
    churned = F.col("churn_flag") == 1
    retained = F.col("churn_flag") == 0
    mc, t = F.col("monthly_charges"), F.col("tenure")
    at_risk = F.sum(F.when(churned, mc))
    return wide.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("churn_flag"), F.lit(0)).cast("long").alias("churned"),
        pct(F.sum("churn_flag"), F.count(F.lit(1))).alias("churn_rate_pct"),
        F.coalesce(F.sum(mc), F.lit(0)).cast("double").alias("mrr_total"),
        F.coalesce(at_risk, F.lit(0)).cast("double").alias("mrr_at_risk"),
        F.coalesce(at_risk * 12, F.lit(0)).cast("double").alias("annualised_at_risk"),
        ratio_half_up(F.sum(F.when(churned, t)), F.count(F.when(churned, t)), 1).alias("avg_tenure_churned"),
        ratio_half_up(F.sum(F.when(retained, t)), F.count(F.when(retained, t)), 1).alias("avg_tenure_retained"),
        ratio_half_up(F.sum(F.when(churned, cents(mc))), F.count(F.when(churned, mc)) * 100, 2).alias(
            "avg_monthly_churned"
        ),
        ratio_half_up(F.sum(F.when(retained, cents(mc))), F.count(F.when(retained, mc)) * 100, 2).alias(
            "avg_monthly_retained"
        ),
    )


OVERALL_KPIS_SQL = f"""
WITH v AS ({_WIDE_SQL})
SELECT count(*) AS customers, CAST(coalesce(sum(churn_flag), 0) AS BIGINT) AS churned,
       {rate()} AS churn_rate_pct,
       CAST(coalesce(sum(monthly_charges), 0) AS DOUBLE) AS mrr_total,
       CAST(coalesce(sum(monthly_charges) FILTER (WHERE churn_flag = 1), 0) AS DOUBLE) AS mrr_at_risk,
       CAST(coalesce(sum(monthly_charges) FILTER (WHERE churn_flag = 1) * 12, 0) AS DOUBLE)
         AS annualised_at_risk,
       {hu('sum(tenure) FILTER (WHERE churn_flag = 1)', 'count(tenure) FILTER (WHERE churn_flag = 1)', 1)}
         AS avg_tenure_churned,
       {hu('sum(tenure) FILTER (WHERE churn_flag = 0)', 'count(tenure) FILTER (WHERE churn_flag = 0)', 1)}
         AS avg_tenure_retained,
       {hu('sum(monthly_charges) FILTER (WHERE churn_flag = 1) * 100',
           'count(monthly_charges) FILTER (WHERE churn_flag = 1) * 100', 2)} AS avg_monthly_churned,
       {hu('sum(monthly_charges) FILTER (WHERE churn_flag = 0) * 100',
           'count(monthly_charges) FILTER (WHERE churn_flag = 0) * 100', 2)} AS avg_monthly_retained
FROM v
"""


def class_balance(wide: DataFrame) -> DataFrame:
    """Class counts and shares, and the accuracy of always predicting no churn."""
    agg = wide.agg(
        F.count_if(F.col("churn_flag") == 0).alias("retained"),
        F.count_if(F.col("churn_flag") == 1).alias("churned"),
        F.count(F.lit(1)).alias("_n"),
    )
    n = F.col("_n")
    return agg.select(
        F.col("retained").cast("long"),
        F.col("churned").cast("long"),
        F.when(n > 0, F.col("churned") / n).alias("churned_share"),
        F.when(n > 0, F.col("retained") / n).alias("retained_share"),
        F.when(F.col("churned") > 0, F.col("retained") / F.col("churned")).alias("negative_to_positive"),
        F.when(n > 0, F.col("retained") / n).alias("no_churn_accuracy"),
    )


CLASS_BALANCE_SQL = f"""
WITH v AS ({_WIDE_SQL}), c AS (
  SELECT count(*) FILTER (WHERE churn_flag = 0) AS retained,
         count(*) FILTER (WHERE churn_flag = 1) AS churned, count(*) AS n FROM v
)
SELECT retained, churned,
       CASE WHEN n > 0 THEN churned / n END AS churned_share,
       CASE WHEN n > 0 THEN retained / n END AS retained_share,
       CASE WHEN churned > 0 THEN retained / churned END AS negative_to_positive,
       CASE WHEN n > 0 THEN retained / n END AS no_churn_accuracy
FROM c
"""


def class_histograms(wide: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histograms per column and churn class, each class over its own range.

    Values are unpivoted into (column, class, value) rows; the per-class
    ranges are a six-row table, so it is broadcast to the bin assignment.
    """
    long = wide.select(
        F.col("churn"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for c in HIST_COLUMNS
                ]
            )
        ),
    ).where(F.col("churn").isin("Yes", "No") & F.col("v").isNotNull())
    stats = long.groupBy("column_name", "churn").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    same = F.col("mn") == F.col("mx")
    stats = stats.select(
        "column_name",
        "churn",
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")

    def edge(i: Column) -> Column:
        return lo + i * (hi - lo) / F.lit(float(bins))

    i0 = F.least(F.greatest(F.floor((v - lo) / (hi - lo) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    i1 = F.when(v < edge(i0), i0 - 1).when((v >= edge(i0 + 1)) & (i0 < bins - 1), i0 + 1).otherwise(i0)
    counted = (
        long.join(F.broadcast(stats), ["column_name", "churn"])
        .select("column_name", "churn", (i1 + 1).alias("bin"))
        .groupBy("column_name", "churn", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = stats.select("column_name", "churn", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    return grid.join(counted, ["column_name", "churn", "bin"], "left").select(
        "column_name",
        "churn",
        b.cast("int").alias("bin"),
        edge(b - 1).alias("bin_start"),
        edge(b).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def churn_by_category(wide: DataFrame) -> DataFrame:
    """Rate per level of nine drivers in one grouped pass, marked against the overall rate."""
    long = wide.select(
        "churn_flag",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ),
    ).where(F.col("value").isNotNull())
    grouped = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn_flag").cast("long").alias("_churned")
    )
    total_rows = wide.agg(F.count(F.lit(1))).scalar()
    total_churned = wide.agg(F.coalesce(F.sum("churn_flag"), F.lit(0)).cast("long")).scalar()
    # Exact comparison of the two rates: churned / customers > total_churned / total_rows.
    above = (F.col("_churned").cast("decimal(38,0)") * total_rows) > (
        total_churned.cast("decimal(38,0)") * F.col("customers")
    )
    return grouped.select(
        "column_name",
        "value",
        F.col("customers").cast("long"),
        pct(F.col("_churned"), F.col("customers")).alias("churn_rate_pct"),
        above.alias("above_average"),
    )


CHURN_BY_CATEGORY_SQL = f"""
WITH v AS ({_WIDE_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, churn_flag FROM v" for c in CATEGORY_COLUMNS)}
),
tot AS (SELECT count(*) AS n, coalesce(sum(churn_flag), 0) AS k FROM v)
SELECT column_name, value, count(*) AS customers,
       {rate()} AS churn_rate_pct,
       CAST(sum(churn_flag) AS HUGEINT) * (SELECT n FROM tot) > (SELECT k FROM tot) * count(*) AS above_average
FROM long WHERE value IS NOT NULL
GROUP BY column_name, value
"""


def correlation_matrix(features: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r for every ordered pair of variables (NULL when either is constant).

    MLlib's ``Correlation`` reduces the rows to one Gramian with a tree
    aggregate; only the k x k matrix (225 numbers) reaches Spark's driver. One
    more aggregate tells which variables vary at all.
    """
    spark = features.sparkSession
    vec = features.select(
        array_to_vector(F.array(*[F.col(v).cast("double") for v in variables])).alias("v")
    )
    k = len(variables)
    # A constant variable has no correlation, not even with itself.
    varies = features.agg(*[(F.min(v) < F.max(v)).alias(v) for v in variables]).first()
    if any(varies):
        values = Correlation.corr(vec, "v").head()[0].toArray().tolist()
    else:
        values = [[math.nan] * k for _ in range(k)]
    for i, v in enumerate(variables):
        if not varies[v]:
            values[i][i] = math.nan
    rows = [
        (a, b, None if math.isnan(values[i][j]) else float(values[i][j]))
        for i, a in enumerate(variables)
        for j, b in enumerate(variables)
    ]
    return spark.createDataFrame(rows, "a string, b string, r double")


def target_correlation(matrix: DataFrame, target: str = "churn_flag") -> DataFrame:
    """Correlation of each feature with the target, 3 places, ascending by the unrounded r."""
    return (
        matrix.where((F.col("b") == target) & (F.col("a") != target))
        .select(F.col("a").alias("feature"), "r")
        .orderBy(F.asc_nulls_last("r"), "feature")
        .select("feature", round_half_up("r", 3).alias("r"))
    )


def collinear_pairs(matrix: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES, limit: float = 0.8) -> DataFrame:
    """Feature pairs (a listed before b) with |r| above ``limit``."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    ia, ib = F.element_at(order, F.col("a")), F.element_at(order, F.col("b"))
    return matrix.where(ia.isNotNull() & ib.isNotNull() & (ia < ib) & (F.abs(F.col("r")) > limit)).select(
        "a", "b", round_half_up("r", 3).alias("r")
    )


def _band(tenure: Column) -> Column:
    return (
        F.when((tenure >= 0) & (tenure <= 12), "0-12")
        .when((tenure > 12) & (tenure <= 24), "13-24")
        .when((tenure > 24) & (tenure <= 48), "25-48")
        .when(tenure > 48, "49+")
    )


def segment_pivot(wide: DataFrame) -> DataFrame:
    """Churn rate and size per contract and tenure band, bands as columns."""
    banded = wide.select("contract", "churn_flag", _band(F.col("tenure")).alias("band")).where(
        F.col("band").isNotNull() & F.col("contract").isNotNull()
    )
    aggs = []
    for band, suffix in PIVOT_BANDS:
        inside = F.col("band") == band
        n = F.count_if(inside)
        aggs.append(F.when(n > 0, F.sum(F.when(inside, F.col("churn_flag"))) * 100.0 / n).alias(f"rate_{suffix}"))
        aggs.append(n.cast("long").alias(f"n_{suffix}"))
    return banded.groupBy("contract").agg(*aggs)


SEGMENT_PIVOT_SQL = f"""
WITH v AS ({_WIDE_SQL}), b AS (
  SELECT contract, churn_flag,
         CASE WHEN tenure >= 0 AND tenure <= 12 THEN '0-12' WHEN tenure > 12 AND tenure <= 24 THEN '13-24'
              WHEN tenure > 24 AND tenure <= 48 THEN '25-48' WHEN tenure > 48 THEN '49+' END AS band
  FROM v
)
SELECT contract,
       {", ".join(f"CASE WHEN count(*) FILTER (WHERE band = '{b}') > 0 THEN CAST(sum(churn_flag) FILTER (WHERE band = '{b}') AS DOUBLE) * 100.0 / count(*) FILTER (WHERE band = '{b}') END AS rate_{s}, count(*) FILTER (WHERE band = '{b}') AS n_{s}" for b, s in PIVOT_BANDS)}
FROM b WHERE band IS NOT NULL AND contract IS NOT NULL
GROUP BY contract
"""


def worst_segment(pivot: DataFrame) -> DataFrame:
    """The contract and band cell with the highest rate; ties to the first contract, then band."""
    cells = pivot.select(
        "contract",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("band_index"),
                        F.lit(band).alias("tenure_group"),
                        F.col(f"rate_{s}").alias("rate"),
                        F.col(f"n_{s}").alias("customers"),
                    )
                    for i, (band, s) in enumerate(PIVOT_BANDS)
                ]
            )
        ),
    ).where(F.col("rate").isNotNull())
    return (
        cells.orderBy(F.desc("rate"), F.asc("contract"), F.asc("band_index"))
        .limit(1)
        .select("contract", "tenure_group", round_half_up("rate", 1).alias("churn_pct"), "customers")
    )


WORST_SEGMENT_SQL = f"""
WITH p AS ({SEGMENT_PIVOT_SQL}), cells AS (
  {" UNION ALL ".join(f"SELECT contract, {i} AS band_index, '{b}' AS tenure_group, rate_{s} AS rate, n_{s} AS customers FROM p" for i, (b, s) in enumerate(PIVOT_BANDS))}
)
SELECT contract, tenure_group, round(rate, 1) AS churn_pct, customers
FROM cells WHERE rate IS NOT NULL
ORDER BY rate DESC, contract ASC, band_index ASC
LIMIT 1
"""


def service_depth_curve(wide: DataFrame) -> DataFrame:
    """Churn rate (unrounded share) and size by the number of add-ons held exactly 'Yes'."""
    return (
        wide.groupBy(addon_count_exact().alias("total_services"))
        .agg(F.avg("churn_flag").alias("churn_rate"), F.count(F.lit(1)).alias("customers"))
        .orderBy("total_services")
    )


def mrr_lost_by_contract(wide: DataFrame) -> DataFrame:
    """Churned recurring revenue per contract, largest first."""
    return (
        wide.where((F.col("churn_flag") == 1) & F.col("contract").isNotNull())
        .groupBy("contract")
        .agg(F.sum("monthly_charges").cast("double").alias("mrr_lost"))
        .orderBy(F.desc("mrr_lost"), "contract")
    )


MRR_LOST_BY_CONTRACT_SQL = f"""
WITH v AS ({_WIDE_SQL})
SELECT contract, CAST(sum(monthly_charges) AS DOUBLE) AS mrr_lost
FROM v WHERE churn_flag = 1 AND contract IS NOT NULL
GROUP BY contract ORDER BY mrr_lost DESC, contract
"""


def feature_separation(features: DataFrame, names: tuple[str, ...] = SEPARATION_FEATURES) -> DataFrame:
    """Class means and correlation with churn of each feature, strongest first."""
    y = F.col("churn_flag").cast("double")
    aggs = [F.stddev_pop(y).alias("sy")]
    for i, f in enumerate(names):
        x = F.col(f).cast("double")
        aggs += [
            F.avg(F.when(F.col("churn_flag") == 1, x)).alias(f"m1_{i}"),
            F.avg(F.when(F.col("churn_flag") == 0, x)).alias(f"m0_{i}"),
            F.stddev_pop(x).alias(f"sx_{i}"),
            F.covar_pop(x, y).alias(f"c_{i}"),
        ]
    stats = features.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            round_half_up(F.col(f"m1_{i}"), 3).alias("churned_mean"),
            round_half_up(F.col(f"m0_{i}"), 3).alias("retained_mean"),
            round_half_up(
                F.when((F.col(f"sx_{i}") > 0) & (F.col("sy") > 0), F.col(f"c_{i}") / (F.col(f"sx_{i}") * F.col("sy"))), 3
            ).alias("r_with_churn"),
        )
        for i, f in enumerate(names)
    ]
    return (
        stats.select(F.inline(F.array(*entries)))
        .orderBy(F.desc_nulls_last(F.abs("r_with_churn")), "feature")
    )


def flag_lift(features: DataFrame, flag: str = "new_customer_risk_flag") -> DataFrame:
    """Churn inside and outside a flagged segment."""
    return (
        features.groupBy(F.col(flag).alias("flag"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("churn_flag").cast("long").alias("churned"),
            F.avg("churn_flag").alias("churn_rate"),
        )
        .orderBy("flag")
    )


FLAG_LIFT_SQL = f"""
WITH v AS ({_WIDE_SQL})
SELECT CAST(coalesce(coalesce(tenure, 0) < 6 AND contract = 'Month-to-month' AND tech_support = 'No', false) AS INTEGER)
         AS flag,
       count(*) AS customers, CAST(sum(churn_flag) AS BIGINT) AS churned, avg(churn_flag) AS churn_rate
FROM v GROUP BY 1 ORDER BY 1
"""


def _corr_sql() -> str:
    variables = CORRELATION_VARIABLES
    parts = []
    for a in variables:
        for b in variables:
            if a == b:
                r = f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
                    f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END"
                )
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM f")
    return f"""
WITH e AS ({_features_with_label_sql()}), f AS (SELECT * FROM e)
{" UNION ALL ".join(parts)}
"""


def _features_with_label_sql() -> str:
    from churnscope.functions.features import engineer_features_sql

    return f"WITH v AS ({_WIDE_SQL}) SELECT * FROM ({engineer_features_sql('v', ('customer_id', 'churn_flag'))})"


CORRELATION_MATRIX_SQL = _corr_sql()

TARGET_CORRELATION_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT a AS feature, round(r, 3) AS r FROM m
WHERE b = 'churn_flag' AND a <> 'churn_flag'
"""

COLLINEAR_PAIRS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
o AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i})" for i, f in enumerate(NUMERIC_FEATURES))}) t(name, pos))
SELECT m.a, m.b, round(m.r, 3) AS r
FROM m JOIN o oa ON oa.name = m.a JOIN o ob ON ob.name = m.b
WHERE oa.pos < ob.pos AND abs(m.r) > 0.8
"""

FEATURE_SEPARATION_SQL = f"""
WITH f AS ({_features_with_label_sql()})
{" UNION ALL ".join(
    f"SELECT '{c}' AS feature, round(avg({c}) FILTER (WHERE churn_flag = 1), 3) AS churned_mean, "
    f"round(avg({c}) FILTER (WHERE churn_flag = 0), 3) AS retained_mean, "
    f"round(CASE WHEN stddev_pop({c}) > 0 AND stddev_pop(churn_flag) > 0 THEN covar_pop({c}, churn_flag) "
    f"/ (stddev_pop({c}) * stddev_pop(churn_flag)) END, 3) AS r_with_churn FROM f"
    for c in SEPARATION_FEATURES)}
"""

SERVICE_DEPTH_CURVE_SQL = f"""
WITH v AS ({_WIDE_SQL})
SELECT CAST({" + ".join(f"(CASE WHEN {a} = 'Yes' THEN 1 ELSE 0 END)" for a in ("online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"))} AS INTEGER) AS total_services,
       avg(churn_flag) AS churn_rate, count(*) AS customers
FROM v GROUP BY 1 ORDER BY 1
"""
