"""The fifteen business questions over the warehouse.

Each question takes the warehouse tables it needs and inner-joins them on
``customer_id`` as stored: repeated keys multiply rows and unmatched rows
drop out, exactly like the SQL the questions were first written in.
Group values are taken as stored (case, spaces and NULL form their own
groups). Rates are ``100 x mean(churn_flag)`` and money means are rounded
half up on exact cents (see ``functions.rounding``).

Scale notes: every join is an equi-join on ``customer_id``; Spark
hash-partitions each table once on that key and later joins on the same
key reuse the partitioning. The joins ask for this with a hint: by its small
files a table may look fit to be copied to every task, while its rows take
many times that memory and would all pass through Spark's driver. Every
group-by is on a handful of low cardinality columns, so partial (map-side)
aggregation leaves a few rows per task to shuffle, however skewed a group is.

Each question has a DuckDB reference SQL constant next to it, used by the
tests as an independent statement of the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.rounding import cents, pct, ratio_half_up
from churnscope.functions.sqlfrag import hu, mean_money, mrr, rate
from churnscope.sources.tables import ADDONS

KEY = "customer_id"


def _rows() -> Column:
    return F.count(F.lit(1))


def _churned() -> Column:
    return F.sum("churn_flag").cast("long")


def _rate() -> Column:
    return pct(F.sum("churn_flag"), F.count(F.lit(1)))


def _mrr() -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("churn_flag") == 1, F.col("monthly_charges"))), F.lit(0)
    ).cast("double")


def _mean_money(col: str = "monthly_charges", places: int = 2) -> Column:
    return ratio_half_up(F.sum(cents(col)), F.count(col) * 100, places)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def overall_churn(churn_status: DataFrame) -> DataFrame:
    """Headline churn over every stored churn_status row."""
    return churn_status.agg(
        _rows().alias("total_customers"),
        _churned().alias("churned_customers"),
        _rate().alias("churn_rate_pct"),
    )


OVERALL_CHURN_SQL = f"""
SELECT count(*) AS total_customers,
       CAST(sum(churn_flag) AS BIGINT) AS churned_customers,
       {rate()} AS churn_rate_pct
FROM churn_status
"""


def revenue_lost(accounts: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Monthly and annual revenue lost to churners, and their mean bill."""
    joined = accounts.select(KEY, "monthly_charges").join(
        churn_status.where(F.col("churn_flag") == 1).select(KEY).hint("merge"), KEY
    )
    total = F.sum("monthly_charges")
    return joined.agg(
        _rows().alias("churned_customers"),
        total.cast("double").alias("monthly_revenue_lost"),
        (total * 12).cast("double").alias("annualised_revenue_lost"),
        _mean_money().alias("avg_monthly_charge_of_churner"),
    )


REVENUE_LOST_SQL = f"""
SELECT count(*) AS churned_customers,
       CAST(sum(a.monthly_charges) AS DOUBLE) AS monthly_revenue_lost,
       CAST(sum(a.monthly_charges) * 12 AS DOUBLE) AS annualised_revenue_lost,
       {mean_money('a.monthly_charges')} AS avg_monthly_charge_of_churner
FROM accounts a JOIN churn_status ch USING (customer_id)
WHERE ch.churn_flag = 1
"""


def churn_by_contract(accounts: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Churn rate and revenue at risk per contract type."""
    joined = accounts.select(KEY, "contract", "monthly_charges").join(
        churn_status.select(KEY, "churn_flag").hint("merge"), KEY
    )
    return (
        joined.groupBy("contract")
        .agg(
            _rows().alias("customers"),
            _churned().alias("churned"),
            _rate().alias("churn_rate_pct"),
            _mrr().alias("mrr_at_risk"),
        )
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("contract"))
    )


CHURN_BY_CONTRACT_SQL = f"""
SELECT a.contract, count(*) AS customers,
       CAST(sum(ch.churn_flag) AS BIGINT) AS churned,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {mrr('ch.churn_flag', 'a.monthly_charges')} AS mrr_at_risk
FROM accounts a JOIN churn_status ch USING (customer_id)
GROUP BY a.contract
ORDER BY churn_rate_pct DESC NULLS LAST, a.contract ASC NULLS FIRST
"""


def churn_by_internet(
    services: DataFrame, churn_status: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Churn rate and mean bill per internet service type."""
    joined = (
        services.select(KEY, "internet_service")
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
        .join(accounts.select(KEY, "monthly_charges").hint("merge"), KEY)
    )
    return (
        joined.groupBy("internet_service")
        .agg(
            _rows().alias("customers"),
            _rate().alias("churn_rate_pct"),
            _mean_money().alias("avg_monthly_charge"),
        )
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("internet_service"))
    )


CHURN_BY_INTERNET_SQL = f"""
SELECT s.internet_service, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {mean_money('a.monthly_charges')} AS avg_monthly_charge
FROM services s JOIN churn_status ch USING (customer_id)
JOIN accounts a USING (customer_id)
GROUP BY s.internet_service
ORDER BY churn_rate_pct DESC NULLS LAST, s.internet_service ASC NULLS FIRST
"""


def churner_profile(
    customers: DataFrame, accounts: DataFrame, churn_status: DataFrame
) -> DataFrame:
    """Tenure and spend of churned against retained subscribers."""
    joined = (
        customers.select(KEY, "tenure")
        .join(accounts.select(KEY, "monthly_charges", "total_charges").hint("merge"), KEY)
        .join(churn_status.select(KEY, "churn").hint("merge"), KEY)
    )
    return joined.groupBy("churn").agg(
        _rows().alias("customers"),
        ratio_half_up(F.sum("tenure"), F.count("tenure"), 1).alias("avg_tenure_months"),
        F.min("tenure").alias("min_tenure"),
        F.max("tenure").alias("max_tenure"),
        _mean_money().alias("avg_monthly_charges"),
        ratio_half_up(
            F.sum(cents(F.coalesce(F.col("total_charges"), F.lit(0)))), _rows() * 100, 2
        ).alias("avg_total_charges"),
    )


CHURNER_PROFILE_SQL = f"""
SELECT ch.churn, count(*) AS customers,
       {hu('sum(c.tenure)', 'count(c.tenure)', 1)} AS avg_tenure_months,
       min(c.tenure) AS min_tenure, max(c.tenure) AS max_tenure,
       {mean_money('a.monthly_charges')} AS avg_monthly_charges,
       {hu('sum(coalesce(a.total_charges, 0)) * 100', 'count(*) * 100', 2)} AS avg_total_charges
FROM customers c JOIN accounts a USING (customer_id)
JOIN churn_status ch USING (customer_id)
GROUP BY ch.churn
"""


def churn_by_payment(accounts: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Churn rate per payment method."""
    joined = accounts.select(KEY, "payment_method").join(
        churn_status.select(KEY, "churn_flag").hint("merge"), KEY
    )
    return (
        joined.groupBy("payment_method")
        .agg(_rows().alias("customers"), _rate().alias("churn_rate_pct"))
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("payment_method"))
    )


CHURN_BY_PAYMENT_SQL = f"""
SELECT a.payment_method, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct
FROM accounts a JOIN churn_status ch USING (customer_id)
GROUP BY a.payment_method
ORDER BY churn_rate_pct DESC NULLS LAST, a.payment_method ASC NULLS FIRST
"""


def top_churn_segments(
    accounts: DataFrame, churn_status: DataFrame, min_size: int = 100, limit: int = 5
) -> DataFrame:
    """The highest-churn contract and payment segments of at least ``min_size`` rows."""
    joined = accounts.select(KEY, "contract", "payment_method", "monthly_charges").join(
        churn_status.select(KEY, "churn_flag").hint("merge"), KEY
    )
    return (
        joined.groupBy("contract", "payment_method")
        .agg(
            _rows().alias("customers"),
            _rate().alias("churn_rate_pct"),
            _mrr().alias("mrr_at_risk"),
        )
        .where(F.col("customers") >= min_size)
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("contract", "payment_method"))
        .limit(limit)
    )


TOP_CHURN_SEGMENTS_SQL = f"""
SELECT a.contract, a.payment_method, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {mrr('ch.churn_flag', 'a.monthly_charges')} AS mrr_at_risk
FROM accounts a JOIN churn_status ch USING (customer_id)
GROUP BY a.contract, a.payment_method
HAVING count(*) >= 100
ORDER BY churn_rate_pct DESC NULLS LAST, a.contract ASC NULLS FIRST,
         a.payment_method ASC NULLS FIRST
LIMIT 5
"""


def churn_by_tech_support(services: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Churn with and without tech support among internet subscribers."""
    joined = (
        services.where(F.col("internet_service") != "No")
        .select(KEY, "tech_support")
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
    )
    return (
        joined.groupBy("tech_support")
        .agg(_rows().alias("customers"), _rate().alias("churn_rate_pct"))
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("tech_support"))
    )


CHURN_BY_TECH_SUPPORT_SQL = f"""
SELECT s.tech_support, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct
FROM services s JOIN churn_status ch USING (customer_id)
WHERE s.internet_service <> 'No'
GROUP BY s.tech_support
ORDER BY churn_rate_pct DESC NULLS LAST, s.tech_support ASC NULLS FIRST
"""


def new_customer_segment(
    customers: DataFrame, accounts: DataFrame, services: DataFrame, churn_status: DataFrame
) -> DataFrame:
    """New month-to-month subscribers without tech support: size, churn and revenue at risk."""
    joined = (
        customers.where(F.col("tenure") < 6)
        .select(KEY)
        .join(
            accounts.where(F.col("contract") == "Month-to-month").select(KEY, "monthly_charges").hint("merge"),
            KEY,
        )
        .join(services.where(F.col("tech_support") == "No").select(KEY).hint("merge"), KEY)
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
    )
    return joined.agg(
        _rows().alias("customers"),
        _churned().alias("churned"),
        _rate().alias("churn_rate_pct"),
        _mrr().alias("mrr_at_risk"),
    )


NEW_CUSTOMER_SEGMENT_SQL = f"""
SELECT count(*) AS customers,
       CAST(sum(ch.churn_flag) AS BIGINT) AS churned,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {mrr('ch.churn_flag', 'a.monthly_charges')} AS mrr_at_risk
FROM customers c JOIN accounts a USING (customer_id)
JOIN services s USING (customer_id)
JOIN churn_status ch USING (customer_id)
WHERE c.tenure < 6 AND a.contract = 'Month-to-month' AND s.tech_support = 'No'
"""


def addon_count_exact(prefix: str = "") -> Column:
    """Add-ons whose value is exactly 'Yes' (no trimming), 0 to 6."""
    total = F.lit(0)
    for name in ADDONS:
        total = total + F.coalesce((F.col(prefix + name) == "Yes").cast("int"), F.lit(0))
    return total.cast("int")


def churn_by_addon_count(
    services: DataFrame, churn_status: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Churn rate and mean bill by the number of add-ons held."""
    joined = (
        services.select(KEY, addon_count_exact().alias("total_services"))
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
        .join(accounts.select(KEY, "monthly_charges").hint("merge"), KEY)
    )
    return (
        joined.groupBy("total_services")
        .agg(
            _rows().alias("customers"),
            _rate().alias("churn_rate_pct"),
            _mean_money().alias("avg_monthly_charge"),
        )
        .orderBy("total_services")
    )


_ADDON_SUM_SQL = " + ".join(f"(CASE WHEN {a} = 'Yes' THEN 1 ELSE 0 END)" for a in ADDONS)

CHURN_BY_ADDON_COUNT_SQL = f"""
WITH svc AS (
  SELECT customer_id, CAST({_ADDON_SUM_SQL} AS INTEGER) AS total_services FROM services
)
SELECT svc.total_services, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {mean_money('a.monthly_charges')} AS avg_monthly_charge
FROM svc JOIN churn_status ch USING (customer_id)
JOIN accounts a USING (customer_id)
GROUP BY svc.total_services
ORDER BY svc.total_services
"""


def report_tenure_band(tenure: Column) -> Column:
    """Tenure band labels of the business report; NULL tenure falls in the last band."""
    return (
        F.when(tenure <= 12, "00-12 months")
        .when(tenure <= 24, "13-24 months")
        .when(tenure <= 48, "25-48 months")
        .otherwise("49+ months")
    )


def churn_by_tenure(customers: DataFrame, churn_status: DataFrame) -> DataFrame:
    """Churn by tenure band."""
    joined = customers.select(KEY, report_tenure_band(F.col("tenure")).alias("tenure_group")).join(
        churn_status.select(KEY, "churn_flag").hint("merge"), KEY
    )
    return (
        joined.groupBy("tenure_group")
        .agg(_rows().alias("customers"), _churned().alias("churned"), _rate().alias("churn_rate_pct"))
        .orderBy("tenure_group")
    )


CHURN_BY_TENURE_SQL = f"""
SELECT CASE WHEN c.tenure <= 12 THEN '00-12 months'
            WHEN c.tenure <= 24 THEN '13-24 months'
            WHEN c.tenure <= 48 THEN '25-48 months'
            ELSE '49+ months' END AS tenure_group,
       count(*) AS customers,
       CAST(sum(ch.churn_flag) AS BIGINT) AS churned,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct
FROM customers c JOIN churn_status ch USING (customer_id)
GROUP BY 1
ORDER BY 1
"""


def price_band(monthly: Column) -> Column:
    """Monthly price band labels; NULL falls in the last band."""
    return (
        F.when(monthly < 35, "A. under $35")
        .when(monthly < 60, "B. $35-60")
        .when(monthly < 85, "C. $60-85")
        .when(monthly < 105, "D. $85-105")
        .otherwise("E. $105+")
    )


def churn_by_price_band(
    accounts: DataFrame, customers: DataFrame, churn_status: DataFrame
) -> DataFrame:
    """Churn and mean tenure by monthly price band."""
    joined = (
        accounts.select(KEY, price_band(F.col("monthly_charges")).alias("charge_band"))
        .join(customers.select(KEY, "tenure").hint("merge"), KEY)
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
    )
    return (
        joined.groupBy("charge_band")
        .agg(
            _rows().alias("customers"),
            _rate().alias("churn_rate_pct"),
            ratio_half_up(F.sum("tenure"), F.count("tenure"), 1).alias("avg_tenure"),
        )
        .orderBy("charge_band")
    )


CHURN_BY_PRICE_BAND_SQL = f"""
SELECT CASE WHEN a.monthly_charges < 35 THEN 'A. under $35'
            WHEN a.monthly_charges < 60 THEN 'B. $35-60'
            WHEN a.monthly_charges < 85 THEN 'C. $60-85'
            WHEN a.monthly_charges < 105 THEN 'D. $85-105'
            ELSE 'E. $105+' END AS charge_band,
       count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
       {hu('sum(c.tenure)', 'count(c.tenure)', 1)} AS avg_tenure
FROM accounts a JOIN customers c USING (customer_id)
JOIN churn_status ch USING (customer_id)
GROUP BY 1
ORDER BY 1
"""


def churn_by_demographics(
    customers: DataFrame, churn_status: DataFrame, min_size: int = 100
) -> DataFrame:
    """Churn by senior status, partner and dependents for segments of at least ``min_size``."""
    segment = F.when(F.col("senior_citizen") == 1, "Senior").otherwise("Non-senior")
    joined = customers.select(KEY, segment.alias("segment"), "partner", "dependents").join(
        churn_status.select(KEY, "churn_flag").hint("merge"), KEY
    )
    return (
        joined.groupBy("segment", "partner", "dependents")
        .agg(_rows().alias("customers"), _rate().alias("churn_rate_pct"))
        .where(F.col("customers") >= min_size)
        .orderBy(F.desc_nulls_last("churn_rate_pct"), *_asc("segment", "partner", "dependents"))
    )


CHURN_BY_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN c.senior_citizen = 1 THEN 'Senior' ELSE 'Non-senior' END AS segment,
       c.partner, c.dependents, count(*) AS customers,
       {rate('sum(ch.churn_flag)')} AS churn_rate_pct
FROM customers c JOIN churn_status ch USING (customer_id)
GROUP BY 1, 2, 3
HAVING count(*) >= 100
ORDER BY churn_rate_pct DESC NULLS LAST, segment ASC NULLS FIRST,
         c.partner ASC NULLS FIRST, c.dependents ASC NULLS FIRST
"""


def revenue_risk_share(
    accounts: DataFrame, services: DataFrame, churn_status: DataFrame, limit: int = 6
) -> DataFrame:
    """The contract and internet segments holding the most churned revenue, with their share.

    The denominator is the churned revenue of accounts joined to churn_status
    alone; it is one number, attached as a scalar subquery rather than a join.
    """
    churners = churn_status.where(F.col("churn_flag") == 1).select(KEY)
    total_cents = accounts.select(KEY, "monthly_charges").join(churners.hint("merge"), KEY).agg(
        F.sum(cents("monthly_charges")).alias("total_cents")
    )
    joined = (
        accounts.select(KEY, "contract", "monthly_charges")
        .join(services.select(KEY, "internet_service").hint("merge"), KEY)
        .join(churn_status.select(KEY, "churn_flag").hint("merge"), KEY)
    )
    grouped = joined.groupBy("contract", "internet_service").agg(
        _rows().alias("customers"),
        _rate().alias("churn_rate_pct"),
        _mrr().alias("mrr_at_risk"),
        F.coalesce(
            F.sum(F.when(F.col("churn_flag") == 1, cents("monthly_charges"))), F.lit(0)
        ).alias("_group_cents"),
    )
    return (
        grouped.withColumn(
            "pct_of_total_mrr_at_risk",
            ratio_half_up(F.col("_group_cents") * 100, total_cents.scalar(), 1),
        )
        .drop("_group_cents")
        .orderBy(F.desc_nulls_last("mrr_at_risk"), *_asc("contract", "internet_service"))
        .limit(limit)
    )


REVENUE_RISK_SHARE_SQL = f"""
WITH total AS (
  SELECT CAST(sum(a.monthly_charges) * 100 AS BIGINT) AS cents
  FROM accounts a JOIN churn_status ch USING (customer_id)
  WHERE ch.churn_flag = 1
), grp AS (
  SELECT a.contract, s.internet_service, count(*) AS customers,
         {rate('sum(ch.churn_flag)')} AS churn_rate_pct,
         {mrr('ch.churn_flag', 'a.monthly_charges')} AS mrr_at_risk,
         CAST(coalesce(sum(CASE WHEN ch.churn_flag = 1 THEN a.monthly_charges END), 0) * 100
              AS BIGINT) AS grp_cents
  FROM accounts a JOIN services s USING (customer_id)
  JOIN churn_status ch USING (customer_id)
  GROUP BY a.contract, s.internet_service
)
SELECT contract, internet_service, customers, churn_rate_pct, mrr_at_risk,
       {hu('grp_cents * 100', '(SELECT cents FROM total)', 1)} AS pct_of_total_mrr_at_risk
FROM grp
ORDER BY mrr_at_risk DESC NULLS LAST, contract ASC NULLS FIRST,
         internet_service ASC NULLS FIRST
LIMIT 6
"""
