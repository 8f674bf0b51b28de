"""Planning retention work: whom to call first, and which offer changes a subscriber's risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.features import MANUAL_PAYMENTS, NEW_CUSTOMER_MONTHS, engineer_features
from churnscope.functions.rounding import round_half_up
from churnscope.operators import scoring
from churnscope.operators.evaluation import OFFER_COST, SAVE_RATE
from churnscope.operators.explain import LinearModel, with_linear_scores
from churnscope.plans.book import requests_from_view
from churnscope.sources.tables import PROTECTION_ADDONS


def call_list(spark: SparkSession, predictions: DataFrame, out_dir: str) -> DataFrame:
    """Flagged customers in the order in which calls pay most, with running cost and value.

    A call is worth the share of customers it saves, times the risk and the
    revenue at risk, less its cost; a customer stored several times counts with
    the most valuable row. The line is cut into ranges of equal size, which are
    written to ``out_dir``; counts and sums of whole ranges give each range its
    start, so that no task sees the whole line.
    """
    risk = F.col("churn_probability").cast("decimal(5,4)")
    revenue = F.col("revenue_at_risk_annual").cast("decimal(12,2)")
    saved = F.lit(SAVE_RATE).cast("decimal(3,2)") * risk * revenue
    value = F.round(saved - F.lit(OFFER_COST).cast("decimal(5,2)"), 2).cast("decimal(14,2)")
    # Of equal values the higher risk wins, then the first action by name.
    best = F.struct(-value, -F.col("churn_probability"), "recommended_action")
    customers = (
        predictions.where("flagged_for_outreach")
        .withColumn("value", value)
        .groupBy("customer_id")
        .agg(F.min_by(F.struct("value", "churn_probability", "recommended_action"), best).alias("row"))
        .select("customer_id", "row.*")
    )
    ranges = customers.repartitionByRange(F.desc("value"), "customer_id").withColumn("range", F.spark_partition_id())
    ranges.write.parquet(out_dir)
    line = spark.read.schema(ranges.schema).parquet(out_dir)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = line.groupBy("range").agg(F.count("*").alias("size"), F.sum("value").alias("sum"))
    ahead = sizes.select(
        "range",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("ahead"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("value_ahead"),
    )
    inside = Window.partitionBy("range").orderBy(F.desc("value"), "customer_id")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priority = F.col("ahead") + F.row_number().over(inside)
    return line.join(ahead, "range").select(
        priority.alias("priority"),
        "customer_id",
        "churn_probability",
        F.col("value").cast("double").alias("expected_value"),
        (priority * OFFER_COST).alias("total_cost"),
        (F.col("value_ahead") + F.sum("value").over(so_far)).cast("double").alias("total_value"),
        "recommended_action",
    )


def _best_protection(model: LinearModel, is_new: bool) -> Column:
    """The add-on among those answered 'No' that lowers the risk most; null if there is none.

    All four count alike in the derived features, but for the flag of new
    customers without tech support, so the model alone gives their order.
    """
    weight = {s.name: s.coefficient / s.scale for s in model.slots}

    def effect(addon: str) -> float:
        lifted = weight.get("new_customer_risk_flag", 0.0) if is_new and addon == "tech_support" else 0.0
        return weight.get(f"{addon}_Yes", 0.0) - weight.get(f"{addon}_No", 0.0) - lifted

    ordered = sorted(PROTECTION_ADDONS, key=effect)
    return F.coalesce(*[F.when(F.col(f"plan.{a}") == "No", F.lit(a)) for a in ordered])


def offer_simulation(wide: DataFrame, model: LinearModel) -> DataFrame:
    """Churn risk of every valid subscriber now and after each offer that would change the plan.

    Returns one row per subscriber row and offer, with the field it changes
    scored anew; protection is added where it lowers the risk most. All of it is
    a projection over each row, so repeated rows stay apart without a shuffle.
    """

    def scored(rows: DataFrame, *keep: str) -> DataFrame:
        found = with_linear_scores(engineer_features(rows, keep=keep), model)
        return found.select(*keep, round_half_up("churn_probability", 4).alias("found"))

    defaulted = scoring.apply_defaults(requests_from_view(wide), keep=("customer_id",))
    valid = scoring.estimate_total_charges(scoring.with_validation(defaulted).where("valid"))
    now = scored(valid.withColumn("plan", F.struct(*scoring.REQUEST_FIELDS)), "customer_id", "plan")

    plan = lambda field: F.col(f"plan.{field}")
    monthly, online = plan("contract") == "Month-to-month", plan("internet_service") != "No"
    is_new = monthly & (plan("tenure") < NEW_CUSTOMER_MONTHS)
    protection = F.when(is_new, _best_protection(model, True)).otherwise(_best_protection(model, False))
    change = lambda offer, field, value: F.struct(F.lit(offer).alias("offer"), field.alias("field"), F.lit(value).alias("value"))
    offers = F.array(
        F.when(monthly, change("offer_term_contract", F.lit("contract"), "One year")),
        F.when(online & (plan("tech_support") == "No"), change("bundle_tech_support", F.lit("tech_support"), "Yes")),
        F.when(online & protection.isNotNull(), change("add_protection", protection, "Yes")),
        F.when(
            plan("payment_method").isin(*MANUAL_PAYMENTS),
            change("move_to_autopay", F.lit("payment_method"), "Credit card (automatic)"),
        ),
    )
    offered = now.select(
        "customer_id", F.col("found").alias("risk_now"), "plan", F.inline(F.array_compact(offers))
    )
    changeable = ("contract", "payment_method", *PROTECTION_ADDONS)
    changed = offered.select(
        "customer_id",
        "risk_now",
        "offer",
        *[
            F.when(F.col("field") == f, F.col("value")).otherwise(plan(f)).alias(f) if f in changeable else plan(f).alias(f)
            for f in scoring.REQUEST_FIELDS
        ],
    )
    return scored(changed, "customer_id", "offer", "risk_now").select(
        "customer_id", "offer", F.col("risk_now").alias("churn_probability"), F.col("found").alias("offer_probability")
    )
