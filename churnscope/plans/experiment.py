"""A holdout among the subscribers flagged for outreach, to measure what the outreach saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.prep import SEED, rank_within, seeded_hash


def assign_arms(predictions: DataFrame, every: int = 5, seed: int = SEED) -> DataFrame:
    """Hold out one in ``every`` flagged customers, with the same risk in both arms.

    Customers are lined up by their highest ``churn_probability``, equal ones in
    random order, and cut into blocks of ``every``; each block gives one customer
    to the holdout. So among those above any risk, the holdout has its share, give
    or take one. Places are taken in two levels, within a probability and over all
    probabilities, so that no task sees the whole line. Probabilities are rounded,
    so there are few different ones. Returns ``customer_id``, ``churn_probability``
    and ``arm`` ('holdout' or 'contact').
    """
    flagged = (
        predictions.groupBy("customer_id")
        .agg(F.max("churn_probability").alias("churn_probability"), F.max("flagged_for_outreach").alias("flagged"))
        .where("flagged")
        .drop("flagged")
    )
    higher = Window.orderBy(F.desc("churn_probability")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = flagged.groupBy("churn_probability").agg(F.count("*").alias("size"))
    ahead = sizes.select("churn_probability", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("ahead"))
    placed = rank_within(flagged, "churn_probability", seeded_hash(seed, "customer_id"), F.col("customer_id"))
    place = F.col("ahead") + F.col("_rank")
    drawn = F.pmod(seeded_hash(seed + 1, F.floor(place / every)), F.lit(every))
    arm = F.when(place % every == drawn, "holdout").otherwise("contact")
    return placed.join(ahead, "churn_probability").select("customer_id", "churn_probability", arm.alias("arm"))
