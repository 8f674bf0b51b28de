"""Today's risk of every customer, kept up to date from the stream of scoring requests.

The state holds one row per customer: the newest valid request by client time
and the number of valid requests. A late request is counted but never replaces a
newer one. Each micro-batch scores only the customers that changed and writes
them to a folder named by its number, so a batch that runs again overwrites
itself. The current table is the last row written for each customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import scoring
from churnscope.operators.explain import LinearModel
from churnscope.plans.book import score_valid_requests
from churnscope.streaming.requests import distinct_requests, start_query

COLUMNS = (
    "customer_id",
    "request_id",
    "submitted_at",
    "churn_probability",
    "risk_level",
    "flagged_for_outreach",
    "revenue_at_risk_annual",
    "recommended_action",
    "requests",
)


def newest_requests(requests: DataFrame) -> DataFrame:
    """Newest valid request per customer, ties to the higher id, and the number of valid ones."""
    defaulted = scoring.apply_defaults(requests, keep=("request_id", "customer_id", "submitted_at"))
    valid = scoring.with_validation(defaulted).where(F.col("valid") & F.col("customer_id").isNotNull())
    newest = F.max(F.struct("submitted_at", "request_id", *scoring.REQUEST_FIELDS))
    return valid.groupBy("customer_id").agg(newest.alias("newest"), F.count("*").alias("requests")).select(
        "customer_id", "newest.*", "requests"
    )


def start_current_risk(
    spark: SparkSession,
    source: str,
    schema,
    model: LinearModel,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over request files under ``source``; returns the StreamingQuery."""

    def write(changed: DataFrame, batch_id: int) -> None:
        # Written first, so that the state is updated apart from the scoring.
        newest = f"{newest_dir}/batch={batch_id}"
        changed.write.mode("overwrite").parquet(newest)
        session = changed.sparkSession
        scored = score_valid_requests(
            session.read.parquet(newest), model, ("customer_id", "request_id", "submitted_at", "requests")
        )
        scored.select(*COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    newest_dir = f"{checkpoint}-newest"
    stream = newest_requests(distinct_requests(spark, source, schema, files_per_trigger))
    return start_query(stream.writeStream.outputMode("update").foreachBatch(write), spark, checkpoint, available_now)


def read_current_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per customer: the one that its last batch wrote."""
    rows = spark.read.parquet(out_dir)
    last = F.max_by(F.struct(*COLUMNS), "batch")
    return rows.groupBy("customer_id").agg(last.alias("last")).select("last.*")


def current_risk(spark: SparkSession, source: str, model: LinearModel, run_dir: str) -> DataFrame:
    """Run the stream to the end of the available log and return the table of current risks."""
    schema = spark.read.parquet(source).schema
    start_current_risk(spark, source, schema, model, f"{run_dir}/current", f"{run_dir}/checkpoint").awaitTermination()
    return read_current_risk(spark, f"{run_dir}/current")
