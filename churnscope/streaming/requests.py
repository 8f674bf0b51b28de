"""Score logged scoring requests as a stream, exactly once per request.

The request log is read with the file source in arrival order. A request
delivered twice is dropped by its ``request_id``. Requests may come days late
and their copies later still, so every id seen is kept for good: the state
grows with the number of requests, on disk and not in memory. Each micro-batch is defaulted, validated and scored by
the same path as the nightly book job, then written with ``foreachBatch``
into folders keyed by batch id: a batch replayed after a restart
overwrites its own folder, so the appended table holds every request
exactly once. The checkpoint (offsets, commits and dedup state) lives in
the shared folder, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnscope.operators import scoring
from churnscope.operators.explain import LinearModel
from churnscope.plans.book import score_valid_requests

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAM_COLUMNS = (
    "request_id",
    "customer_id",
    "received_at",
    "churn_probability",
    "risk_level",
    "risk_score",
    "flagged_for_outreach",
    "revenue_at_risk_annual",
    "risk_factors",
    "protective_factors",
    "recommended_action",
)


def _batch_writer(model: LinearModel, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        received = batch.withColumn("received", F.struct(*scoring.REQUEST_FIELDS))
        defaulted = scoring.apply_defaults(received, keep=("request_id", "customer_id", "received_at", "received"))
        checked = scoring.with_validation(defaulted).persist()
        rejects = checked.where(~F.col("valid")).select("request_id", "customer_id", "received_at", "received.*", "errors")
        valid = checked.where(F.col("valid")).drop("errors", "valid")
        scored = score_valid_requests(valid, model, ("request_id", "customer_id", "received_at"))
        scored.select(*STREAM_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(out_dir, "predictions", f"batch={batch_id}")
        )
        rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"batch={batch_id}"))
        checked.unpersist()

    return write


def start_request_stream(
    spark: SparkSession,
    source: str,
    schema,
    model: LinearModel,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the scoring stream over request files under ``source``; returns the StreamingQuery."""
    stream = distinct_requests(spark, source, schema, files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(_batch_writer(model, out_dir)), spark, checkpoint, available_now)


def distinct_requests(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The request log under ``source`` as a stream that holds each request once."""
    reader = spark.readStream.schema(schema)
    if os.path.isfile(source):
        # A single-file log: watch its folder, admitting only that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).dropDuplicates(["request_id"])


def start_query(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, on disk and in the checkpoint instead of in memory."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    # A query takes the setting along when it starts; the session gets its own back.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended prediction table (every committed batch)."""
    return spark.read.parquet(os.path.join(out_dir, "predictions")).select(*STREAM_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects"))


def score_request_stream(spark: SparkSession, source: str, model: LinearModel, run_dir: str) -> DataFrame:
    """Run the stream to the end of the available log and return the final predictions."""
    schema = spark.read.parquet(source).schema
    query = start_request_stream(
        spark, source, schema, model, os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")
    )
    query.awaitTermination()
    return read_predictions(spark, os.path.join(run_dir, "out"))


