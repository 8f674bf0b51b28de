"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnscope.sources.tables import new_run_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once and return it as read back.

    This cuts the lineage, survives the loss of executors, and lets the
    planner choose joins by the table's true size.
    """
    spark = frame.sparkSession
    path = f"{new_run_dir(spark, label)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
