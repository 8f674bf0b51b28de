"""Attributes of subscribers side by side: pockets of high churn, and drift of requests from the book."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.features import CATEGORICAL_FEATURES, engineer_features
from churnscope.functions.rounding import pct
from churnscope.operators.business import price_band

# Rows that one task counts at a time.
CHUNK = 200_000


def _attributes(rows: DataFrame, *keep: str) -> DataFrame:
    """The categorical features and the price band of subscriber rows."""
    staged = rows.withColumn("charge_band", price_band(F.col("monthly_charges")))
    return engineer_features(staged, keep=(*keep, "charge_band")).select(*keep, *CATEGORICAL_FEATURES, "charge_band")


def _long(rows: DataFrame, names: tuple[str, ...], *keep: str) -> DataFrame:
    each = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("string").alias("value")) for n in names])
    return rows.select(*keep, F.inline(each))


def risk_segments(wide: DataFrame, least_rows: int = 100, most_conditions: int = 1_000) -> DataFrame:
    """Segments of up to three conditions that churn more than with any condition left out.

    Only values that ``least_rows`` rows share can take part; more than
    ``most_conditions`` of them mean that a column isn't a category and are
    refused. Tasks count all combinations of a chunk of rows at once and pass on
    one row per combination, so what is shuffled doesn't grow with the rows of a
    task. A segment is then compared with its parents, whose counts are known.
    """
    spark = wide.sparkSession
    names = (*CATEGORICAL_FEATURES, "charge_band", "senior")
    cents = F.coalesce((F.col("monthly_charges") * 100).cast("long"), F.lit(0))
    staged = wide.select("*", F.col("senior_citizen").alias("senior"), cents.alias("cents"))
    rows = _attributes(staged, "senior", "churn_flag", "cents")
    common = (
        _long(rows, names)
        .where("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_rows)
        .orderBy("feature", "value")
        .limit(most_conditions + 1)
        .collect()
    )
    if len(common) > most_conditions:
        raise ValueError(f"more than {most_conditions} values are shared by {least_rows} rows")
    levels = {name: [r.value for r in common if r.feature == name] for name in names}
    starts = dict(zip(names, np.cumsum([1] + [len(levels[n]) for n in names]).tolist()))
    code = lambda n: (
        F.coalesce(F.array_position(F.lit(levels[n]), F.col(n).cast("string")), F.lit(0)) if levels[n] else F.lit(0)
    )
    coded = rows.select(*[code(n).cast("int").alias(n) for n in names], F.col("churn_flag").cast("int"), "cents")
    groups = [g for size in range(4) for g in combinations([n for n in names if levels[n]], size)]
    widths = {n: len(levels[n]) + 1 for n in names}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(chunk: pd.DataFrame) -> Iterator[pd.DataFrame]:
            churned = chunk["churn_flag"].to_numpy() == 1
            lost = np.where(churned, chunk["cents"].to_numpy(), 0)
            columns = {n: chunk[n].to_numpy().astype(np.int64) for n in names}
            for group in groups:
                key = np.zeros(len(chunk), dtype=np.int64)
                for n in group:
                    key = key * widths[n] + columns[n]
                n_rows = np.bincount(key)
                n_churned, money = np.bincount(key, churned), np.bincount(key, lost)
                found = np.flatnonzero(n_rows)
                parts, rest = [], found
                for n in reversed(group):
                    parts.append(rest % widths[n])
                    rest = rest // widths[n]
                parts.reverse()
                held = np.logical_and.reduce([p > 0 for p in parts]) if parts else np.ones(len(found), dtype=bool)
                out = {f"c{i}": np.zeros(held.sum(), dtype=np.int32) for i in range(3)}
                for i, (n, p) in enumerate(zip(group, parts)):
                    out[f"c{i}"] = (p[held] + starts[n] - 1).astype(np.int32)
                found = found[held]
                yield pd.DataFrame(
                    {**out, "n": n_rows[found], "churned": n_churned[found].astype(np.int64), "lost": money[found].astype(np.int64)}
                )

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield pd.concat([*counted(pd.concat(held))])
                held, size = [], 0
        if size:
            yield pd.concat([*counted(pd.concat(held))])

    counts = (
        coded.mapInPandas(count, "c0 int, c1 int, c2 int, n long, churned long, lost long")
        .groupBy("c0", "c1", "c2")
        .agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"), F.sum("lost").alias("lost"))
        .where((F.col("n") >= least_rows) | (F.col("c0") == 0))
        .select(F.filter(F.array("c0", "c1", "c2"), lambda c: c > 0).alias("key"), "n", "churned", "lost")
    )
    parent = F.transform("key", lambda c: F.array_remove("key", c))
    children = counts.where(F.size("key") > 0).withColumn("parent", F.explode(parent))
    parents = counts.select(F.col("key").alias("parent"), F.col("n").alias("of"), F.col("churned").alias("churned_of"))
    higher = F.col("churned") * F.col("of") > F.col("churned_of") * F.col("n")
    kept = (
        children.join(parents, "parent")
        .groupBy("key", "n", "churned", "lost")
        .agg(F.bool_and(higher).alias("higher"))
        .where("higher")
    )
    titles = {"senior": "senior_citizen"}
    texts = F.lit([f"{titles.get(n, n)}={v}" for n in names for v in levels[n]] or [""])
    return kept.select(
        F.array_sort(F.transform("key", lambda c: texts[c - 1])).alias("conditions"),
        F.col("n").alias("customers"),
        "churned",
        pct("churned", "n").alias("churn_rate_pct"),
        (F.col("lost") / 100).alias("mrr_at_risk"),
    )


def request_drift(requests: DataFrame, wide: DataFrame, least_share: float = 0.0001) -> DataFrame:
    """How far each month's valid requests have moved from the book, feature by feature.

    The population stability index sums ``(r - b) ln(r / b)`` over the values of a
    feature, with their shares of the month's requests and of the book, each at
    least ``least_share``. A request delivered several times counts once, in the
    month of its first arrival. ``requests`` are valid ones with their defaults.
    """
    fields = F.struct(*[c for c in requests.columns if c != "request_id"])
    once = requests.groupBy("request_id").agg(F.min_by(fields, "received_at").alias("first")).select("first.*")
    month = F.trunc(F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())), "month")
    names = (*CATEGORICAL_FEATURES, "charge_band")
    seen = _long(_attributes(once.withColumn("month", month), "month"), names, "month")
    asked = seen.groupBy("month", "feature", "value").agg(F.count("*").alias("asked"))
    held = _long(_attributes(wide), names).groupBy("feature", "value").agg(F.count("*").alias("held"))
    # Every month is compared with every value of the book; all of these are small tables of counts.
    months = F.collect_set("month").over(Window.partitionBy("feature"))
    both = (
        asked.withColumn("held", F.lit(0))
        .unionByName(held.withColumns({"month": F.lit(None).cast("date"), "asked": F.lit(0)}))
        .withColumn("months", months)
        .withColumn("month", F.explode(F.when(F.col("month").isNull(), F.col("months")).otherwise(F.array("month"))))
        .groupBy("month", "feature", "value")
        .agg(F.sum("asked").alias("asked"), F.sum("held").alias("held"))
    )
    whole = Window.partitionBy("month", "feature")

    def share(name: str) -> Column:
        return F.greatest(F.try_divide(F.col(name), F.sum(name).over(whole)), F.lit(least_share))

    r, b = F.col("r"), F.col("b")
    shares = both.select("month", "feature", "asked", share("asked").alias("r"), share("held").alias("b"))
    return shares.groupBy("month", "feature").agg(
        F.sum("asked").alias("requests"), F.sum((r - b) * F.log(r / b)).alias("psi")
    )
