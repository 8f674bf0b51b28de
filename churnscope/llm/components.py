"""Connected components of links by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def _signature(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that every linked id can reach, over links (``a``, ``b``).

    Returns ``node`` and ``component`` for ids that occur in a link to another
    id, the smallest one of a component excepted. Every round joins
    each id with its smallest neighbour; edges never outnumber the links, and
    rounds grow with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = _signature(edges)
    while before[0]:
        # Larger neighbours of every id move to its smallest neighbour.
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        large = stored(large.distinct(), "large-stars")
        # Smaller neighbours of every id, and the id itself, move to the smallest.
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        moved = large.join(lowest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = stored(moved.unionByName(lowest.withColumnRenamed("m", "low")).distinct(), "small-stars")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
