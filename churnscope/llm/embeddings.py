"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming search.

A rotation of the principal axes is learnt such that the signs of a vector's
coordinates make a balanced binary code. Codes are cut into chunks, and
vectors meet in a bucket if a chunk of theirs differs in at most two bits. Pairs
whose whole codes are near are then compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import stored

BITS = 64
CHUNKS = 4
CHUNK_BITS = BITS // CHUNKS
# Two codes within this distance have a chunk with at most two differing bits.
RADIUS = 3 * CHUNKS - 1


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """Projection (dimensions x 64) whose signs keep most of a sample of unit vectors.

    Like the cosine, the codes are taken from the origin and not from the mean,
    so that vectors with a strong common direction keep near codes.
    """
    values, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, np.argsort(-values)[:BITS]]
    if axes.shape[1] < BITS:  # short vectors: more bits than axes come from turned copies
        turned = np.random.default_rng(seed).normal(size=(axes.shape[1], BITS - axes.shape[1]))
        axes = np.hstack([axes, axes @ turned])
    projected = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def _neighbours(chunk: Column) -> Column:
    """A chunk and all chunks that differ from it in one bit."""
    return F.array(chunk, *[chunk.bitwiseXOR(F.lit(1 << i)) for i in range(CHUNK_BITS)])


def _meeting_place(a: Column, b: Column) -> Column:
    """The one bucket in which two chunks at most two bits apart are compared."""
    differ = a.bitwiseXOR(b)
    lowest = differ.bitwiseAND(-differ)
    halfway = F.least(a.bitwiseXOR(lowest), b.bitwiseXOR(lowest))
    return F.when(F.bit_count(differ) == 0, a).when(F.bit_count(differ) == 1, F.least(a, b)).otherwise(halfway)


def _chunk(code: Column, at: int) -> Column:
    return F.shiftrightunsigned(code, at * CHUNK_BITS).bitwiseAND(F.lit((1 << CHUNK_BITS) - 1))


def _candidates(coded: DataFrame) -> DataFrame:
    """Pairs of ids (``a`` < ``b``) whose codes are within the radius, each once."""
    buckets = coded.select("id", "code", F.explode(F.array(*map(F.lit, range(CHUNKS)))).alias("chunk"))
    value = F.expr(f"shiftrightunsigned(code, chunk * {CHUNK_BITS}) & {(1 << CHUNK_BITS) - 1}L")
    buckets = buckets.withColumn("value", value).select("*", F.explode(_neighbours(F.col("value"))).alias("key"))
    left = buckets.select("chunk", "key", *[F.col(c).alias(f"{c}_a") for c in ("id", "code", "value")])
    right = buckets.select("chunk", "key", *[F.col(c).alias(f"{c}_b") for c in ("id", "code", "value")])
    near = [
        F.bit_count(_chunk(F.col("code_a"), t).bitwiseXOR(_chunk(F.col("code_b"), t))) <= 2 for t in range(CHUNKS)
    ]
    # Only the first near chunk reports a pair, and only in one of its buckets.
    first = F.coalesce(*[F.when(n, F.lit(t)) for t, n in enumerate(near)])
    return (
        left.join(right, ["chunk", "key"])
        .where("id_a < id_b")
        .where(F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= RADIUS)
        .where(F.col("key") == _meeting_place(F.col("value_a"), F.col("value_b")))
        .where(F.col("chunk") == first)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """Links of every vector (``vec_id``, ``embedding``) to nearly parallel ones.

    Returns one row per row with an id: ``vec_id``, ``n_links`` (other vectors
    with a cosine of ``least_cosine`` or more that the search found) and
    ``component_id``, the smallest id that links lead to. Vectors that are null,
    empty or zero, or that hold a null or a non-finite component, link with
    nothing, and neither do vectors of different lengths. Equal vectors are
    compared once. The rotation is learnt from about ``sample_rows`` vectors at
    most. Other columns are ignored.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where((F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0))
    # Equal vectors share one row, named by their smallest id.
    owned = stored(usable.select("vec_id", "v", F.sha2(F.to_json("v"), 256).alias("same")), "vectors")
    distinct = stored(
        owned.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")),
        "distinct-vectors",
    )
    share = sample_rows / max(distinct.count(), 1)
    drawn = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    sample = [np.array(r.v) for r in drawn.select("v").collect()]
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 1

    def padded(batch: list) -> np.ndarray:
        out = np.zeros((len(batch), width))
        for i, v in enumerate(batch):
            out[i, : len(v)] = v
            out[i] /= np.linalg.norm(out[i])
        return out

    projection = learn_rotation(padded(sample)) if len(sample) else np.zeros((width, BITS))

    @F.pandas_udf("long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            signs = padded(list(batch)) @ projection > 0
            yield pd.Series(np.packbits(signs, axis=1, bitorder="little").view(np.int64)[:, 0])

    coded = stored(distinct.select("id", encode("v").alias("code")), "codes")
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    with_norm = distinct.select("id", "copies", "v", norm.alias("norm"))
    side = lambda s: with_norm.select(F.col("id").alias(s), *[F.col(c).alias(c + s) for c in ("copies", "v", "norm")])
    links = stored(
        _candidates(coded)
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where((F.size("va") == F.size("vb")) & (dot / (F.col("norma") * F.col("normb")) >= least_cosine))
        .select("a", "b", "copiesa", "copiesb"),
        "vector-links",
    )
    groups = connected_components(links)
    counts = (
        links.select(F.col("a").alias("linked"), F.col("copiesb").alias("n"))
        .unionByName(links.select(F.col("b").alias("linked"), F.col("copiesa").alias("n")))
        .groupBy("linked")
        .agg(F.sum("n").alias("n"))
    )
    found = (
        distinct.join(counts, F.col("id") == F.col("linked"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "same",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = owned.select(F.col("vec_id").alias("owner"), "same").join(found, "same")
    return rows.select("vec_id").join(linked, F.col("vec_id") == F.col("owner"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
