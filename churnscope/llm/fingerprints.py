"""Near-duplicate documents by SimHash and covering masks.

Fingerprints of 64 bits are compared without comparing all pairs: a family of
structured masks is such that two fingerprints within the radius agree on all
bits of at least one mask. Fingerprints that agree on a mask form a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import stored

BITS = 64
# Buckets up to this size compare their members; larger ones are split by free
# bits, which finds the same groups. The size decides only which way is faster.
SMALL_BUCKET = 64
# Shingles whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: each bit is the majority of the XXH64 hashes of all shingles."""
    from xxhash import xxh64_intdigest

    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    parts = (text or "").encode("utf-8", "surrogatepass").translate(lower).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(parts))
    spans = zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(parts) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """Signed masks of which every pair of words within ``radius`` bits agrees on at least one.

    Bit ``i`` has a non-zero code of ``radius + 1`` bits and belongs to mask
    ``v`` if code and ``v`` share an odd number of ones. At most ``radius``
    codes cannot span all masks, so some mask leaves out every differing bit.
    """
    count = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, count + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % count + 1) & v).bit_count() % 2)
        masks.append(_signed(mask))
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) among distinct fingerprints (``print``, ``first_id``) that lose no reachability."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)])
    keyed = fingerprints.select("print", "first_id", F.explode(tables).alias("k")).select("print", "first_id", "k.*")
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "mask-buckets")

    differ = lambda x, y: F.bit_count(x["print"].bitwiseXOR(y["print"]))
    later = lambda x, i: F.filter(F.slice("members", i + 2, SMALL_BUCKET), lambda y: differ(x, y) <= radius)
    linked = lambda x, i: F.transform(later(x, i), lambda y: F.struct(x["first_id"].alias("a"), y["first_id"].alias("b")))
    small = (
        shared.where(F.col("count") <= SMALL_BUCKET)
        .groupBy("mask", "key")
        .agg(F.collect_list(F.struct("print", "first_id")).alias("members"))
        .select(F.explode_outer(F.flatten(F.transform("members", linked))).alias("link"))
        .where(F.col("link").isNotNull())
        .select("link.*")
    )
    # In a large bucket, members that agree but for one choice of ``radius`` free
    # bits are all within the radius. Such a group has at most 2^radius members.
    choices = []
    for t, m in enumerate(masks):
        free = [i for i in range(BITS) if not (m >> i) & 1]
        bits = [_signed(~sum(1 << i for i in c) & ((1 << BITS) - 1)) for c in combinations(free, radius)]
        choices.append((t, bits))
    free_bits = fingerprints.sparkSession.createDataFrame(choices, "mask int, choices array<long>")
    large = (
        shared.where(F.col("count") > SMALL_BUCKET)
        .join(F.broadcast(free_bits), "mask")
        .select("print", "first_id", F.explode("choices").alias("choice"))
        .distinct()
        .groupBy("choice", F.col("print").bitwiseAND(F.col("choice")).alias("rest"))
        .agg(F.collect_set("first_id").alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
        .where("a <> b")
    )
    return small.unionByName(large).distinct()


def group_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every document (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``radius``
    bits. Returns one row per row of ``documents`` with an id: ``doc_id``,
    ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest id that
    links lead to. A text without words, null included, has fingerprint zero.
    Other columns are ignored.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    prints = stored(
        documents.where(F.col("doc_id").isNotNull()).select("doc_id", fingerprint("text").alias("print")),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(_near_pairs(distinct, radius))
    component = F.coalesce("component", "first_id").alias("component_id")
    labelled = distinct.join(groups, F.col("first_id") == F.col("node"), "left").select("print", component)
    return prints.join(labelled, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
