"""Temperature mixing of sources.

Each source is weighted by its share of all tokens raised to an exponent: 1
keeps the natural mix, 0 makes all sources equal. The exponent is found by
bisection. Every source then gets a budget of tokens, which is filled by whole
permutations of its blocks of documents and a last, partial one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def count_tokens(text: Column) -> Column:
    """Tokens of a text, taken as its parts between single spaces; none if null or empty."""
    return F.when(F.length(text) > 0, F.size(F.split(text, " "))).otherwise(0).cast("long")


def _weigh(sources: DataFrame, exponents: list[float], budget: float) -> list:
    """Entropy of the weights and largest repetition of a source, for each exponent."""
    tried = sources.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
    powers = tried.withColumn("power", F.pow(F.col("tokens").cast("double"), F.col("exponent")))
    # H(w) = ln(sum p) - sum(p ln p) / sum(p) for weights w = p / sum(p).
    return (
        powers.groupBy("exponent")
        .agg(
            (F.log(F.sum("power")) - F.sum(F.col("power") * F.log("power")) / F.sum("power")).alias("entropy"),
            (F.max(F.col("power") / F.col("tokens")) * budget / F.sum("power")).alias("repeats"),
        )
        .collect()
    )


def find_exponent(
    sources: DataFrame, budget: float, target_entropy: float = 0.9, most_repeats: float = 4.0, steps: int = 6
) -> float:
    """The smallest change of the natural mix that meets the target, within the repetition limit.

    ``target_entropy`` is a share of the entropy of equal weights. Entropy and
    repetitions both fall as the exponent rises from 0 to 1, so the largest
    exponent that reaches the entropy is bisected, then raised to the smallest
    one that keeps every source below ``most_repeats`` passes. Each job tries 15
    points, which halves the interval four times.
    """
    goal = target_entropy * math.log(max(sources.count(), 1))
    parts = 16

    def bisect(is_low) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(steps):
            points = [low + (high - low) * i / parts for i in range(1, parts)]
            below = [r.exponent for r in _weigh(sources, points, budget) if is_low(r)]
            low = max(below, default=low)
            high = min((x for x in points if x > low), default=high)
        return low, high

    ends = {r.exponent: r for r in _weigh(sources, [0.0, 1.0], budget)}
    if not ends:
        return 1.0
    exponent = 1.0 if ends[1.0].entropy >= goal else bisect(lambda r: r.entropy >= goal)[0]
    if ends[0.0].repeats > most_repeats:
        exponent = max(exponent, bisect(lambda r: r.repeats > most_repeats)[1])
    return exponent


def plan_mix(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.9,
    most_repeats: float = 4.0,
    block_tokens: int = 1_000_000,
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """Which documents to take from every source, and in which pass.

    ``documents`` has ``doc_id``, ``source`` and ``text``. ``budget`` is the
    number of tokens of the mix; unset, that of all documents. Returns one row
    per document and pass: ``doc_id``, ``source``, ``tokens``, ``epoch`` (from
    0), ``place`` (sorting by it interleaves the sources) and ``weight`` (the
    target share of the source). A source misses its budget by less than one
    document. Documents without a source form one of their own. Those without
    text hold no tokens and come in every full pass; a source of only such
    documents comes once. Repeated rows count as
    often as they occur. With ``whole``, the column ``document`` holds all columns
    of the row, so that no join by id is needed; else other columns are ignored.
    """
    carried = ["row"] if whole else []
    if whole:
        # Planned by number, so that the documents themselves move once, at the end.
        numbered = stored(
            documents.select(
                F.monotonically_increasing_id().alias("row"),
                F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("document"),
            ),
            "mix-documents",
        )
        documents = numbered.select("row", *[F.col(f"document.{c}").alias(c) for c in ("doc_id", "source", "text")])
    # Blocks are parts of the hash range, so that a large source has many.
    rows = stored(
        documents.select(
            "doc_id",
            "source",
            count_tokens(F.col("text")).alias("tokens"),
            # Rows without an id are told apart by their text.
            F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("draw"),
            *carried,
        ),
        "mix-tokens",
    )
    sources = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    with_text = sources.where("tokens > 0")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    exponent = find_exponent(with_text, budget, target_entropy, most_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm = with_text.agg(F.sum(power)).first()[0] or 1.0
    # A source without any text weighs nothing and comes once.
    if_text = lambda value, other: F.when(F.col("tokens") > 0, value).otherwise(other)
    quotas = sources.select(
        F.col("source").alias("of"),
        if_text(power / norm, 0.0).alias("weight"),
        F.ceil(F.greatest("tokens", F.lit(1)) / block_tokens).alias("blocks"),
        if_text(F.floor(power / norm * budget / F.col("tokens")), 1).alias("passes"),
        if_text(power / norm * budget % F.col("tokens"), 0.0).alias("rest"),
    )
    dealt = rows.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.pmod(F.shiftright("draw", 16), F.col("blocks"))
    )
    # The partial pass takes blocks in a permuted order until the rest is spent.
    shuffled = Window.partitionBy("of").orderBy(F.xxhash64(F.lit(seed), "passes", "block"), "block")
    blocks = (
        dealt.groupBy("of", "block", "passes", "rest")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("left", F.col("rest") - F.coalesce(F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where("left > 0")
        .select(F.col("of").alias("cut_of"), F.col("block").alias("cut_block"), "size", "left")
    )
    last = dealt.join(blocks, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("block") == F.col("cut_block")))
    # Only one block of a source is cut, and blocks have a bounded number of tokens.
    inside = Window.partitionBy("of", "block").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        last.where("size > left")
        .withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .where("before < left")
    )
    columns = ["doc_id", "source", "tokens", "draw", "weight", *carried]
    partial = last.where("size <= left").select(*columns, "passes").unionByName(cut.select(*columns, "passes"))
    full = dealt.where("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    chosen = full.select(*columns, F.col("epoch").cast("int")).unionByName(
        partial.select(*columns, F.col("passes").cast("int").alias("epoch"))
    )
    planned = chosen.select(
        "doc_id", "source", "tokens", "epoch", F.xxhash64(F.lit(seed), "draw", "epoch").alias("place"), "weight", *carried
    )
    return stored(planned, "mix-plan").join(numbered, "row").drop("row") if whole else planned
