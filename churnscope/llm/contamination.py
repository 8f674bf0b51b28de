"""Benchmark decontamination by winnowed fingerprints.

Of every six neighbouring five-word hashes only the smallest is kept, in
documents and benchmark items alike. Two texts that share ten words in a row
share all six hashes of that span, and so its smallest one: a join of the kept
hashes cannot miss a window of ten words. Each match is then extended over the
whole item along its offset, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.text import words

# Words of an item that must occur in a row.
WINDOW = 10
# Words of a hashed gram; WINDOW - GRAM + 1 grams compete for the smallest hash.
GRAM = 5


def _places(count: Column) -> Column:
    """0 to ``count`` - 1, or an empty array."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))



def _grams(size: int) -> Column:
    """(``hash``, ``at``) of every run of ``size`` words of ``hashes``; fewer words have none."""
    count = F.size("hashes") - (size - 1)
    one = lambda i: F.struct(
        F.xxhash64(F.lit(size), *[F.col("hashes")[i + j] for j in range(size)]).alias("hash"), i.alias("at")
    )
    return F.transform(_places(count), one)


def fingerprints(texts: DataFrame, short: list[int], window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Add ``marks``, an array of (``hash``, ``at``), to rows with ``words``.

    Of every ``window - gram + 1`` neighbouring grams the smallest is kept,
    the first of equal ones. ``short`` lists word counts below ``window`` for
    which every run of that many words is kept, so that shorter items are
    found as well.
    """
    width = window - gram + 1
    count = F.size("grams") - (width - 1)
    smallest = lambda i: F.least(*[F.col("grams")[i + j] for j in range(width)])
    # Neighbours mostly agree on the smallest gram, and a gram once lost never returns.
    is_new = lambda m, i: (i == 0) | (F.col("smallest")[F.greatest(i - 1, F.lit(0))] != m)
    return (
        texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("grams", _grams(gram))
        .withColumn("smallest", F.transform(_places(count), smallest))
        .withColumn("marks", F.concat(F.filter("smallest", is_new), *[_grams(n) for n in sorted(short)]))
        .drop("hashes", "grams", "smallest")
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Occurrences of benchmark windows in documents.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window. Returns ``sizes`` (``doc_id``, ``n_words``), one row
    per document, and ``hits`` (``doc_id``, ``item_id``, ``start``,
    ``length``), one row per place where a window of an item stands in a
    document. Null and empty texts have no words. Exact copies of a row count
    once; rows without an id are left out; other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("words"))
    items = stored(
        benchmark.where(F.col("item_id").isNotNull())
        .select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .distinct(),
        "items",
    )
    # At most window - 1 word counts are below the window.
    lengths = items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct().collect()
    short = [r.n for r in lengths]
    item_marks = stored(
        fingerprints(items.withColumn("item_words", F.size("words")), short, window)
        # An outer explode: a plain one adds a filter that computes the marks again.
        .select("item_id", "item_words", F.explode_outer("marks").alias("mark"))
        .where(F.col("mark").isNotNull())
        .select("item_id", "item_words", F.col("mark.at").alias("item_at"), F.col("mark.hash").alias("item_hash")),
        "item-marks",
    )
    # A document without a match keeps one row, whose item is null.
    candidates = stored(
        fingerprints(texts.withColumn("n_words", F.size("words")), short, window)
        .select("doc_id", "n_words", F.explode_outer("marks").alias("mark"))
        .select("doc_id", "n_words", F.col("mark.at").alias("at"), F.col("mark.hash").alias("hash"))
        .join(item_marks, F.col("hash") == F.col("item_hash"), "left")
        .groupBy("doc_id", "n_words", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(F.max("item_words").alias("item_words")),
        "candidates",
    )
    sizes = candidates.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    matched = candidates.where(F.col("item_id").isNotNull())
    found = stored(matched.select("doc_id").distinct(), "matched-documents")
    spans = matched.groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "offset", "item_words")).alias("candidates")
    )
    # Each candidate takes along only the words that face its item.
    facing = lambda c: F.struct(
        c["item_id"].alias("item_id"),
        c["offset"].alias("offset"),
        F.slice("words", F.greatest(c["offset"], F.lit(0)) + 1, c["item_words"]).alias("facing"),
    )
    starts = lambda length: F.filter(
        F.sequence(F.lit(0), F.size("item_text") - length),
        lambda j: (F.col("offset") + j >= 0)
        & (
            F.slice("facing", F.greatest(F.least(F.col("offset"), F.lit(0)) + j, F.lit(0)) + 1, length)
            == F.slice("item_text", j + 1, length)
        ),
    )
    length = F.least(F.size("item_text"), F.lit(window))
    hits = (
        texts.join(found, "doc_id", "left_semi")
        .join(spans, "doc_id")
        .select("doc_id", F.explode_outer(F.transform("candidates", facing)).alias("c"))
        .select("doc_id", "c.item_id", "c.offset", "c.facing")
        .join(items.withColumnRenamed("words", "item_text"), "item_id")
        .select("doc_id", "item_id", length.alias("length"), "offset", F.explode_outer(starts(length)).alias("j"))
        .where(F.col("j").isNotNull())
        .select("doc_id", "item_id", (F.col("offset") + F.col("j")).alias("start"), "length")
        .distinct()
    )
    return sizes, hits
