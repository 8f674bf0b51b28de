"""License scan: votes of shared word pairs on the diagonals between documents and notices.

Every pair of neighbouring words of a document is joined by its hash to the
places where a notice holds the same pair. A pair at document word ``d`` and
notice word ``t`` votes for the diagonal ``d - t``. A diagonal with a vote
from every pair of the notice is an exact copy of it; neighbouring diagonals
are merged, so that a notice with a word added or left out is found too. Such
a place is then compared with the notice word by word, as licenses often differ
in a single word: it must hold the same names and version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.text import words

# Phrases that count only where they stand word for word, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Longer notices, found also when slightly reworded, with their labels.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2 0", "mpl-2.0"),
    ("eclipse public license version 2 0", "epl-2.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("creative commons attribution 4 0 international license", "cc-by-4.0"),
    (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "bsd",
    ),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-text"),
    ("dedicated to the public domain", "public-domain"),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    (
        "this software is provided as is without any express or implied warranty in no event will the authors be held "
        "liable for any damages arising from the use of this software permission is granted to anyone to use this "
        "software for any purpose including commercial applications and to alter it and redistribute it freely subject "
        "to the following restrictions the origin of this software must not be misrepresented you must not claim that "
        "you wrote the original software if you use this software in a product an acknowledgment in the product "
        "documentation would be appreciated but is not required altered source versions must be plainly marked as such "
        "and must not be misrepresented as being the original software this notice may not be removed or altered from "
        "any source distribution",
        "zlib",
    ),
)

# Names that tell licenses apart; numbers but zero do so too, as versions 2 and 2.0 are the same.
NAMES = (
    *("apache", "mit", "bsd", "mozilla", "eclipse", "gnu", "lesser", "library", "affero"),
    *("cc", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "noderivs"),
)

# Words of a notice are written as the characters from here on, none of which is a surrogate.
FIRST_SIGN = 0x10000
# Diagonals at most this many words apart belong to one reworded notice.
DRIFT = 2


def template_pairs(spark: SparkSession, phrases: Sequence, notices: Sequence) -> DataFrame:
    """One row per word pair of every phrase and notice, however long they are."""
    rows = []
    marked = [(True, *p) for p in phrases] + [(False, *n) for n in notices]
    for notice, (exact, text, label) in enumerate(marked):
        parts = text.split()
        if len(parts) < 2:
            raise ValueError(f"a notice needs 2 words or more: {text!r}")
        pairs = enumerate(zip(parts, parts[1:]))
        rows += [(notice, exact, label, len(parts) - 1, at, a, b) for at, (a, b) in pairs]
    schema = "notice int, exact boolean, label string, pairs int, at int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("first", "second"))


def _telling(parts: Column) -> Column:
    """The words that tell licenses apart, in order."""
    return F.filter(parts, lambda w: w.isin(*NAMES) | w.rlike("^[1-9][0-9]*$"))


def _verified(documents: DataFrame, places: DataFrame, notices: DataFrame, longest: int) -> DataFrame:
    """Those of ``places`` (``doc_id``, ``notice``, ``from``, ``to``, ``lost``) whose words are a rewording of the notice."""
    # Each word becomes one character, so that the edit distance counts words; the first one is for all other words.
    signs = F.lit([chr(FIRST_SIGN + i) for i in range(longest + 1)])
    coded = lambda parts: F.array_join(
        F.transform(parts, lambda w: signs[F.array_position("notice_words", w).cast("int")]), ""
    )
    start = F.greatest("from", F.lit(0))
    found = (
        documents.select("doc_id", "text")
        .join(places, "doc_id")
        .join(F.broadcast(notices), "notice")
        .withColumn("span", F.slice(words(F.col("text")), start + 1, F.greatest(F.col("to") - start, F.lit(0))))
    )
    # Every lost pair stands for at most DRIFT words that were changed.
    is_close = F.levenshtein(coded(F.col("span")), coded(F.col("notice_words"))) <= DRIFT * F.greatest("lost", F.lit(1))
    telling = _telling(F.col("notice_words"))
    is_same = (F.size(telling) == 0) | (_telling(F.col("span")) == telling)
    return found.where(is_close & is_same).select(places.columns).distinct()


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence = PHRASES,
    notices: Sequence = NOTICES,
    least_share: float = 0.8,
) -> DataFrame:
    """License phrases and notices of every document (``doc_id``, ``text``).

    Returns one row per ``doc_id``: ``n_words``; ``n_base``, ``first_word``
    and ``last_word`` for the places of exact phrases (null starts where
    there is none); ``base_labels``; ``labels`` with those of reworded
    notices whose pairs are present to ``least_share`` or more, with the same
    names and version; and ``score``, the largest share of a notice found. Labels are sorted and
    comma-joined, empty where there are none. A null or empty text has no
    words. Exact copies of a row count once; rows without ``doc_id`` are
    left out; other columns are ignored.
    """
    spark = documents.sparkSession
    # The templates are arguments of the job, one row for each of their words.
    templates = F.broadcast(template_pairs(spark, phrases, notices))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("words"))
    pairs = (
        texts.select(
            "doc_id",
            F.size("words").alias("n_words"),
            F.posexplode_outer(F.arrays_zip("words", F.slice("words", 2, 2**31 - 1).alias("next"))),
        )
        .select("doc_id", "n_words", "pos", F.col("col.words").alias("word"), F.col("col.next").alias("next"))
        .withColumn("hash", F.when(F.col("next").isNotNull(), F.xxhash64("word", "next")))
    )
    same = (
        (F.col("hash") == F.col("pair_hash"))
        & (F.col("word") == F.col("first"))
        & (F.col("next") == F.col("second"))
    )
    # A document without any vote keeps one row, whose notice is null.
    diagonals = (
        pairs.join(templates, same, "left")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
        .groupBy("doc_id", "notice", "exact", "label", "pairs", "diagonal")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("votes"))
    )
    along = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    starts_run = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    # A pair of the notice meets a diagonal in one place at most.
    is_whole = F.size("votes") == F.col("pairs")
    runs = stored(
        diagonals.withColumn("starts_run", starts_run.cast("int"))
        .withColumn("run", F.sum("starts_run").over(along))
        .groupBy("doc_id", "notice", "exact", "label", "pairs", "run")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("found"),
            F.count_if(is_whole).alias("places"),
            F.min(F.when(is_whole, F.col("diagonal"))).alias("first_place"),
            F.max(F.when(is_whole, F.col("diagonal"))).alias("last_place"),
            # The notice begins on the diagonal of its first pair and ends on that of its last.
            F.min_by("diagonal", F.struct(F.array_min("votes"), -F.size("votes"), "diagonal")).alias("from"),
            (F.max_by("diagonal", F.struct(F.array_max("votes"), F.size("votes"), "diagonal")) + F.col("pairs") + 1).alias("to"),
        )
        .withColumn("share", F.col("found") / F.col("pairs")),
        "license-runs",
    )
    reworded = stored(
        runs.where(~F.col("exact") & (F.col("places") == 0) & (F.col("share") >= least_share)).select(
            "doc_id", "notice", "label", "share", "from", "to", (F.col("pairs") - F.col("found")).alias("lost")
        ),
        "reworded-notices",
    )
    notice_words = spark.createDataFrame(
        [(len(phrases) + i, text.split()) for i, (text, _) in enumerate(notices)], "notice int, notice_words array<string>"
    )
    longest = max((len(text.split()) for text, _ in notices), default=0)
    verified = _verified(documents, reworded, notice_words, longest).select("doc_id", "label", "share")
    whole = F.col("places") > 0
    exact = F.col("exact") & whole
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    rows = runs.withColumn("label_found", F.when(whole, F.col("label"))).withColumn(
        "share_found", F.when(whole, F.lit(1.0))
    )
    more = verified.select("doc_id", F.col("label").alias("label_found"), F.col("share").alias("share_found"))
    return rows.unionByName(more, allowMissingColumns=True).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(exact, F.col("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(exact, F.col("first_place"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("last_place"))).cast("long").alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label_found")).alias("labels"),
        F.coalesce(F.max("share_found"), F.lit(0.0)).alias("score"),
    )
