"""Conversations rebuilt from the quotations in their messages.

Lines that begin with ``>`` quote another message, one mark for each level.
Quoted passages are matched by hash with the messages that hold them as their
own words. The nearest earlier one is what a message replies to. Where there is
none, deeper passages are matched with messages that quote them one level less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

MARKS = re.compile(r"(?:[ \t]?>)*")
# A line such as "On Monday, A wrote:" that leads in a quotation.
LEAD_IN = re.compile(r".*\bwrote:\s*")


def parse(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and all its passages as (quote level, normalised text).

    A passage is a run of lines of one level, ended by a blank line.
    """
    lines = []
    for line in (text or "").splitlines():
        marks = MARKS.match(line).group()
        lines.append((marks.count(">"), line[len(marks) :]))
    own, passages, open_level = [], [], None
    for i, (level, body) in enumerate(lines):
        leads_in = i + 1 < len(lines) and lines[i + 1][0] > level and LEAD_IN.fullmatch(body)
        words = " ".join(body.lower().split())
        if level == 0 and not leads_in:
            own.append(body)
        if leads_in or not words:
            open_level = None
        elif level == open_level:
            passages[-1] = (level, f"{passages[-1][1]} {words}")
        else:
            passages.append((level, words))
            open_level = level
    return "\n".join(own).strip(), passages


def _deeper_replies(read: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies (``conv_id``, ``turn``, ``reply_to``) of messages that have none in ``replies`` but quote deeper passages."""
    known = read.where("conv_id is not null and turn is not null")
    unlinked = stored(
        known.where(F.exists("passages", lambda p: p["level"] > 1))
        .select("conv_id", "turn")
        .distinct()
        .join(replies, ["conv_id", "turn"], "left_anti"),
        "unlinked",
    )
    passages = lambda rows: rows.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    quoting = passages(known.join(unlinked, ["conv_id", "turn"], "left_semi")).where("level > 1")
    holding = passages(known.join(unlinked.select("conv_id").distinct(), "conv_id", "left_semi")).where("level > 0")
    both = quoting.withColumn("level", F.col("level") - 1).withColumn("quotes", F.lit(True)).unionByName(
        holding.withColumn("quotes", F.lit(False))
    )
    earlier = Window.partitionBy("conv_id", "hash", "level").orderBy("turn", F.desc("quotes"))
    source = F.last(F.when(~F.col("quotes"), F.col("turn")), ignorenulls=True).over(earlier)
    found = both.distinct().withColumn("source", source).where("quotes and source < turn")
    return found.groupBy("conv_id", "turn").agg(F.max("source").alias("reply_to"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``text``) in reply order, without quotations.

    ``turn`` is the order of arrival within ``conv_id``. Returns one row per
    distinct message: ``conv_id``, ``thread`` (turn of the message that began
    the exchange), ``depth`` (replies since then), ``turn``, ``reply_to`` (null
    if it quotes nothing known), ``role`` and ``content``. Sorting by the first
    four gives the conversation. Null texts have empty content; messages without
    a turn stand alone, with a null thread. Messages that share a turn share
    their place. Other columns are ignored.
    """

    @F.pandas_udf("content string, passages array<struct<level:int,words:string>>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [parse(t) for t in batch]
            passages = [[{"level": n, "words": w} for n, w in p] for _, p in found]
            yield pd.DataFrame({"content": [own for own, _ in found], "passages": passages})

    read = stored(
        messages.select("conv_id", "turn", "role", "text")
        .distinct()
        .select("conv_id", "turn", "role", parsed("text").alias("p"))
        .select("conv_id", "turn", "role", "p.content", F.transform("p.passages", lambda p: F.struct(p["level"].alias("level"), F.xxhash64(p["words"]).alias("hash"))).alias("passages")),
        "messages",
    )
    passages = (
        read.where(F.col("turn").isNotNull())
        .select("conv_id", "turn", F.explode_outer("passages").alias("p"))
        .where("p.level <= 1")
        .select("conv_id", "turn", "p.level", "p.hash")
        .distinct()
    )
    # Quotations of a turn sort before its own words, so that none answers itself.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn", F.desc("level"))
    source = F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(earlier)
    replies = stored(
        passages.withColumn("source", source)
        .where("level = 1 and source is not null")
        .groupBy("conv_id", "turn")
        .agg(F.max("source").alias("reply_to")),
        "direct-replies",
    )
    replies = replies.unionByName(_deeper_replies(read, replies))
    # Every round doubles the number of replies that a pointer skips. Conversations
    # in which no pointer moves are set aside, so later rounds hold only longer ones.
    pointers = stored(replies.select("*", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")), "replies")
    settled = pointers.limit(0)
    while not pointers.isEmpty():
        ahead = pointers.select(
            F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.col("thread").alias("on"), F.col("depth").alias("more")
        )
        joined = pointers.join(ahead, (F.col("conv_id") == F.col("c")) & (F.col("thread") == F.col("t")), "left")
        moved = stored(
            joined.select(
                "conv_id",
                "turn",
                "reply_to",
                F.coalesce("on", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("on").isNotNull().alias("moved"),
            ),
            "replies",
        )
        moving = stored(moved.where("moved").select("conv_id").distinct(), "moving")
        moved = moved.drop("moved")
        settled = settled.unionByName(moved.join(moving, "conv_id", "left_anti"))
        pointers = moved.join(moving, "conv_id", "left_semi")
    return read.join(settled, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        "reply_to",
        "role",
        "content",
    )
