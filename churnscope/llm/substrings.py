"""Removal of long passages that occur more than once, byte by byte.

Every window of 200 bytes is named by the smallest hash of its 64-byte pieces.
Neighbouring windows mostly share a name, and a stretch of them is one row.
Equal windows have equal names, so only stretches whose name occurs again can
hold a repetition. Where all stretches of a name are the same, nothing more
needs to be compared. The others are dealt to shards by name. Each shard sorts
its suffixes by Larsson and Sadakane's refinement and takes common prefixes by
Kasai's rule; windows in one run of long common prefixes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

WINDOW = 200
PIECE = 64
# Bytes that one shard sorts, and bytes of one name beyond which its windows are
# spread over all tasks by their hashes. Both ways find the same windows.
SHARD = 1 << 21
CROWD = 1 << 21

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * _MIX + b
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def piece_hashes(raw: bytes) -> np.ndarray:
    """Hashes of the 64 bytes from every place on."""
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = _join_hashes(words, np.uint64(1))
    for step in (8, 16, 32):
        hashes = _join_hashes(hashes[:-step], hashes[step:])
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - width + have], values[width - have :]) if have < width else values


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_MIX), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, base))) for base in (_MIX, inverse))


def stretches(raw: bytes, up: np.ndarray, down: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows of one name: first byte, end, name, a hash of all their bytes, and whether pieces recur.

    ``up`` and ``down`` are the powers of a number and its inverse, at least as
    many as the text has bytes.
    """
    if len(raw) < window:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    hashes = piece_hashes(raw)
    names = _smallest(hashes, window - PIECE + 1)
    start = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    end = np.append(start[1:], len(names)) + window - 1
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)]))
    # Scaled back to the first power, equal stretches have equal sums wherever they stand.
    content = (sums[end - PIECE + 1] - sums[start]) * down[start]
    content = _join_hashes(content, (end - start).astype(np.uint64))
    # Windows of one run can only be equal if the run holds a piece twice.
    folded = np.zeros(len(start), bool)
    ranked = np.sort(hashes)
    if len(again := ranked[1:][ranked[1:] == ranked[:-1]]):
        seen = np.append(0, np.cumsum(np.isin(hashes, again)))
        folded = seen[end - PIECE + 1] - seen[start] > 1
    return start, end, names[start].view(np.int64), content.view(np.int64), folded


def suffix_array(words: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Places sorted by the ``depth`` bytes from there on.

    ``words`` holds the eight bytes from every place as a number, ``left`` the
    bytes up to the end of its text; places with fewer than ``depth`` stand
    anywhere. As Larsson and Sadakane do, each round sorts only places that
    still share a rank, by the rank of the place as far ahead as is sorted.
    """
    size = len(words)
    order = np.argsort(words)
    ranked = words[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    ranks = np.empty(size, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
    done = 8
    while done < depth:
        step = min(done, depth - done)
        slots = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(slots):
            break
        places = order[slots]
        long_enough = left[places] >= done + step
        ahead = ranks[np.minimum(places + step, size - 1)]
        # Shorter places are never looked up again; each gets a rank of its own.
        keys = ranks[places] * (2 * size) + np.where(long_enough, size + ahead, np.arange(len(places)))
        by = np.argsort(keys)
        keys, places = keys[by], places[by]
        order[slots] = places
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        first[slots] = new
        ranks[places] = np.maximum.accumulate(np.where(new, slots, 0))
        done += step
    return order


def common_prefixes(words: np.ndarray, left: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """Bytes that each sorted suffix shares with the one before it, within their texts; exact below ``enough``.

    Kasai's rule: where a place and its predecessor both move on by one byte,
    they share one byte less. Only the other places are compared, and one in
    every ``enough``, so that twice as many bytes tell whether ``enough`` are shared.
    """
    size = len(words)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    places = np.arange(size)
    moves_on = np.zeros(size, bool)
    moves_on[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (left[1:] < left[:-1])
    moves_on[1:] &= left[before[1:]] < left[before[:-1]]
    moves_on[1:] &= words[:-1] >> np.uint64(56) == words[before[:-1]] >> np.uint64(56)
    moves_on[::enough] = False
    shared = np.zeros(size, np.int64)
    active = np.flatnonzero(~moves_on & (before >= 0))
    most = np.minimum(np.minimum(left, left[before]), 2 * enough)
    while len(active):
        a, b = active + shared[active], before[active] + shared[active]
        differ = words[a] ^ words[b]
        for shift in (32, 16, 8, 4, 2, 1):
            differ |= differ >> np.uint64(shift)
        same = (64 - np.bitwise_count(differ).astype(np.int64)) // 8
        shared[active] += same
        active = active[(same == 8) & (shared[active] < most[active])]
    shared = np.minimum(shared, most)
    heads = np.maximum.accumulate(np.where(moves_on, 0, places))
    return np.maximum(shared[heads] - (places - heads), 0)[order]


def repeated_windows(texts: list[bytes], places: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """Starts of windows of each text whose bytes also start elsewhere in ``texts``.

    ``places`` numbers the first byte of every text; texts may overlap in their
    source, and a window is not its own repetition.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    starts, size = ends - lengths, int(ends[-1])
    words = np.ndarray(size, ">u8", b"".join(texts) + bytes(8), strides=(1,)).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = ends[owner] - np.arange(size)
    order = suffix_array(words, left, window)
    breaks = common_prefixes(words, left, order, window) < window
    source = (places[owner] + np.arange(size) - starts[owner])[order]
    runs = np.flatnonzero(breaks)
    several = np.minimum.reduceat(source, runs) < np.maximum.reduceat(source, runs)
    found = np.zeros(size, bool)
    found[order] = np.repeat(several, np.diff(np.append(runs, size)))
    return [np.flatnonzero(found[a:b]) for a, b in zip(starts, ends)]


def _runs(starts: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Byte ranges covered by windows at sorted ``starts``."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > window) + 1
        for part in np.split(starts, cuts):
            yield int(part[0]), int(part[-1]) + window


def find_repeats(documents: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Ranges of bytes that lie in a repeated window, and the texts of their documents.

    Returns ``ranges`` (``doc_id``, ``start``, ``end``; they may overlap) and
    ``texts`` (``doc_id``, ``text``) of all documents that may have a range.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        up, down = powers(1 << 16)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                raws = [t.encode("utf-8", "surrogatepass") for t in part["text"]]
                if (longest := max(map(len, raws))) > len(up):
                    up, down = powers(longest)
                columns = [stretches(raw, up, down, window) for raw in raws]
                start, end, name, content, folded = (np.concatenate(c) for c in zip(*columns))
                ids = np.repeat(part["doc_id"].to_numpy(), [len(c[0]) for c in columns])
                yield pd.DataFrame(
                    {"doc_id": ids, "start": start, "end": end, "name": name, "content": content, "folded": folded}
                )

    rows = "doc_id long, start int, end int, name long, content long, folded boolean"
    placed = stored(texts.mapInPandas(find_stretches, rows), "stretches")
    names = (
        placed.groupBy("name")
        .agg(
            F.count("*").alias("places"),
            ((F.min("content") == F.max("content")) & (F.count("*") > 1)).alias("alike"),
            F.max("folded").alias("any_folded"),
        )
        .where("places > 1 or any_folded")
    )
    repeated = stored(placed.join(names, "name"), "repeated-names")
    texts = stored(texts.join(repeated.select("doc_id").distinct(), "doc_id", "left_semi"), "repeating-documents")

    # Stretches that occur twice are repeated as a whole.
    variants = stored(
        repeated.where("not alike")
        .groupBy("name", "content")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "end")).alias("one")),
        "variants",
    )
    copied = variants.where("copies > 1").select("name", "content")
    sure = (
        repeated.where("alike")
        .unionByName(repeated.where("not alike").join(copied, ["name", "content"], "left_semi"))
        .select("doc_id", "start", "end")
    )

    # One place of each of the other stretches is cut out and compared.
    size = F.sum(F.col("one.end") - F.col("one.start"))
    crowds = variants.groupBy("name").agg((size > CROWD).alias("crowded"))
    shards = (variants.agg(size).first()[0] or 0) // SHARD + 1
    wanted = (
        variants.join(crowds, "name")
        .select("one.doc_id", "one.start", "one.end", "name", "crowded")
        .groupBy("doc_id")
        .agg(*[F.collect_list(c).alias(c) for c in ("start", "end", "name", "crowded")])
    )

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            cuts = []
            for text, starts, ends in zip(batch["text"], batch["start"], batch["end"]):
                raw = text.encode("utf-8", "surrogatepass")
                cuts += [raw[a:b] for a, b in zip(starts, ends)]
            ids = np.repeat(batch["doc_id"].to_numpy(), batch["start"].map(len))
            flat = {c: np.concatenate(list(batch[c])) for c in ("start", "name", "crowded")}
            yield pd.DataFrame({"doc_id": ids, "bytes": cuts, **flat})

    cuts = stored(
        texts.join(wanted, "doc_id").mapInPandas(
            cut_out, "doc_id long, bytes binary, start int, name long, crowded boolean"
        ),
        "cuts",
    )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        _, number = np.unique(shard["doc_id"], return_inverse=True)
        places = number.astype(np.int64) * (1 << 32) + shard["start"].to_numpy()
        found = repeated_windows(list(shard["bytes"]), places, window)
        rows = [
            (doc_id, start + a, start + b)
            for doc_id, start, windows in zip(shard["doc_id"], shard["start"], found)
            for a, b in _runs(windows, window)
        ]
        return pd.DataFrame(rows, columns=["doc_id", "start", "end"])

    shard = F.pmod(F.xxhash64("name"), F.lit(shards)).alias("shard")
    ranges = "doc_id long, start int, end int"
    compared = cuts.where("not crowded").groupBy(shard).applyInPandas(compare, ranges)
    # Crowded names: every window by itself, so that no task holds them all.
    digests = F.transform(
        F.sequence(F.lit(1), F.length("bytes") - window + 1), lambda at: F.md5(F.substring("bytes", at, F.lit(window)))
    )
    each = cuts.where("crowded").select("doc_id", "start", F.posexplode(digests).alias("offset", "digest"))
    windows = each.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "digest")
    place = F.struct("doc_id", "start")
    again = windows.groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    spread = windows.join(again, "digest", "left_semi").select(
        "doc_id", "start", (F.col("start") + window).alias("end")
    )
    return sure.unionByName(compared).unionByName(spread), texts


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the bytes of repeated windows, for documents (``doc_id``, ``text``) that have some.

    Returns ``doc_id``, ``kept`` (the other bytes in order), ``n_removed`` and
    ``n_spans`` (runs of removed bytes). Matches are judged on the given texts
    and never cross documents. Null and short texts have no window. Ids should
    be unique; rows that share one count as copies of each other. Rows without
    an id are left out; other columns are ignored.
    """
    ranges, texts = find_repeats(documents, window)
    # Each edge of a range: how many bytes on it stands, and whether it opens or closes.
    edges = ranges.select("doc_id", F.explode(F.array("start", -F.col("end") - 1)).alias("edge"))
    merged = edges.groupBy("doc_id").agg(F.collect_list("edge").alias("edges"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, edges in zip(batch["text"], batch["edges"]):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                opened = np.bincount(edges[edges >= 0], minlength=len(raw) + 1)
                closed = np.bincount(-edges[edges < 0] - 1, minlength=len(raw) + 1)
                gone = np.cumsum(opened - closed)[:-1] > 0
                kept.append(raw[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "kept": kept, "n_removed": removed, "n_spans": spans})

    return texts.join(merged, "doc_id").mapInPandas(remove, "doc_id long, kept binary, n_removed long, n_spans long")
