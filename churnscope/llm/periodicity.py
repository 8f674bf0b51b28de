"""Stretches of words that repeat with a fixed period, found through Lyndon words.

Generated, scraped and padded texts often loop: the same few words come again
and again. Such a stretch is a run: its words recur at a distance of ``period``.
Runs are found by Baier's grouping, the first phase of his suffix sorter. It
yields the longest Lyndon word from every place on, once under an order of the
words and once under its reverse. Every run is made of copies of such a word
under one of the two, which are then extended to both sides as far as the
period holds. All steps take time in proportion to the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text whose words are numbered at once; a longer text goes by itself.
BATCH_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_words(letters: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word from every place on, and a number that equal words share.

    Letters are numbered from 0 without gaps. Places are grouped by their word,
    at first one letter. From the highest group down, each word is final, and it
    is appended to the remaining place before it, once for each copy in a row.
    """
    size = len(letters)
    # The last entry of each list stands for both ends of the text.
    group = [*letters, -1]
    length = [1] * size
    left, right = [*range(-1, size)], [*range(1, size + 1), 0]
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for place, letter in enumerate(letters):
        members[letter].append(place)
    below, above = [*range(-1, len(members) - 1)], [*range(1, len(members) + 1)]
    top = len(members) - 1
    while top >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for place in members[top]:
            before = left[place]
            if group[place] != top or group[before] == top:
                continue  # moved to a higher group, or not the first copy in its row
            copies, after = 0, place
            while group[after] == top:
                copies += 1
                after = right[after]
            right[before], left[after] = after, before
            if before >= 0:
                length[before] += copies * length[place]
                grown.setdefault((copies, group[before]), []).append(before)
        # Places that grew alike form a group just above their old one; more copies stand higher.
        for copies, old in sorted(grown, reverse=True):
            new, higher = len(members), above[old]
            members.append(grown[copies, old])
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher < new:
                below[higher] = new
            for place in members[new]:
                group[place] = new
        top = below[top]
    return np.array(length), np.array(group[:-1])


def runs_of_words(words: np.ndarray, least_words: int, least_exponent: float) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of numbered words, by start and then period.

    A run is as long as its period holds, has at least ``least_words`` words and
    ``least_exponent`` (3 or more) times its smallest period.
    """
    size, found = len(words), set()
    letters = np.unique(words, return_inverse=True)[1]
    text = letters.tolist()
    for ordered in (letters, letters.max(initial=0) - letters):
        length, group = lyndon_words(ordered.tolist())
        places = np.arange(size)
        follows = places + length
        again = (follows < size) & (group[np.minimum(follows, size - 1)] == group)
        first = again & ~((places >= length) & (group[places - length] == group))
        for start in np.flatnonzero(first).tolist():
            period = int(length[start])
            end = start + 2 * period
            while end < size and text[end] == text[end - period]:
                end += 1
            while start and text[start - 1] == text[start - 1 + period]:
                start -= 1
            if end - start >= max(least_words, least_exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def recurring_width(least_words: int, least_exponent: float) -> int:
    """How many neighbouring words of any such run are sure to stand in it at least twice."""
    # All windows of w words recur in a run of L words with period q if L >= 2q + w - 1.
    periods = range(1, least_words + 2)
    return min(max(least_words, math.ceil(least_exponent * q)) - 2 * q + 1 for q in periods)


def recurring_parts(words: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Parts (start, end) of texts in which every ``width`` neighbouring words occur at least twice.

    ``words`` holds all texts, each followed by one entry that is no word, at
    ``ends``. No run crosses a part, so each part can be searched by itself.
    """
    inside = np.ones(len(words), bool)
    for back in range(width):
        inside[np.maximum(ends - back, 0)] = False
    at = np.flatnonzero(inside)
    while len(at):
        part = np.cumsum(np.diff(at, prepend=-2) != 1).astype(np.uint64)
        key = part
        for step in range(width):
            key = (key ^ words[at + step].astype(np.uint64)) * _MIX
            key ^= key >> np.uint64(32)
        _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
        again = counts[which] > 1
        if again.all():
            cuts = np.flatnonzero(np.diff(at) != 1)
            firsts, lasts = at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]
            yield from zip(firsts.tolist(), (lasts + width).tolist())
            return
        at = at[again]


def _batches(texts: list[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def collapse(
    texts: list[bytes], least_words: int, least_exponent: float
) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of every text, and its words without the repetitions, joined by single spaces."""
    width = recurring_width(least_words, least_exponent)
    for batch in _batches(texts):
        split = [text.split() for text in batch]
        number = {word: i for i, word in enumerate(dict.fromkeys(w for words in split for w in words))}
        ends = np.cumsum([len(words) + 1 for words in split]) - 1
        flat = np.full(int(ends[-1]) + 1, -1, np.int64)
        for words, end in zip(split, ends.tolist()):
            flat[end - len(words) : end] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        runs: list[list[tuple[int, int, int]]] = [[] for _ in batch]
        for start, end in recurring_parts(flat, ends, width):
            if end - start >= least_words:
                text = int(np.searchsorted(ends, start))
                shift = start - int(ends[text]) + len(split[text])
                part = runs_of_words(flat[start:end], least_words, least_exponent)
                runs[text] += [(shift + s, n, q) for s, n, q in part]
        for words, found in zip(split, runs):
            kept = words
            if found:
                gone = np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
            yield found, b" ".join(kept)


def collapsed(text: Column, least_words: int = 6, least_exponent: float = 4.0) -> Column:
    """Runs of a text and the text without their repetitions, as (``runs``, ``collapsed``)."""
    if least_exponent < 3:
        raise ValueError("runs of fewer than three periods are not searched")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch]
            runs, kept = [], []
            for found, rest in collapse(texts, least_words, least_exponent):
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                kept.append(rest.decode("utf-8", "replace"))
            yield pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(kept, dtype=object)})

    return search.asNondeterministic()(text)


def collapse_runs(documents: DataFrame, least_words: int = 6, least_exponent: float = 4.0) -> DataFrame:
    """Find the periodic stretches of every text and keep only their first period.

    ``documents`` has ``doc_id`` and ``text``; words are what white space
    (ASCII) parts. Returns one row per row: ``doc_id``, ``runs`` (``start`` as
    a word number from 0, ``length`` and ``period`` in words, by start and
    period) and ``collapsed``, the kept words joined by single spaces. Texts
    that are null or hold no word have no runs and an empty rest. Repeated rows
    and missing ids come back as they are; other columns are ignored.
    """
    return documents.select("doc_id", collapsed(F.col("text"), least_words, least_exponent).alias("found")).select(
        "doc_id", "found.runs", "found.collapsed"
    )
