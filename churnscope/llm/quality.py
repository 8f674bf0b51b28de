"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: the chance of a grade of at most ``k`` is
``sigmoid(threshold_k - score)``. All grades share one weight per hashed
feature of the text; only the ordered thresholds differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

FEATURES = 1 << 18


def hashed_features(text: str | None) -> np.ndarray:
    """Numbers of the features of a text: its words, runs of symbols, and how repetitive it is."""
    import re
    from zlib import crc32

    lowered = (text or "").lower()
    words = re.findall(r"[^\W_]+", lowered)
    symbols = re.findall(r"[^\w\s]+", lowered)
    distinct = set(words)
    fresh = round(10 * len(distinct) / max(len(words), 1))
    dense = round(10 * min(len(symbols) / max(len(words), 1), 2))
    named = distinct | {f"#fresh{fresh}", f"#symbols{dense}", f"#length{len(words).bit_length()}"}
    return np.fromiter((crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in named), np.int32, len(named))


@dataclass
class GradeModel:
    """Weights of the features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chance of exceeding each threshold, one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(features: list[np.ndarray], grades: np.ndarray, rounds: int = 150, penalty: float = 3e-4) -> GradeModel:
    """Largest penalised likelihood by Adam over all rows; grades are 0, 1, ... without gaps.

    Grades count equally, however many rows each has.
    """
    top = int(grades.max())
    lengths = np.array([len(f) for f in features])
    flat, starts = np.concatenate(features), np.concatenate(([0], np.cumsum(lengths)[:-1]))
    balance = 1 / np.bincount(grades, minlength=top + 1)[grades] / (top + 1)
    shares = np.cumsum(np.ones(top)) / (top + 1)
    # The first threshold, then logarithms of the gaps, which keeps them in order.
    cuts = np.log(shares / (1 - shares))
    values = np.concatenate((np.zeros(FEATURES), cuts[:1], np.log(np.diff(cuts))))
    first, second = np.zeros_like(values), np.zeros_like(values)

    def thresholds(v: np.ndarray) -> np.ndarray:
        return v[FEATURES] + np.concatenate(([0.0], np.cumsum(np.exp(v[FEATURES + 1 :]))))

    for step in range(1, rounds + 1):
        score = np.add.reduceat(values[flat], starts)
        edges = np.concatenate(([-np.inf], thresholds(values), [np.inf]))
        above, below = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(above - below, 1e-9)
        # Of the negative log likelihood, by score, weights and thresholds.
        by_score = balance * (1 - above - below)
        slope = np.zeros_like(values)
        slope[:FEATURES] = np.bincount(flat, np.repeat(by_score, lengths), FEATURES)
        slope[:FEATURES] += penalty * values[:FEATURES]
        by_cut = np.bincount(grades + 1, -balance * above * (1 - above) / chance, top + 2)
        by_cut += np.bincount(grades, balance * below * (1 - below) / chance, top + 2)
        by_cut = by_cut[1 : top + 1]
        tail_sums = np.cumsum(by_cut[::-1])[::-1]
        slope[FEATURES] = tail_sums[0]
        slope[FEATURES + 1 :] = tail_sums[1:] * np.exp(values[FEATURES + 1 :])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        rate = 0.05 * (1 - step / (rounds + 1))
        values -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return GradeModel(values[:FEATURES].astype(np.float32), thresholds(values))


def learn_grades(documents: DataFrame, ratings: DataFrame, most_rows: int = 20_000) -> GradeModel | None:
    """Fit on rated documents; None if fewer than two grades occur.

    ``documents`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and
    ``grade`` (0, 1, ...). About ``most_rows`` ratings at most are used, drawn
    evenly by a hash of the id; the fit runs in one task of that bounded size.
    Rows without a grade are left out. Grades that do not occur are closed up.
    """
    rated = ratings.where("grade is not null and doc_id is not null").select("doc_id", "grade")
    share = min(1.0, most_rows / max(rated.count(), 1))
    chance = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000))
    drawn = stored(rated.where(chance < int(share * 1_000_000)), "ratings")
    # The key puts examples in the same order in every attempt, so that a repeated fit is the same.
    key = F.xxhash64("doc_id", "grade", "text").alias("key")
    examples = documents.select("doc_id", "text").join(drawn, "doc_id").select(key, "text", "grade")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "features": [hashed_features(t) for t in b["text"]], "grade": b["grade"]})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"features": [], "grade": []}), *batches], ignore_index=True)
        levels, grades = np.unique(rows["grade"].to_numpy(), return_inverse=True)
        if len(levels) > 1:
            model = fit(list(rows["features"]), grades)
            yield pd.DataFrame({"weights": [model.weights], "thresholds": [model.thresholds]})

    encoded = examples.mapInPandas(encode, "key long, features array<int>, grade int")
    # A shuffle, so that all tasks read and encode texts and one gets only the examples.
    gathered = encoded.repartition(1).sortWithinPartitions("key")
    fitted = gathered.mapInPandas(train, "weights array<float>, thresholds array<double>").first()
    return fitted and GradeModel(np.array(fitted.weights, np.float32), np.array(fitted.thresholds))


def grade_texts(documents: DataFrame, model: GradeModel | None, least_chance: float = 0.5) -> DataFrame:
    """Grade every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``expected_grade``, ``top_chance`` (of the highest
    grade), ``low_chance`` (of the lowest) and ``kept``: whether the highest
    grade has a chance of ``least_chance`` or more. A null text is an empty
    one. Repeated rows and null ids come back as they are; other columns are
    ignored. Without a model all grades and ``kept`` are null.
    """
    if model is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("expected_grade", "top_chance", "low_chance")]
        return documents.select("doc_id", *unknown, F.lit(None).cast("boolean").alias("kept"))

    @F.pandas_udf("expected_grade double, top_chance double, low_chance double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.weights[hashed_features(t)].sum(dtype=float) for t in batch])
            tails = model.tails(scores)
            yield pd.DataFrame(
                {"expected_grade": tails.sum(axis=1), "top_chance": tails[:, -1], "low_chance": 1 - tails[:, 0]}
            )

    graded = documents.select("doc_id", grade("text").alias("g")).select("doc_id", "g.*")
    return graded.withColumn("kept", F.col("top_chance") >= least_chance)
