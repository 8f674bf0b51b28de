"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its
letters' vectors, rotated by their place; a text is the sum of its trigrams,
and so is a language, over all of its texts. A text is given the language
whose profile makes the smallest angle with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
# Letters share this many vectors; 0 stands for everything between letters.
LETTERS = 64
# Characters of a text that are encoded at once, and of a batch of texts.
PIECE = 1 << 17
UNKNOWN = "und"


class Encoder:
    """Trigram counts of texts and their sums of trigram vectors."""

    def __init__(self, seed: int = 7):
        vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self.rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
        self.classes = np.array([self._letter(chr(c)) for c in range(0x110000)], np.uint8)

    @staticmethod
    def _letter(char: str) -> int:
        if "a" <= char <= "z":
            return ord(char) - 96
        return 27 + ord(char) % (LETTERS - 27) if char.isalpha() else 0

    def trigrams(self, text: str | None) -> Iterator[np.ndarray]:
        """Trigram numbers of a text, in pieces; none if it has no letter."""
        for at in range(0, len(text or ""), PIECE):
            piece = text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass")
            codes = np.concatenate(([0], self.classes[np.frombuffer(piece, np.uint32)], [0])).astype(np.int32)
            codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
            if len(codes) > 2:
                yield codes[:-2] * LETTERS**2 + codes[1:-1] * LETTERS + codes[2:]

    def bundle(self, counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Sums of trigram vectors: one row for each row of ``counts`` over ``grams``."""
        total = np.zeros((counts.shape[0], DIMENSIONS), np.float32)
        for at in range(0, len(grams), 4096):
            g = grams[at : at + 4096]
            a, b, c = (r[i] for r, i in zip(self.rotated, (g // LETTERS**2, g // LETTERS % LETTERS, g % LETTERS)))
            total += counts[:, at : at + 4096].astype(np.float32) @ (a * b * c).astype(np.float32)
        return total

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """One vector per text; zero for a text without letters."""
        total = np.zeros((len(texts), DIMENSIONS), np.float32)
        owners: list[int] = []
        pieces: list[np.ndarray] = []

        def flush() -> None:
            if pieces:
                grams, where = np.unique(np.concatenate(pieces), return_inverse=True)
                rows = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
                counts = np.bincount(rows * len(grams) + where, minlength=len(pieces) * len(grams))
                np.add.at(total, owners, self.bundle(counts.reshape(len(pieces), -1), grams))
                owners.clear()
                pieces.clear()

        held = 0
        for i, text in enumerate(texts):
            for piece in self.trigrams(text):
                owners.append(i)
                pieces.append(piece)
                held += len(piece)
                if held >= PIECE or len(pieces) >= 256:
                    flush()
                    held = 0
        flush()
        return total


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of every language in (``text``, ``lang``), from all rows with both.

    Tasks return one partial sum per language; Spark adds them up. The result
    has one vector per language.
    """

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = sums.setdefault(lang, np.zeros(LETTERS**3, np.int64))
                for text in texts:
                    for grams in encoder.trigrams(text):
                        np.add.at(counts, grams, 1)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            vector = encoder.bundle(counts[None, used], used)[0].astype(float)
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "value": vector})

    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInPandas(partial_sums, "lang string, at int, value double")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    profiles: dict[str, np.ndarray] = {}
    for r in rows:
        profiles.setdefault(r.lang, np.zeros(DIMENSIONS))[r.at] = r.value
    return {k: v / n for k, v in sorted(profiles.items()) if (n := np.linalg.norm(v)) > 0}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """(``lang_pred``, ``score``) of a text: the language of the nearest profile and its cosine, 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there are no profiles. Equal cosines go to the language that
    sorts first.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder()
        for batch in batches:
            vectors = encoder.encode(list(batch))
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ matrix[:-1].T / np.maximum(norms, 1e-9)[:, None]
            # The last column stands for an unknown language.
            cosines = np.column_stack([cosines, np.where(norms > 0, -2.0, 2.0)])
            best = cosines.argmax(axis=1)
            score = np.where(norms > 0, cosines[np.arange(len(best)), best], 0.0).clip(0, 1)
            yield pd.DataFrame({"lang_pred": [names[i] for i in best], "score": score.astype(float)})

    # Otherwise a filter on the result would be moved below it and encode every text twice.
    return predict.asNondeterministic()(text)


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` of ``language_of`` to rows with ``text``, replacing columns of these names."""
    found = documents.drop("lang_pred", "score").withColumn("_language", language_of(F.col("text"), profiles))
    return found.select("*", "_language.*").drop("_language")
