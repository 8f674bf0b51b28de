"""Periodic stretches, packing and clusters on small rows that the tests make up, against plain brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import centroids, jobs, packing, periodicity

SCHEMA = "doc_id long, text string, length string, runs int, offset int"


def documents(spark, rows):
    """Rows (id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", -1, -1) for i, t in rows], SCHEMA)


def runs_by_hand(words, least_words=6, least_exponent=4.0):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                length = place - start
                if length >= max(least_words, least_exponent * period) and length > period:
                    found.setdefault((start, length), period)  # multiples of the period come later
                start = place - period + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping_words(pick, count):
    words = []
    while len(words) < count:
        period = [pick.choice("abc") for _ in range(pick.randrange(1, 6))]
        words += (period * pick.randrange(1, 7))[: pick.randrange(1, 30)]
    return words


def test_lyndon_words_match_their_definition():
    pick = random.Random(1)
    for _ in range(500):
        text = [pick.randrange(3) for _ in range(pick.randrange(1, 13))]
        text = np.unique(text, return_inverse=True)[1].tolist()
        is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(j - i for j in range(i + 1, len(text) + 1) if is_lyndon(text[i:j])) for i in range(len(text))]
        length, group = periodicity.lyndon_words(text)
        assert length.tolist() == want
        words = [tuple(text[i : i + n]) for i, n in enumerate(want)]
        assert len(set(zip(words, group.tolist()))) == len(set(words)) == len(set(group.tolist()))


@pytest.mark.parametrize("least_words, least_exponent", [(6, 4.0), (4, 3.0), (9, 3.5), (20, 5.0)])
def test_runs_match_brute_force(least_words, least_exponent):
    pick = random.Random(2)
    texts = [looping_words(pick, pick.randrange(70)) for _ in range(400)]
    found = periodicity.collapse([" ".join(t).encode() for t in texts], least_words, least_exponent)
    for words, (runs, _) in zip(texts, found, strict=True):
        assert runs == runs_by_hand(words, least_words, least_exponent)


def test_collapse_keeps_the_first_period(spark):
    long = "tick tock " * 30_000
    rows = [
        (1, "so\tha ha ha ha  ha ha end"),
        (2, "a b c a b c a b c a b c a"),
        (2, "a b c a b c a b c a b c a"),
        (None, None),
        (3, " \n"),
        (4, "ha ha ha ha ha"),
        (5, long),
        (6, "é é é é é é x é"),
    ]
    got = periodicity.collapse_runs(documents(spark, rows)).collect()
    flat = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str)
    assert flat == sorted(
        [
            (1, [(1, 6, 1)], "so ha end"),
            (2, [(0, 13, 3)], "a b c"),
            (2, [(0, 13, 3)], "a b c"),
            (None, [], ""),
            (3, [], ""),
            (4, [], "ha ha ha ha ha"),
            (5, [(0, 60_000, 2)], "tick tock"),
            (6, [(0, 6, 1)], "é x é"),
        ],
        key=str,
    )
    assert periodicity.collapse_runs(documents(spark, [])).count() == 0


def test_longest_run_of_the_report(spark):
    # Two runs of six words: the first one counts.
    report = jobs.periodic_stretches(documents(spark, [(1, "a a a a a a b b b b b b"), (2, "plain")]))
    one, two = report.orderBy("doc_id").collect()
    assert one[1:6] == (2, 0, 6, 1, 6000) and two[1:6] == (0, None, None, None, None)
    assert one.runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts_do():
    tokenizer, pick = Tokenizer.from_file(tokenizer_file()), random.Random(3)
    encoder = packing.WordEncoder(tokenizer.to_str())
    # Made-up strings of signs that tokenizers treat in special ways.
    signs = ["a", "B", "é", "é", "Σ", "İ", "ß", "'s", "'", "n't", ".", "...", "!?", "1", "²", " ", "\x1d", " ", "…", "中", "<|endoftext|>", "|", "😀"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(12))) for _ in range(4000)]
    want = [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert encoder.encode(texts[::-1]) == want[::-1]


def test_best_fit_matches_a_plain_search():
    pick = np.random.default_rng(4)
    for window in (8, 100, 2048):
        lengths = pick.integers(1, window, 300)
        sequence, offset = packing.best_fit(lengths, window)
        used: list[int] = []
        for piece in np.argsort(-lengths, kind="stable"):
            fits = [used[s] for s in range(len(used)) if used[s] + lengths[piece] <= window]
            assert offset[piece] == max(fits, default=0)
            if not fits:
                used.append(0)
            assert used[sequence[piece]] == offset[piece]
            used[sequence[piece]] += lengths[piece]


def test_packed_texts_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 20)  # so that several tasks pack
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(99)}" for _ in range(pick.randrange(60))) for _ in range(80)]
    rows = [*enumerate(texts), (7, texts[7]), (None, None), (None, ""), (99, "long " * 900), (98, "fill " * 63)]
    pieces = packing.tokenize(documents(spark, rows), tokenizer_file(), window=64)
    got = packing.pack(pieces, window=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = [(i, array("I", [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]).tobytes()) for i, t in rows]
    cut = [(i, s // 4, ids[s : s + 256], len(ids) // 4) for i, ids in want for s in range(0, len(ids), 256)]
    assert sorted(((r.doc_id, r.start, bytes(r.ids), r.doc_tokens) for r in got), key=str) == sorted(cut, key=str)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 64 and sum(sequences.values()) > 0.95 * 64 * len(sequences)
    assert packing.pack(packing.tokenize(documents(spark, []), tokenizer_file())).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, -1) for i, v in rows], "vec_id long, embedding array<float>, cluster int")


def clusters_by_hand(rows, count, rounds):
    points = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centres = points[order[:count]]
    for left in range(rounds, -1, -1):
        squares = ((points[:, None] - centres) ** 2).sum(axis=2)
        best = squares.argmin(axis=1)
        if left:
            centres = np.array([points[best == c].sum(axis=0) // n if (n := (best == c).sum()) else centres[c] for c in range(len(centres))])
    return sorted(zip((i for i, _ in rows), best.tolist(), squares.min(axis=1).tolist())), centres.tolist()


@pytest.mark.parametrize("spread", [0.0, 0.05, 3.0])
def test_clusters_match_brute_force(spark, spread):
    draw = np.random.default_rng(6)
    middles = draw.normal(size=(5, 8))
    rows = [(i, (middles[i % 5] + spread * draw.normal(size=8)).astype(np.float32).tolist()) for i in range(200)]
    rows += [(3, rows[3][1]), (4, rows[5][1])]  # a repeated row and a repeated id
    odd = [(500, None), (501, []), (502, [1.0] * 7), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (505, [None] * 8)]
    assigned, found = centroids.cluster_vectors(vectors(spark, rows + odd), dimensions=8, count=12, rounds=3)
    want, centres = clusters_by_hand(rows, 12, 3)
    assert sorted(tuple(r) for r in assigned.collect()) == want
    found = sorted(tuple(r) for r in found.collect())
    assert [f[1] for f in found] == centres
    assert [f[3] for f in found] == [sum(d for _, c, d in want if c == f[0]) for f in found]


def test_few_or_no_vectors(spark):
    assigned, found = centroids.cluster_vectors(vectors(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]), dimensions=2)
    assert sorted(tuple(r) for r in assigned.collect()) == [(1, 0, 0), (2, 0, 0)] and found.count() == 2
    for rows in ([], [(1, None)]):
        assigned, found = centroids.cluster_vectors(vectors(spark, rows), dimensions=2)
        assert assigned.count() == found.count() == 0
