"""Corpus operators on small rows that the tests make up, against plain brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import (
    contamination,
    embeddings,
    fingerprints,
    jobs,
    language,
    licenses,
    mixing,
    personal_data,
    quality,
    quotations,
    substrings,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, score string"


def documents(spark, texts, langs=(), sources=()):
    """Rows with two further columns whose names the operators use themselves."""
    at = lambda values, i: values[i] if i < len(values) else None
    rows = [(i, t, at(langs, i), at(sources, i), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up(seed, count, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(count))


def test_whole_license_texts_are_found(spark):
    text = dict((label, t) for t, label in licenses.NOTICES)["zlib"].split()
    # A made-up license of 400 different words, longer than any short notice.
    long = [f"term{i}" for i in range(400)]
    texts = [
        "/* " + " ".join(text[:40] + ["1."] + text[40:90] + ["clearly"] + text[91:]) + " */",
        " ".join(text[:60]),
        " ".join(long[:200] + ["more"] + long[200:300] + long[301:]),
        " ".join(long[200:] + long[:200]),
    ]
    notices = (*licenses.NOTICES, (" ".join(long), "long"))
    frame = documents(spark, texts)
    got = licenses.scan_licenses(frame.union(frame), notices=notices).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["zlib", "", "long", ""]


def test_license_phrases_match_brute_force(spark):
    texts = [
        None,
        "",
        "MIT license, or the Apache  License",
        "mit mit license license cc by cc by",
        "licensed under the fine apache license version 2 0",
        "summit license",
        "gnu general public license" + " ha" * 3000 + " mit license",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        places = [
            (p, label)
            for phrase, label in licenses.PHRASES
            for p in range(len(w))
            if w[p : p + len(phrase.split())] == phrase.split()
        ]
        assert (got[i].n_words, got[i].n_base) == (len(w), len(places))
        assert got[i].first_word == min((p for p, _ in places), default=None)
        assert got[i].last_word == max((p for p, _ in places), default=None)
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert "apache-2.0" in got[4].labels
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_reworded_notices_keep_name_and_version(spark):
    texts = {
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "so licensed under the GNU General Public License version 2 or later": "gpl,gpl-2.0",
        "licensed under the GNU Lesser General Public License version 2": "lgpl",
        "Mozilla Public License version 2.0": "mpl-2.0",
        "Eclipse Public License, the version 2.0": "epl-2.0",
        "licensed under the fine Apache License, version 2": "apache",
        "licensed under Apache License, version 2.0": "apache",
        "x licensed under the Apache License, version 2": "apache,apache-2.0",
        "licensed under CC BY-NC-SA 4.0": "cc-by",
        "licensed under the CC BY-NC 4.0": "cc-by,cc-by-nc",
        "redistribution and use in source or binary forms with or without modification are permitted": "bsd",
    }
    got = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(texts.values())


def test_contamination_finds_every_window(spark):
    items = [made_up(1, 30), made_up(2, 10), "only three words", None, "", made_up(1, 30)]
    texts = [
        f"{made_up(3, 40)} {' '.join(items[0].split()[7:17])} {made_up(4, 5)}",
        f"{' '.join(items[0].split()[:9])} and more",
        f"{items[1].upper()} Only three, words",
        items[0],
        None,
        "",
        "three",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    _, hits = contamination.find_contamination(documents(spark, texts), benchmark)
    got = {tuple(r) for r in hits.select("doc_id", "item_id", "start").collect()}
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            t, w = words(text), words(item)
            n = min(len(w), 10)
            windows = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if n else set()
            want |= {(d, i, p) for p in range(len(t) - n + 1) if tuple(t[p : p + n]) in windows}
    assert got == want and len(want) > 30


def test_covering_masks_meet_every_pair_in_the_radius():
    for radius in (1, 2, 3):
        masks = fingerprints.covering_masks(radius)
        for bits in combinations(range(0, 64, 1 if radius < 3 else 5), radius):
            assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SMALL_BUCKET", 4)  # so that the split of large buckets runs too
    base = made_up(5, 300)
    texts = [base.replace("w1", "w2", n) for n in range(12)] + [None, "", "one", "One ", made_up(6, 50)]
    got = {r.doc_id: r for r in fingerprints.group_near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprints.simhash(t, 3) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert [got[i].component_id for i in range(len(texts))] == group
    assert got[12].fingerprint == got[13].fingerprint == 0


def test_languages_of_unseen_texts(spark):
    spoken = {"aa": "the cat and the other thing were there", "bb": "der hund und die katze waren nicht schnell"}
    shuffled = lambda lang, seed: " ".join(random.Random(seed).sample(spoken[lang].split(), 6))
    langs = ["aa", "bb"] * 10
    known = documents(spark, [shuffled(lang, i) for i, lang in enumerate(langs)] + [None, "x"], langs)
    profiles = language.learn_profiles(known)
    unseen = documents(spark, [shuffled(lang, 99 + i) for i, lang in enumerate(langs)] + [None, "", "12 !"])
    got = [r.lang_pred for r in language.identify_language(unseen, profiles).orderBy("doc_id").collect()]
    assert got == langs + ["und"] * 3
    assert language.learn_profiles(documents(spark, [])) == {}


def test_personal_data_matches_plain_patterns():
    finder, pick = personal_data.Finder(), random.Random(8)
    patterns = {"email": personal_data.EMAIL, "ip": personal_data.IP, "card": personal_data.CARD, "phone": personal_data.PHONE}
    for _ in range(3000):
        # Made-up strings of the characters that the patterns are about.
        text = "".join(pick.choice("a1234567890123.@+- (é") for _ in range(pick.randrange(60)))
        want = [
            (kind, *m.span())
            for kind, p in patterns.items()
            for m in re.finditer(p, text)
            if finder.is_valid(kind, m[0])
        ]
        assert [s for s in finder.spans(text) if s[0] in patterns] == want, text
    assert finder.spans(None) == []


def test_redaction_keeps_the_rest(spark):
    # Made-up address and card number.
    frame = documents(spark, ["write a.b@example.com, pay 4111 1111 1111 1111.", None, "", "clean"])
    got = [r[0] for r in frame.select(personal_data.redact(F.col("text"))).collect()]
    assert got == ["write [EMAIL], pay [CARD].", None, "", "clean"]


def test_nothing_is_left_of_long_secrets_and_grouped_numbers(spark):
    # Made-up secrets and account numbers.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = {
        f'token = "{key}" and': 'token = "[ACCOUNT]" and',
        f"SECRET: {key * 3}.": "SECRET: [ACCOUNT].",
        'api_key="sk_live_4e/C39+Hq==", x': 'api_key="[ACCOUNT]", x',
        "password a1b2c3d4_e5/f6== set": "password [ACCOUNT] set",
        "IBAN DE89 3704 0044 0532 0130 00 in 2024": "IBAN [ACCOUNT] in 2024",
        "iban: GB29 NWBK 6016 1331 9268 19.": "iban: [ACCOUNT].",
        "IBAN DE89370400440532013000 or": "IBAN [ACCOUNT] or",
        "account number 1234 5678 90, then": "account number [ACCOUNT], then",
        "ssn 123-45-6789": "ssn [ACCOUNT]",
        "the account 12 of 2000 users, a token 101 2023 2003": "the account 12 of 2000 users, a token 101 2023 2003",
        "the token's 2020 value isn't known": "the token's 2020 value isn't known",
    }
    got = [r[0] for r in documents(spark, list(texts)).orderBy("doc_id").select(personal_data.redact(F.col("text"))).collect()]
    assert got == list(texts.values())


def test_repeated_passages_match_brute_force(spark):
    shared = made_up(9, 90)
    texts = [
        f"{made_up(10, 50)} {shared}",
        f"{shared[:250]} é {made_up(11, 60)}",
        f"{shared[40:]} {made_up(12, 30)}",
        "ab" * 300,
        made_up(13, 80),
        None,
        "short",
    ]
    raw = [(t or "").encode() for t in texts]
    places = {}
    for i, b in enumerate(raw):
        for p in range(len(b) - 199):
            places.setdefault(b[p : p + 200], []).append((i, p))
    gone = {(i, q) for at in places.values() if len(at) > 1 for i, p in at for q in range(p, p + 200)}
    got = {r.doc_id: r for r in substrings.remove_repeats(documents(spark, texts)).collect()}
    for i, b in enumerate(raw):
        kept = bytes(c for q, c in enumerate(b) if (i, q) not in gone)
        assert (bytes(got[i].kept) if i in got else b) == kept


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 64))
    rows = np.vstack([base, base[:10] + 0.15 * draw.normal(size=(10, 64)), base[:2], np.zeros((1, 64))])
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(60, None), (61, [float("nan")] * 64), (62, [])]
    got = {r.vec_id: r for r in embeddings.link_embeddings(
        spark.createDataFrame(data, "vec_id long, embedding array<float>")
    ).collect()}
    unit = rows[:-1] / np.linalg.norm(rows[:-1], axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(near))] == near.tolist() and near.sum() > 20
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (52, 60, 61, 62))


def test_mix_meets_entropy_and_repeats(spark):
    texts = [made_up(i, 20) for i in range(200)] + [None, ""]
    sources = ["big"] * 150 + ["mid"] * 40 + ["small"] * 10
    frame = documents(spark, texts, sources=sources)
    mix = mixing.plan_mix(frame, target_entropy=0.9, most_repeats=3.0, block_tokens=400)
    shares = {r.source: r for r in mix.groupBy("source").agg(F.sum("tokens").alias("n"), F.max("weight").alias("w")).collect()}
    total = 200 * 20
    for source, size in (("big", 3000), ("mid", 800), ("small", 200)):
        assert abs(shares[source].n - shares[source].w * total) <= 20
        assert shares[source].w * total / size <= 3.01
    assert mix.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.plan_mix(documents(spark, [])).count() == 0


def test_quotations_restore_reply_order(spark):
    # Made-up mail with nested quotations.
    said = ["First words", "Second\nreply", "Third one"]
    quoting = [
        said[0],
        f"A wrote:\n> First  words\n\n{said[1]}",
        f"> > First words\n>\n> Second\n> reply\n{said[2]}",
        "> never said\nalone",
        None,
    ]
    rows = [(1, i, "user", t) for i, t in enumerate(quoting)]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.turn: (r.thread, r.depth, r.reply_to, r.content) for r in got.collect()}
    assert got == {0: (0, 0, None, said[0]), 1: (0, 1, 0, said[1]), 2: (0, 2, 1, said[2]), 3: (3, 0, None, "alone"), 4: (4, 0, None, "")}


def test_deeper_quotations_link_where_no_other_does(spark):
    # Made-up mail; the third message quotes only what the second one quoted.
    texts = ["First words", "> First words\nsecond", "> > First words\nthird", "> > > First words\nfourth", "> > unknown\nfifth"]
    rows = [(1, i, "user", t) for i, t in enumerate(texts)]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: (r.thread, r.reply_to) for r in got.collect()} == {0: (0, None), 1: (0, 0), 2: (0, 1), 3: (0, 2), 4: (4, None)}


def test_long_exchanges_end_at_their_first_message(spark):
    # Made-up turns; each quotes the one before it.
    turns = lambda conv, count: [(conv, i, f"> {conv} says {i - 1}\n{conv} says {i}" if i else f"{conv} says 0") for i in range(count)]
    rows = turns(1, 21) + turns(2, 2) + turns(3, 1) + turns(None, 2)
    got = quotations.link_quotations(
        spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("user"))
    )
    places = {(r.conv_id, r.turn): (r.thread, r.depth) for r in got.collect()}
    assert places == {(c, t): (0, t) for c, t, _ in rows if c} | {(None, 0): (0, 0), (None, 1): (1, 0)}


def test_grades_of_held_out_texts(spark):
    # Made-up ratings: a marker word decides the grade.
    mark = ["bad", "dull", "fine"]
    texts = [f"{made_up(i, 15, 60)} {mark[i % 3]}" for i in range(1000)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(900)] + [(950, None)], "doc_id long, grade int")
    model = quality.learn_grades(documents(spark, texts), ratings)
    assert np.all(np.diff(model.thresholds) > 0)
    graded = quality.grade_texts(documents(spark, [*texts, None]), model).where("doc_id >= 900").collect()
    right = [round(r.expected_grade) == r.doc_id % 3 for r in graded if r.doc_id < 1000]
    assert sum(right) / len(right) > 0.9 and len(graded) == 101


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert fingerprints.group_near_duplicates(empty).count() == 0
    assert substrings.remove_repeats(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert quality.learn_grades(empty, spark.createDataFrame([], "doc_id long, grade int")) is None


def with_ids(spark, rows):
    """Documents of (id, text) whose ids may be repeated or missing."""
    return spark.createDataFrame([(i, t, None, "s", -1, "x") for i, t in rows], SCHEMA)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (made_up(i, 40) for i in range(20, 24))
    rows = [(5, a), (5, a), (None, a), (3, b), (3, c), (4, c), (None, d), (None, d), (9, b), (4, b)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, with_ids(spark, rows), "")
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(5, a), (3, b), (3, c), (None, d)], key=str)


def test_benchmark_passages_go_whatever_the_id(spark, tmp_path):
    item, a, b = (made_up(i, 20) for i in range(30, 33))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {item}"), (None, a), (7, item), (7, b)]
    kept = corpus_pipeline.drop_benchmark_passages(spark, with_ids(spark, rows), str(tmp_path))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (7, b)}


def test_mix_takes_each_row_once_a_pass(spark):
    rows = [(None, made_up(i, 20)) for i in range(40, 60)] + [(1, made_up(60, 20))] * 3 + [(2, made_up(61, 20))]
    mix = corpus_pipeline.mix_sources(spark, with_ids(spark, rows), "").collect()
    # One source fills the budget with a single full pass.
    assert sorted(((r.doc_id, r.text) for r in mix), key=str) == sorted(rows, key=str)
    assert {r.epoch for r in mix} == {0} and len({r.place for r in mix}) == 22


def test_documents_without_known_language_stay(spark):
    plain = documents(spark, ["an ordinary text", "noch ein Text", None])
    assert corpus_pipeline.keep_known_languages(spark, plain, "").count() == 3
    some = documents(spark, ["an ordinary text", "another one", "12", "34"], ["en", None, "en", None])
    kept = corpus_pipeline.keep_known_languages(spark, some, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "en"), (1, "en"), (2, "en")]


def test_mix_weighs_the_languages_told_from_texts(spark):
    # Made-up texts; the last one is given a wrong language.
    english = "the weather was nice and they walked through the old town with their friends "
    german = "das Wetter war schön und sie gingen mit ihren Freunden durch die alte Stadt "
    texts, langs = [english * 4] * 6 + [german * 4] * 3, ["en"] * 6 + ["de", "de", "en"]
    named = corpus_pipeline.keep_known_languages(spark, documents(spark, texts, langs), "")
    assert [r.lang for r in named.orderBy("doc_id").collect()] == ["en"] * 6 + ["de"] * 3
    mix = corpus_pipeline.mix_sources(spark, named, "").collect()
    weights = {(r.source, r.lang): r.weight for r in mix}
    assert len({source for source, _ in weights}) == 1 and len(weights) == 2
    assert abs(sum(weights.values()) - 1) < 1e-9


def test_very_long_numbers_are_no_addresses():
    finder = personal_data.Finder()
    assert finder.spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert finder.spans("7" * 5000 + ".1.1.1") == []


def test_long_uniform_and_repeated_rows(spark, tmp_path):
    sizes = [60_000, 60_001, 300, 199]
    rows = [(i, "=" * n) for i, n in enumerate(sizes)] + [(5, made_up(70, 90))] * 3 + [(6, made_up(71, 90)), (7, None)]
    with_ids(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in jobs.repeated_passages(spark, str(tmp_path)).collect())
    whole = len(rows[4][1])
    assert got == sorted(
        [(0, 60_000, 60_000), (1, 60_001, 60_001), (2, 300, 300), (3, 199, 0), (7, 0, 0)]
        + [(5, whole, whole)] * 3
        + [(6, len(rows[7][1]), 0)]
    )


def test_crowded_names_find_the_same_windows(spark, monkeypatch):
    shared = made_up(72, 60)
    frame = documents(spark, [f"{made_up(80 + i, 20)} {shared} {made_up(90 + i, 20)}" for i in range(9)])
    plain = sorted((r.doc_id, bytes(r.kept)) for r in substrings.remove_repeats(frame).collect())
    monkeypatch.setattr(substrings, "CROWD", 0)
    assert sorted((r.doc_id, bytes(r.kept)) for r in substrings.remove_repeats(frame).collect()) == plain
    assert len(plain) == 9 and all(len(kept) < 300 for _, kept in plain)


def test_sources_without_text_come_once(spark):
    frame = documents(spark, [made_up(1, 20), None, ""], sources=["a", "b", "b"])
    mix = mixing.plan_mix(frame).collect()
    assert sorted((r.doc_id, r.epoch, r.weight) for r in mix) == [(0, 0, 1.0), (1, 0, 0.0), (2, 0, 0.0)]


def test_long_lines_lead_in_quotations():
    # Made-up mail.
    assert quotations.parse(f"On {'a very long day ' * 40} Ann wrote:\n> hi\nyes")[0] == "yes"


def test_without_ratings_grades_are_null(spark, tmp_path):
    documents(spark, ["a", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [tuple(r)[1:] for r in jobs.quality_grades(spark, str(tmp_path)).collect()] == [(None,) * 4] * 2


def test_vectors_with_a_common_direction_link(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(60, 64)) + 2.0
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    aside = draw.normal(size=base.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    near = 0.96 * unit + 0.28 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([unit, near]))]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 60 for r in got)
