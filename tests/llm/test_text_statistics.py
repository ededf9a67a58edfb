"""Licence notices, weighted draws and phrases against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import licenses, phrases, resampling
from spendlens.llm.ranks import numbered

rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
SCHEMA = "doc_id long, text string, lang string, words string, row int, f int"  # the last three clash with inner names


def prose(n: int) -> str:
    """Made-up words, some far more frequent, with marks and lines between them."""
    return "".join(VOCABULARY[int(60 * rng.random() ** 3)] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "-"]) for _ in range(n))


ROWS = [(i, prose(rng.randint(1, 120)), rng.choice(["en", "de", None])) for i in range(120)]
ROWS += [(200, None, "en"), (201, "", "en"), (202, " .\n,", None), (203, prose(6000), "en"), (204, "É\x1f\x85 K", "en"), (None, prose(40), "de")]
ROWS += [(205, "The same text TWICE, " * 12, "fr")] * 3
LICENSED = [
    (1, "Licensed under the Apache License, Version 2.0.", 1, "apache", "apache,apache-2.0"),
    (2, "mit license MIT-License cc by", 3, "cc-by,mit", "cc-by,mit"),
    (3, "GNU General Public Licence", 0, "", ""),
    (4, "Released under the GNU\nGeneral Public License. " * 2, 2, "gpl", "gpl"),
    (5, "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
        "that the following conditions are met:", 0, "", "bsd"),
    (6, "licensed under the gnu general public license version 2", 1, "gpl", "gpl,gpl-2.0"),
    (7, "license apache; ccby; mıt license; MIT Kicense", 0, "", ""),
    (8, "apache", 0, "", ""), (9, None, 0, "", ""), (10, "", 0, "", "")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7, 7) for r in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, ROWS)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_licenses_of_made_up_texts(spark):
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, [(i, t, None) for i, t, *_ in LICENSED])).collect()}
    assert {i: (r.n_base, r.base_labels, r.labels) for i, r in got.items()} == {i: tuple(x) for i, _, *x in LICENSED}
    assert (got[2].first_word, got[2].last_word, got[2].score) == (0, 4, 1.0)
    assert got[5].notices[0].start == 0 and got[5].notices[0].end == 22 and 0.9 < got[5].score < 1
    assert got[9].first_word is None and got[9].n_words == 0


def test_phrase_places_equal_brute_force(docs):
    # Phrases of the made-up vocabulary, one of them with a repeated word.
    a, b, c = VOCABULARY[:3]
    wanted = {f"{a} {b}": "x", f"{b} {a} {c}": "y", f"{a} {a}": "z"}
    expected = []
    for doc_id, text, _ in ROWS:
        w = words(text)
        hits = [(i, label) for p, label in wanted.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
        expected.append((str(doc_id), len(w), len(hits), str(min(hits)[0] if hits else None), ",".join(sorted({x for _, x in hits}))))
    got = licenses.scan_licenses(docs, wanted, {}).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, str(r.first_word), r.labels) for r in got) == sorted(expected)
    assert sum(r[2] for r in expected) > 50


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, docs, longest):
    target = table(spark, [(0, prose(50) + VOCABULARY[50] * 3, None), (1, None, None)])

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + k]).encode()) % 500 for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    source, wanted = Counter(), Counter()
    for row in ROWS:
        source.update(features(row[1]))
    for row in target.collect():
        wanted.update(features(row.text))
    s_all, t_all = source.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 500) / ((source[b] + 1) * (t_all + 500)))) for b in range(500)]
    expected = []
    for doc_id, text, _ in ROWS:
        f = features(text)
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / (1 << 32))))
        expected.append((-(weight + noise), -1 if doc_id is None else doc_id, len(f), weight, len(words(text))))
    able = sorted(r for r in expected if r[4] >= 20)
    got = resampling.resample(docs, target, percent=25, longest=longest, buckets=500).collect()
    rows = [(-r.score, -1 if r.doc_id is None else r.doc_id, r.n_features, r.weight, r.n_words) for r in got]
    assert sorted(rows) == sorted(expected)
    drawn = sorted((r["rank"], row) for r, row in zip(got, rows, strict=True) if r["rank"])
    assert drawn == [(i + 1, row) for i, row in enumerate(able[:len(able) * 25 // 100])]


def best_phrases(rows, least: int, longest: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            w = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i:i + k])) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    candidates = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= least}
    inside = {(lang, p[i:i + k]) for (lang, p), a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * a >= 80 * f[lang, p[i:i + k]]}
    scores = defaultdict(list)
    for (lang, p), a in candidates.items():
        if (lang, p) not in inside:
            score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            scores[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for lang, found in scores.items()
                  for i, (s, a, p, x, y) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("bound", [phrases.NUMBERED, 25, 0])
def test_phrases_equal_brute_force_at_any_bound(docs, bound):
    expected = best_phrases(ROWS, 5, 4, 40)
    assert {len(r[2].split()) for r in expected} == {2, 3, 4}
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=40, bound=bound).collect())) == expected


def test_phrases_outnumber_words_and_still_have_numbers(docs, monkeypatch):
    whole, count_longer = [], phrases.count_longer
    monkeypatch.setattr(phrases, "count_longer", lambda *args: whole.append(args[3]) or count_longer(*args))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = phrases.count_words(texts).cache()
    bound = words.where("f >= 5").count()
    found = phrases.frequent_phrases(texts, words, 5, 3, bound)
    assert found.where("length = 2").count() > bound and whole == [True, True]


def test_crowded_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(3)
    left, right = (np.concatenate([draw.integers(0, 900, 90_000), draw.integers(0, 200_000, 5_000)]) for _ in "ab")
    pairs, counts = phrases.count_pairs(left, right)
    got = dict(zip(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True), counts.tolist(), strict=True))
    assert len(got) == len(pairs) and got == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_counted_pairs_leave_a_task_in_small_batches():
    left = np.arange(200_000, dtype=np.int32)
    held = [(left, left + 1), (left, left + 1)]
    batches = list(phrases._pair_rows(held))
    assert not held and max(b.num_rows for b in batches) <= phrases.ROWS_AT_ONCE
    assert sum(b.num_rows for b in batches) == 200_000 and all(set(b.column("f").to_pylist()) == {2} for b in batches)


def test_numbers_are_consecutive_with_ties(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 v").repartition(7)
    got = sorted((r.v, r.id, r.n) for r in numbered(rows, [F.col("v"), F.col("id")], "n").collect())
    assert [n for *_, n in got] == list(range(1000))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert [licenses.scan_licenses(none).count(), resampling.resample(none, none).count(), phrases.collocations(none).count()] == [0, 0, 0]
