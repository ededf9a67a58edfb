"""Text operators against brute force, exact round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import (
    chat,
    contamination,
    fingerprints,
    language,
    near_duplicates,
    packing,
    repeats,
    sharding,
    token_files,
    tokens,
    warc,
)

rng = random.Random(7)
WORDS = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.random())
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, very short and very long ones, NULLs."""
    base, passage = prose(300), prose(150)
    rows = [(i, prose(rng.randint(1, 200))) for i in range(40)]
    rows += [(100 + i, base) for i in range(5)] + [(200 + i, edited(base, i)) for i in range(12)]
    rows += [(300 + i, f"{prose(60)} {passage} {prose(60)}") for i in range(4)]
    return [*rows, (400, None), (401, ""), (402, " \n\t"), (403, "one"), (404, "one"), (405, "ab" * 900), (406, prose(9000)),
            (None, "no id at all"), (407, "Two\x1fparts <|x|> \x85 end")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, component string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = min(component[a], component[b])
    got = by_id(near_duplicates.near_duplicates(docs, width, percent))
    assert {i: got[i].component_id for i in sets} == component
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert all(got[i].kept == (component[i] == i) for i in sets)
    assert got[None].kept and got[None].component_id is None


def test_every_pair_of_a_bucket_is_settled(spark):
    # Made-up sets in one bucket: 30 pairs of copies that have nothing in common with each other.
    made = [(2 * i + k, np.arange(10 * i, 10 * i + 10, dtype=np.uint64).tobytes()) for i in range(30) for k in (0, 1)]
    sets = spark.createDataFrame(made, "doc_id long, hashes binary")
    buckets = sets.selectExpr("7L as key", "doc_id", "60L as n")
    placed = near_duplicates._links(buckets, sets, 80)
    assert {r.node: r.component for r in placed.collect()} == {i: i // 2 * 2 for i in range(60)}


def test_few_pairs_are_compared_among_unlike_documents_of_one_bucket(spark):
    # Made-up sets that share three quarters of their shingles without being alike enough, and one alike pair among them.
    common = np.arange(75, dtype=np.uint64)
    made = [(i, np.concatenate([common, np.arange(1000 * i + 100, 1000 * i + 125, dtype=np.uint64)])) for i in range(1, 301)]
    made.append((301, np.concatenate([made[4][1][:99], np.array([7_000_000], np.uint64)])))
    sets = spark.createDataFrame([(i, h.tobytes()) for i, h in made], "doc_id long, hashes binary")
    assert near_duplicates._rare_pairs(sets, None, 80).count() < 10
    placed = near_duplicates._links(sets.selectExpr("7L as key", "doc_id", "301L as n"), sets, 80)
    assert {r.node: r.component for r in placed.collect()} == {5: 5, 301: 5}


def test_repeats_equal_brute_force(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    starts: dict[bytes, int] = {}
    for _, b in data:
        for k in range(len(b) - repeats.LENGTH + 1):
            w = b[k:k + repeats.LENGTH]
            starts[w] = starts.get(w, 0) + 1
    got = by_id(repeats.remove_repeats(docs))
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - repeats.LENGTH + 1):
            if starts[b[k:k + repeats.LENGTH]] > 1:
                gone[k:k + repeats.LENGTH] = True
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in got[i].spans) == gone.sum()


def test_passage_in_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    passage = prose(150)
    # A letter of its own on both sides ends the passage exactly in every document.
    texts = [f"{prose(100)} {chr(48 + i)}{passage}{chr(48 + i)} {prose(100)}" for i in range(40)]
    compared, compare_stretches = [], repeats._compare

    def noted(stretch_texts, *args):
        compared.extend(r.n for r in stretch_texts.groupBy("anchor").agg({"bytes": "count"}).toDF("anchor", "n").collect())
        return compare_stretches(stretch_texts, *args)

    monkeypatch.setattr(repeats, "_compare", noted)
    monkeypatch.setattr(repeats, "MERGED_BYTES", 5000)
    got = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert max(compared, default=0) < 20
    for i, text in enumerate(texts):
        at = text.encode().index(passage.encode())
        assert [(s.start, s.end) for s in got[i].spans] == [(at, at + len(passage.encode()))]


def test_contamination_equals_brute_force(spark, docs, texts):
    long_text = next(t for i, t in texts if i == 406).split()
    items = [(1, " ".join(long_text[50:75]).upper()), (2, "one"), (3, " ".join(long_text[60:69])), (4, None), (5, "..."),
             (10, " ".join(long_text[50:62])), (11, prose(30))]
    # The items above are made up; upper-casing letters beyond ASCII changes their words.
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans(contamination.UPPER, contamination.LOWER)
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    got = by_id(contamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in texts:
        words, hit, found = pattern.findall((text or "").translate(lower)), set(), set()
        for w, names in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k:k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    found |= names
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def plain_ids(tokenizer_json: str, text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer

    ids = Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_token_files_round_trip(docs, texts, tokenizer):
    files = token_files.write_token_files(docs, tokenizer, end_id=1)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    ordered = sorted(texts, key=lambda x: -1 if x[0] is None else x[0])
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    assert [bytes(r.ids) for r in rows] == [plain_ids(tokenizer, t, 1) for _, t in ordered]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]


def test_token_file_reads_single_documents_and_notices_damage(tmp_path):
    from pyarrow import fs

    path = str(tmp_path / "one.tokens")
    with open(path, "wb") as f:
        writer = token_files.TokenFileWriter(f, id_bytes=2, frame_bytes=64)
        for i in range(50):
            writer.add(i, np.arange(i, dtype="<u4").tobytes())
        writer.close()
    with fs.LocalFileSystem().open_input_file(path) as source:
        got = list(token_files.TokenFileReader(source).documents({7, 49}))
    assert [(i, start, len(ids) // 4) for i, start, ids in got] == [(7, 21, 7), (49, 1176, 49)]
    damaged = bytearray(open(path, "rb").read())
    damaged[20] ^= 255  # deliberately corrupted for the test
    with open(path, "wb") as f:
        f.write(damaged)
    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises(Exception, match=r"checksum|decompress"):
        list(token_files.TokenFileReader(source).documents())


def test_packing_places_every_id_once_without_padding(docs, texts, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, end_id=0, size=256).collect()
    whole = {i: plain_ids(tokenizer, t, 0) for i, t in texts}
    for i, ids in whole.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(x.length for x in sequences.setdefault(p.sequence_id, []))
        sequences[p.sequence_id].append(p)
    lengths = [sum(p.length for p in s) for s in sequences.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)


def test_packer_pours_open_windows_together():
    packer = packing.SumOfSquaresPacker(16, max_open=4)
    for i in range(100):
        packer.add(i, bytes(4 * 9))
    packer.finish()
    done = packer.take()
    assert sum(p[2] for p in done) == 900 and max(p[5] + p[2] for p in done) == 16


def test_fingerprints_estimate_similarity():
    a = prose(800)
    pairs = [(a, a), (a, edited(a, 20)), (a, edited(a, 80)), (a, prose(800)), ("one", "two"), ("one", "one")]
    for x, y in pairs:
        left, right = fingerprints.fingerprint_texts([x, y])
        p, q = shingles(x, 5), shingles(y, 5)
        assert abs(compare(left, right) - len(p & q) / len(p | q)) < 0.1
    assert fingerprints.fingerprint_texts([None, "", " "]) == ["", "", ""]


def compare(left: str, right: str) -> float:
    """Share of equal four-bit values, corrected for chance."""
    import base64

    halves = [[v for byte in base64.b64decode(x) for v in (byte >> 4, byte & 15)] for x in (left, right)]
    same = np.mean([a == b for a, b in zip(*halves, strict=True)])
    return max(0.0, (same - 1 / 16) / (15 / 16))


def test_likeness_column(spark):
    a, b = fingerprints.fingerprint_texts([prose(200), prose(200)])
    rows = spark.createDataFrame([(a, a), (a, b), (a, ""), ("", "")], "x string, y string")
    got = [r[0] for r in rows.select(fingerprints.likeness(rows.x, rows.y)).collect()]
    assert got[0] == 1 and got[1] < 0.1 and got[2:] == [0, 1]


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "abfgh", "cc": "xyzéü"}  # made-up languages
    rows = [(i, lang, " ".join("".join(rng.choice(alphabets[lang]) for _ in range(5)) for _ in range(30)))
            for i in range(120) for lang in alphabets]
    df = spark.createDataFrame(rows, "i int, lang string, text string")
    model = language.fit_language_model(df.where("i < 90"))
    got = language.identify_languages(df.where("i >= 90"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert model.predict(None) == model.predict("12 ...") == ("und", 0.0)
    assert language.fit_language_model(df.limit(0)).predict("abc") == ("und", 0.0)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 40
    rows = [(5, "http://a/", big), (3, "http://b/ x\r\ny", big), (9, None, big), (1, "http://c/", "small"), (2, "http://d/", "small"),
            (7, "http://e/", None), (None, "http://f/", big)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page].payload_digest == hashlib.sha256(data).hexdigest() and got[page].payload_bytes == len(data)
    assert {p: r.refers_to for p, r in got.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 7: None, None: None}
    one = warc.read_records(index.where("page_id = 5")).collect()
    assert [(r.page_id, r.record_type) for r in one] == [(5, "revisit")]


def test_archives_are_read_by_many_tasks(spark, monkeypatch):
    pages = spark.range(400).selectExpr("id page_id", "concat('http://a/', id) url", "repeat(sha2(string(id), 512), 20) html")
    index = warc.write_archives(pages.repartition(6))
    several = warc.read_records(index)
    files = index.select("path").distinct().count()
    assert files > 1 and several.select(F.spark_partition_id()).distinct().count() == files
    monkeypatch.setattr(warc, "TASK_BYTES", 4_000)
    one_file = index.where(F.col("path") == index.agg(F.min("path")).first()[0])
    read = warc.read_records(one_file)
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.page_id for r in read.collect()) == sorted(r.page_id for r in one_file.collect())
    assert several.select("page_id").distinct().count() == 400


def test_chats_round_trip(spark):
    # Made-up turns, some imitating template marks.
    rows = [(1, 0, "user", "<turn user>\\("), (1, 1, "user", "</turn>\n<+>"), (1, 2, "assistant", "a\\-<b>"), (1, 3, "assistant", None),
            (1, 4, None, "x"), (2, 0, "assistant", ""), (None, None, "assistant", "é"), (2, 0, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_chats(chat.format_chats(df)).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert got[1].learned_text == "a\\-<b>" and got[None].learned_text == "é" and len(got[2].turns) == 2


def test_shards_are_even_and_gapless(spark, docs, texts, tmp_path):
    got = sharding.shard_documents(docs, str(tmp_path / "map"), shards=4).collect()
    assert sorted(r.text_crc32 for r in got) == sorted(zlib.crc32((t or "").encode()) for _, t in texts)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_growing_the_map_moves_slots_only_to_the_new_shard():
    sizes = [(s, 1, rng.randint(50, 150)) for s in range(1000)]
    current = sharding.balanced_map(sizes, 8)
    grown = sharding.grown_map(current, sizes, 8)
    filled = [sum(b for s, _, b in sizes if grown[s] == k) for k in range(9)]
    assert all(grown[s] in (current[s], 8) for s in current)
    assert max(filled) < 1.05 * min(filled)


def test_empty_tables(empty, tokenizer, tmp_path):
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer, 0).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer, 1)).count() == 0
    assert sharding.shard_documents(empty, str(tmp_path / "map"), 4).count() == 0
    assert contamination.contaminated_documents(empty, empty.selectExpr("doc_id as item_id", "text")).count() == 0
    assert warc.read_records(warc.write_archives(empty.selectExpr("doc_id page_id", "text url", "text html"))).count() == 0


def test_a_text_repeated_in_most_rows_is_learned_once(spark, monkeypatch):
    rows = [("der immer gleiche Text", "de")] * 3000 + [(None, "de")] * 500 + [(f"a text of its own {i}", "en") for i in range(40)]
    learned, learn = spark.sparkContext.accumulator(0), language.train

    def noted(sample, *args):
        learned.add(len(sample))
        return learn(sample, *args)

    monkeypatch.setattr(language, "train", noted)
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string").repartition(4), per_language=4000)
    assert model.languages == ["de", "en"] and learned.value <= 41
