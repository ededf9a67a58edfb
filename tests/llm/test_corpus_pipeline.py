"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm.storage import store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(11)


def prose(n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t)) for i, t, lang in rows], SCHEMA).repartition(3)


def test_passages_of_just_over_fifty_words_are_cut(spark):
    passage = prose(51)
    assert len(passage) < 400
    docs = documents(spark, [(i, f"{prose(80)} {passage} {prose(80)}", "en") for i in range(3)])
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert len(got) == 3 and all(passage[:60] not in r.text and len(r.text.split()) >= 158 for r in got)


def test_one_row_of_repeated_and_unnamed_copies_comes_through(spark):
    copied, unnamed, other = prose(150), prose(150), prose(150)
    docs = documents(spark, [(7, copied, "en")] * 3 + [(None, copied, "en"), (None, unnamed, "en"), (None, unnamed, "en"), (8, other, "en")])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, unnamed), (7, copied), (8, other)]


def test_documents_without_any_language_label_stay(spark):
    docs = documents(spark, [(1, "some words", None), (2, "12 ...", None), (3, "é", None)])
    got = corpus_pipeline.identify(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(1, "und"), (3, "und")]


def test_leaks_go_by_row_whatever_their_ids(spark, tmp_path):
    item, clean = prose(40), prose(40)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(None, f"{prose(30)} {item}", "en"), (None, clean, "en"), (5, item, "en"), (5, clean, "de")])
    docs = docs.withColumn("row_number", docs.lang).withColumn("n_hit", docs.lang)  # names that the stages use too
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert [(r.doc_id, r.text, r.row_number, r.n_hit) for r in docs.collect()] == [(5, clean, "de", "de")]


def test_dropping_leaks_stores_no_texts(spark, tmp_path, monkeypatch):
    stored, item = [], prose(40)
    monkeypatch.setattr(corpus_pipeline, "store", lambda df, name: stored.append(df.columns) or store(df, name))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, item, "en"), (2, prose(40), "en")]).withColumn("leak", F.lit("made up"))
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs.union(docs), str(tmp_path))
    assert [r.doc_id for r in got.collect()] == [2, 2] and got.columns == docs.columns
    assert stored == [["leak"]]


def test_found_languages_decide_what_is_packed_together(spark):
    # Words of two made-up languages; every other document has no label.
    words = {"en": ["the", "house", "with", "thing"], "fr": ["où", "été", "garçon", "déjà"]}
    docs = documents(spark, [(i, " ".join(rng.choices(words[lang], k=30)), lang if i % 4 < 2 else None)
                             for i in range(40) for lang in [("en", "fr")[i % 2]]])
    pieces = corpus_pipeline.pack(spark, corpus_pipeline.identify(spark, docs, ""), "").collect()
    assert {r.doc_id for r in pieces} == set(range(40))
    assert all(r.lang == ("en", "fr")[r.doc_id % 2] for r in pieces)
    assert len({(r.sequence_id, r.lang) for r in pieces}) == len({r.sequence_id for r in pieces}) < 40


def test_an_empty_corpus_passes_all_stages(spark, tmp_path):
    none = documents(spark, [(1, "a", "en")]).limit(0)
    none.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", prose(40))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
