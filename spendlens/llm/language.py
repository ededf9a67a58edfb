"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF with
document counts over all labelled texts. Training follows the regularised
leader, with absolute and squared penalties, over a bounded sample of labelled
rows; a temperature fitted on the sample's held-back part makes scores honest
probabilities.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import ship_package

FEATURE_BITS = 15
UNDETERMINED = "und"
# At most about so many labelled texts per language are learned from.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS, STEP, SMOOTHING, ABSOLUTE, SQUARED = 3, 0.5, 1.0, 0.02, 0.05


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, counts) of the whole text; none when it has no letter.

    Case is ignored, and whatever lies between two words counts as one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    chars = np.concatenate([[32], np.where(letter, codes, 32)[keep], [32]]).astype(np.uint32)
    one = (chars + np.uint32(1)) * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for grams in (one, two, three):
        mixed = (grams ^ (grams >> np.uint32(16))) * np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    features = np.flatnonzero(counts)
    return features, counts[features]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (the last row is the bias) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        features, counts = ngram_counts(text)
        if not len(features):
            return None
        values = (1 + np.log(counts)) * self.idf[features]
        return np.append(features, len(self.idf)), np.append(values / np.linalg.norm(values), 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its probability); ``und`` and 0 for a text without letters."""
        vector = self.vector(text)
        if vector is None or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax(vector[1] @ self.weights[vector[0]] / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(vectors: list[tuple], labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Weights of the regularised leader after ``EPOCHS`` passes over sparse rows."""
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(zs, ns):
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - ABSOLUTE, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(ns)) / STEP + SQUARED)

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            w = weights(z[features], n[features])
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = n[features] + gradient ** 2
            z[features] += gradient - (np.sqrt(squares) - np.sqrt(n[features])) / STEP * w
            n[features] = squares
    return weights(z, n)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels of held-back rows most likely."""
    grid = np.geomspace(0.2, 10, 80)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(rows: list[tuple[str, str]], languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit on (text, language) rows; every fifth is held back for the temperature."""
    model = LanguageModel(languages, idf, np.zeros((len(idf) + 1, len(languages))))
    pairs = [(v, languages.index(lang)) for text, lang in rows if (v := model.vector(text)) is not None]
    held, used = pairs[::5], [p for i, p in enumerate(pairs) if i % 5]
    if used:
        model.weights = follow_the_leader([v for v, _ in used], np.array([y for _, y in used]), model.weights.shape)
        scores = np.stack([values @ model.weights[features] for (features, values), _ in held])
        model.temperature = fitted_temperature(scores, np.array([y for _, y in held]))
    return model


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the labelled rows; rows with a NULL label are ignored.

    Document counts cover every row. About ``per_language`` texts of each
    language, chosen by a hash of the text, are learned from in one task. NULL
    texts are not learned from, and a repeated text counts once there.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("lang is not null")

    def count(batches):
        totals = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals[ngram_counts(text)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals)), pa.int32()), pa.array(totals)],
                                         names=["feature", "n"])

    sums = (labelled.select("text").mapInArrow(count, "feature int, n long").where("n > 0")
            .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    found, languages = np.zeros(1 << FEATURE_BITS), sorted(sizes)
    for r in sums:
        found[r.feature] = r.n
    idf = np.log((1 + sum(sizes.values())) / (1 + found)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((len(idf) + 1, 0)))

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    order = F.xxhash64("text")
    sample = labelled.where("text is not null").where(F.pmod(order, F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    sample = sample.dropDuplicates(["text", "lang"]).withColumn("at", order)

    def learn(batches):
        rows = [(r["text"], r["lang"]) for b in batches for r in b.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(rows, languages, idf))])], names=["model"])

    return pickle.loads(sample.repartition(1).sortWithinPartitions("at").select("text", "lang")
                        .mapInArrow(learn, "model binary").first().model)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter, and so a language, known or not."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from its ``text``; both replace columns of that name."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("_language", predict("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))
