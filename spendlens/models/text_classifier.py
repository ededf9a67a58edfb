"""Seeded stratified splits and the merchant-text category classifier (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on
from spendlens.operators.quantiles import kth_smallest


def split_key(id_col: str = "tx_id", seed: int = 42):
    """A uniform value in [0, 1) derived only from the seed and the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / float(1 << 53)


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     id_col: str = "tx_id") -> DataFrame:
    """Add ``split``: exactly ceil(fraction x n) rows of each label are ``test``, the rest ``train``.

    Rows are ordered by a seeded hash of their id, so the split depends only on
    the seed and the ids. The cut per label is found by distributed rank
    selection, so no label's rows are ever ranked in a single task.
    """
    keyed = df.withColumn("__u", split_key(id_col, seed))
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    k = sizes.select(label, F.ceil(F.col("__n") * test_fraction).cast("bigint").alias("k")).where(F.col("k") >= 1)
    cut = kth_smallest(keyed, "__u", k, by=[label], tiebreak=[id_col])
    j = join_on(keyed, cut, [label], "left")
    is_test = F.col("kth_value").isNotNull() & (
        (F.col("__u") < F.col("kth_value"))
        | ((F.col("__u") == F.col("kth_value")) & (F.col(id_col) <= F.col(f"kth_{id_col}"))))
    return j.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "__u", "kth_value", f"kth_{id_col}")


def text_pipeline(text: str, label: str, vocab_size: int = 100) -> Pipeline:
    """Lower-cased runs of (Unicode) letters and digits -> top-``vocab_size`` terms -> TF-IDF -> L2; labels get numbers."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="__tokens", pattern="[\\p{L}\\p{N}]+", gaps=False,
                       toLowercase=True),
        CountVectorizer(inputCol="__tokens", outputCol="__tf", vocabSize=vocab_size),
        IDF(inputCol="__tf", outputCol="__tfidf"),
        Normalizer(inputCol="__tfidf", outputCol="__features", p=2.0),
        StringIndexer(inputCol=label, outputCol="__label"),
    ])


def with_weights(rows: DataFrame, by: Sequence[str], shares: int = 32) -> DataFrame:
    """The rows' values of ``by`` with a ``weight``: all weights of equal rows add up to their number.

    Up to ``shares`` equal rows stay apart. More are joined into that many
    shares of equal weight, so that each tree of a forest still draws its own
    mix of them.
    """
    parts = F.least("count", F.lit(shares))
    return rows.groupBy(*by).count().select(*by, F.explode(F.array_repeat(F.col("count") / parts, parts.cast("int"))).alias("weight"))


def fit_and_predict(df: DataFrame, text: str, label: str, split: str = "split", n_trees: int = 100, seed: int = 42,
                    max_depth: int = 14) -> tuple[DataFrame, float | None]:
    """Fit on ``train`` rows, predict ``test`` rows; returns rows with ``predicted_label`` and the accuracy.

    Short texts have few of the vocabulary's terms, so many rows look the same
    to the forest; it learns from them as weighted rows.
    """
    train, test = (df.where(F.col(split) == part) for part in ("train", "test"))
    features = text_pipeline(text, label).fit(train)
    learned = with_weights(features.transform(train), ["__features", "__label"])
    forest = RandomForestClassifier(featuresCol="__features", labelCol="__label", predictionCol="__pred", weightCol="weight",
                                    numTrees=n_trees, seed=seed, maxDepth=max_depth)
    model = forest.fit(learned.repartition(3 * df.sparkSession.sparkContext.defaultParallelism))
    back = IndexToString(inputCol="__pred", outputCol="predicted_label", labels=features.stages[-1].labels)
    predicted = back.transform(model.transform(features.transform(test))).select(*df.columns, "predicted_label").checkpoint()
    accuracy = predicted.agg(F.avg((F.col("predicted_label") == F.col(label)).cast("double"))).first()[0]
    return train.withColumn("predicted_label", F.lit(None).cast("string")).union(predicted), accuracy
