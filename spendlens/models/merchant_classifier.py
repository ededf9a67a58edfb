"""Relabel rule-unmatched transactions with a classifier over merchant and amount.

Rows the merchant-code rules label (anything but ``Other``) train a
multinomial logistic regression on the merchant's hashed words, its whole name
and the amount. Every ``Other`` row takes the predicted label, unseen merchants
too, as they share words with known ones. The feature width is fixed, so the
model does not grow with the number of merchants.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHED_WORDS = 1 << 13


def relabel_other(df: DataFrame, label: str = "category", text: str = "normalized_merchant",
                  other: str = "Other", max_iter: int = 50) -> DataFrame:
    """Return ``df`` with ``label`` predicted on ``other`` rows; unchanged when no row has another label."""
    name = F.coalesce(F.col(text), F.lit(""))
    rows = df.withColumns({"__words": F.array_append(F.split(name, " +"), F.concat(F.lit("="), name)),
                           "__amount": F.coalesce(F.col("amount").cast("double"), F.lit(0.0))})
    train = rows.where(F.col(label) != other).select(label, "__words", "__amount")
    labels = train.select(label).distinct().limit(2).collect()
    if len(labels) < 2:
        known = F.lit(labels[0][0]) if labels else F.col(label)
        return df.withColumn(label, F.when(F.col(label) == other, known).otherwise(F.col(label)))
    index = StringIndexer(inputCol=label, outputCol="__label").fit(train)
    model = Pipeline(stages=[
        HashingTF(inputCol="__words", outputCol="__hashed", numFeatures=HASHED_WORDS),
        VectorAssembler(inputCols=["__hashed", "__amount"], outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="__label", predictionCol="__index",
                           rawPredictionCol="__raw", probabilityCol="__probability", family="multinomial",
                           maxIter=max_iter)]).fit(index.transform(train))
    named = IndexToString(inputCol="__index", outputCol="__predicted", labels=index.labels).transform(model.transform(rows))
    return (named.withColumn(label, F.when(F.col(label) == other, F.col("__predicted")).otherwise(F.col(label)))
            .select(*df.columns))
