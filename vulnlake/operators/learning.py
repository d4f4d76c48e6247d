"""Spark ML bag-of-words models, trained on the rows whose ``role`` is ``train``.

The prediction functions take rows with ``role``, ``tokens`` and ``target``, read them more than
once, and add a ``prediction`` to every row. Every token is hashed to a feature regardless of its
frequency, and regularisation limits the influence of rare tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.session import new_scratch_path

_NUM_FEATURES = 2**16


def tokenize_words(text: Column, prefix: str) -> Column:
    """Tokenize the full text into distinct lowercase words, prefixed with their source field."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}_]+"), 0
    )
    return F.transform(
        F.array_distinct(words), lambda word: F.concat(F.lit(f"{prefix}:"), word)
    )


def classify(
    examples: DataFrame,
    classifier_factory: Callable[[int], LogisticRegression | NaiveBayes],
    *,
    fallback: str,
) -> DataFrame:
    """Predict a label from the training set, or ``fallback`` if the training set is empty.

    Assumes few distinct labels. ``classifier_factory`` receives the number of training rows.
    """
    train_df = examples.filter(F.col("role") == "train")
    counts = (
        train_df.groupBy("target").count().orderBy(F.desc("count"), "target").collect()
    )
    labels = [row.target for row in counts]
    if len(labels) < 2:
        return examples.withColumn(
            "prediction", F.lit(labels[0] if labels else fallback)
        )

    label_index = F.array_position(F.lit(labels), F.col("target")) - 1
    estimator = classifier_factory(sum(row["count"] for row in counts))
    model = estimator.fit(_with_features(train_df).withColumn("label", label_index))
    if len(labels) == 2:
        # A binary model's training summary references the session, which cannot be serialized to
        # executors once it has observed a query. Saving and reloading the model drops the summary.
        model_path = new_scratch_path(examples.sparkSession, "model")
        model.save(model_path)
        model = type(model).load(model_path)
    model.setRawPredictionCol("").setProbabilityCol("")
    predicted_label = F.get(F.lit(labels), F.col("prediction").cast("int"))
    return model.transform(_with_features(examples)).withColumn(
        "prediction", predicted_label
    )


def logistic_regression(size: int) -> LogisticRegression:
    """Create a classifier whose regularisation scales inversely with the training set ``size``."""
    return LogisticRegression(regParam=3 / size, standardization=False, maxIter=25)


def regress(examples: DataFrame, *, fallback: float) -> DataFrame:
    """Predict the target with lasso regression, or ``fallback`` if the training set is empty."""
    train_df = examples.filter(F.col("role") == "train")
    size, mean, stddev = train_df.select(
        F.count("*"), F.avg("target"), F.stddev("target")
    ).first()
    if not stddev:
        return examples.withColumn(
            "prediction", F.lit(fallback if mean is None else mean)
        )

    # The L1 penalty shrinks with the square root of the sample size, as spurious correlations do.
    penalty = 0.6 * stddev / size**0.5
    lasso = LinearRegression(
        labelCol="target",
        solver="l-bfgs",
        elasticNetParam=1.0,
        regParam=penalty,
        maxIter=30,
    )
    return lasso.fit(_with_features(train_df)).transform(_with_features(examples))


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(examples)
