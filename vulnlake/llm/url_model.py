"""Character n-gram language models of accepted and rejected URLs, implemented in Spark SQL.

Each model predicts a character from its longest sufficiently frequent context, interpolated with
shorter contexts using Witten-Bell smoothing ("The Zero-Frequency Problem", 1991). The models are
count tables that grow with the training data and stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized

_CLASS_LABELS = ("accepted", "rejected")
_START, _END = "\x02", "\x03"

# Unseen characters fall back to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 128

# Log ratios are binned at this width for calibration. Their range grows only logarithmically with
# the counts, so there are at most a few thousand bins.
_RATIO_BIN_WIDTH = 1 / 64
_NEWTON_ITERATIONS = 60


@dataclass(frozen=True)
class UrlModelConfig:
    """Hyperparameters of the URL language models.

    Attributes:
        context: Maximum context length, in characters.
        min_count: Minimum number of occurrences for a model to use a context.
        folds: One in this many examples is held out of an initial fit to calibrate the log ratio.
    """

    context: int = 4
    min_count: int = 2
    folds: int = 5


@dataclass(frozen=True)
class UrlModel:
    """Both language models and the linear map from their log ratio to the log-odds of rejection.

    Attributes:
        counts: Occurrences of each ``gram`` (a context plus the next character) in the
            ``accepted`` and ``rejected`` examples. Rows for the same n-gram must be summed.
    """

    counts: DataFrame
    modelling: UrlModelConfig
    slope: float = 0.0
    intercept: float = 0.0

    def rejection_probability(self, log_ratio: Column) -> Column:
        """Convert a log-likelihood ratio to a calibrated probability of rejection."""
        return 1 / (1 + F.exp(-(log_ratio * self.slope + self.intercept)))


def fit_url_model(
    examples: DataFrame, config: UrlModelConfig = UrlModelConfig()
) -> UrlModel:
    """Count n-grams over all examples and calibrate on a subset held out of an initial fit.

    Every probability is 0.5 unless the holdout set contains both classes and the log ratio tends
    to be higher for rejected examples.

    Args:
        examples: Non-null ``text`` and ``is_rejected``. Read twice, so best materialised.
        config: Model hyperparameters.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(config.folds)) == 0
    max_order_counts = (
        examples.select(
            "is_rejected", is_holdout.alias("is_left_out"), _explode_ngrams(config)
        )
        .groupBy("gram", "is_left_out")
        .agg(
            F.count_if(~F.col("is_rejected")).alias("accepted"),
            F.count_if("is_rejected").alias("rejected"),
        )
    )
    counts = materialize(
        _sum_counts(
            max_order_counts.withColumn("gram", F.explode(_ngram_suffixes(config))),
            "gram",
            "is_left_out",
        )
    )
    initial_model = UrlModel(counts.filter(~F.col("is_left_out")), config)
    scored = with_log_ratio(examples.filter(is_holdout), initial_model)
    histogram = scored.groupBy(
        F.round(F.col("log_ratio") / _RATIO_BIN_WIDTH) * _RATIO_BIN_WIDTH
    ).agg(F.count_if(~F.col("is_rejected")), F.count_if("is_rejected"))
    coefs = _fit_platt_scaling(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    release_materialized(scored)
    return UrlModel(counts, config, *coefs)


def with_log_ratio(texts: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio``: the rejected-to-accepted log-likelihood ratio of ``text``.

    The ratio is in nats per character, counting the end-of-text marker as a character. The result
    is materialised. ``texts`` must not have a column named ``text_no``.
    """
    texts_with_id = materialize(
        texts.withColumn("text_no", F.monotonically_increasing_id())
    )
    ngrams = texts_with_id.select("text_no", _explode_ngrams(model.modelling))
    ngram_ratios = materialize(
        _compute_ngram_log_ratios(ngrams.select("gram").distinct(), model)
    )
    mean_ratio = F.avg("log_ratio").cast("double").alias("log_ratio")
    text_ratios = (
        skew_join(ngrams, ngram_ratios, "gram").groupBy("text_no").agg(mean_ratio)
    )
    scored = materialize(texts_with_id.join(text_ratios, "text_no").drop("text_no"))
    release_materialized(texts_with_id, ngram_ratios)
    return scored


def _compute_ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the ``log_ratio`` of the last character of each distinct highest-order ``gram``."""
    context = F.left(F.col("ending"), F.length("ending") - 1).alias("context")
    counts = _sum_counts(model.counts, "gram").withColumnRenamed("gram", "ending")
    context_stats = counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASS_LABELS),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_variety")
            for label in _CLASS_LABELS
        ),
    )
    suffixes = ngrams.select(
        "gram", F.posexplode(_ngram_suffixes(model.modelling)).alias("order", "ending")
    )
    suffix_contexts = skew_join(
        suffixes.select("*", context), context_stats, "context", "left"
    )
    suffix_stats = skew_join(suffix_contexts, counts, "ending", "left")

    def smoothed_prob(label: str) -> Column:
        """Interpolate each order's estimate with the next lower order using Witten-Bell weights."""
        total = F.col(f"{label}_total")
        num_distinct = F.col(f"{label}_variety")
        prob = F.lit(1 / _ALPHABET_SIZE)
        for order in range(model.modelling.context + 1):
            is_used = (F.col("order") == order) & (
                total >= max(model.modelling.min_count, 1)
            )
            discounted = F.max(F.when(is_used, F.col(label) / (total + num_distinct)))
            backoff = F.max(F.when(is_used, num_distinct / (total + num_distinct)))
            prob = (
                F.coalesce(discounted, F.lit(0.0))
                + F.coalesce(backoff, F.lit(1.0)) * prob
            )
        return prob

    # Decimal addition is order-independent, so verdicts do not depend on the partitioning.
    log_ratio = F.log(smoothed_prob("rejected") / smoothed_prob("accepted")).cast(
        "decimal(14,10)"
    )
    return suffix_stats.groupBy("gram").agg(log_ratio.alias("log_ratio"))


def _explode_ngrams(config: UrlModelConfig) -> Column:
    """Explode ``text`` into padded n-grams, one ending at each character and at the end marker."""
    padded = F.concat(F.lit(_START * config.context), "text", F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{config.context + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _ngram_suffixes(config: UrlModelConfig) -> Column:
    """Return the suffixes of ``gram``, from its last character up to the full n-gram."""
    return F.array(
        *(F.substring("gram", -size, size) for size in range(1, config.context + 2))
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(label).alias(label) for label in _CLASS_LABELS)
    )


def _fit_platt_scaling(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram of log ratios and return its slope and intercept.

    Targets are smoothed away from 0 and 1, as in Platt, "Probabilistic Outputs for Support Vector
    Machines" (1999), so the coefficients stay finite even if the classes are perfectly separable.
    """
    if not (accepted.any() and rejected.any()) or len(ratios) < 2:
        return 0.0, 0.0
    bin_counts = accepted + rejected
    targets = rejected * (1 - 1 / (rejected.sum() + 2)) + accepted / (
        accepted.sum() + 2
    )
    design = np.stack([ratios, np.ones_like(ratios)], axis=1)

    def log_loss(coefs: np.ndarray) -> float:
        return bin_counts @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (bin_counts * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (targets - bin_counts * probs)
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (0.0, 0.0)
