"""Predict low ratings from a review's text and the weather on its date.

The model is naive Bayes over all words of the text, with the precipitation and temperature bands
as two extra tokens. Training only requires counts, whereas a gradient method would need many
passes over the texts. Naive Bayes ranks well but is overconfident, so its score is calibrated to
a probability with Platt scaling (Platt, 1999).

Every training row is counted. Reviews are hashed by id into equally weighted folds, so a heavily
duplicated review can skew its own fold but cannot dominate the model.
"""

from datetime import date
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import integer_array
from starcast.functions.weather import temperature_band
from starcast.operators.scratch import materialize

# Feature hashing bounds the model size regardless of the vocabulary size.
_NUM_BUCKETS = 2**16
# Pseudo-count per bucket, split between the classes in proportion to their token counts.
_SMOOTHING = 100.0
# Log-odds weights are quantised to multiples of this unit, so scores sum exactly in any order.
_WEIGHT_UNIT = 0.001
_NUM_FOLDS = 16
_NEWTON_STEPS = 25


def predict_low_ratings(reviews: DataFrame, first_held_out: date) -> DataFrame:
    """Train on reviews before `first_held_out`; predict the `probability` of `is_low` for the rest.

    If the training set is empty or has only one class, the probability falls back to the smoothed
    fraction of low ratings.
    """
    labelled = reviews.filter("star IS NOT NULL").withColumn(
        "is_low", F.expr("star <= 2")
    )
    is_training = F.col("date").cast("date") < first_held_out
    # Fall back to the timestamp when the id is null, so duplicates still land in the same fold.
    fold_key = F.coalesce("review_id", F.col("date").cast("string"))
    labelled = labelled.withColumn(
        "fold", F.pmod(F.xxhash64(fold_key), F.lit(_NUM_FOLDS))
    )

    tokens = labelled.filter(is_training).select(
        "fold", "is_low", F.explode(_extract_tokens()).alias("word")
    )
    buckets, counts = _class_counts(tokens, _hash_bucket(F.col("word")))
    # Score each training review with the other half of the folds, to avoid leakage in calibration.
    split_counts = (counts[:, 1::2], counts[:, ::2], counts)
    weights = integer_array(
        chain.from_iterable(
            _compute_word_weights(buckets, split) for split in split_counts
        )
    )
    offset = F.when(is_training, F.col("fold") % 2).otherwise(2) * _NUM_BUCKETS
    weight_sum = F.aggregate(
        _extract_tokens(),
        F.expr("0L"),
        lambda acc, token: acc + weights[offset + _hash_bucket(token)],
    )
    # Words are correlated, so evidence grows sublinearly with the word count.
    score = F.asinh(weight_sum * _WEIGHT_UNIT).alias("score")
    scored = materialize(
        labelled.select("review_id", "date", "is_low", "fold", score), "scores"
    )

    intercept, slope = _fit_calibration_curve(scored.filter(is_training))
    probability = 1 / (1 + F.exp(-intercept - slope * F.col("score")))
    return (
        scored.filter(~is_training)
        .withColumn("probability", probability)
        .drop("fold", "score")
    )


def _extract_tokens() -> Column:
    weather_tokens = F.array(
        F.concat_ws("=", F.lit("precipitation"), "band"),
        F.concat_ws("=", F.lit("temperature"), temperature_band()),
    )
    return F.concat(
        F.expr(r"regexp_extract_all(lower(coalesce(text, '')), r'\p{L}+', 0)"),
        weather_tokens,
    )


def _hash_bucket(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(_NUM_BUCKETS))


def _compute_word_weights(buckets: np.ndarray, counts: np.ndarray) -> list[int]:
    """Return each bucket's quantised log-likelihood ratio of low ratings to other ratings."""
    low_counts, other_counts = _sum_normalised_folds(counts)
    weights = np.zeros(_NUM_BUCKETS)
    if low_counts.any() and other_counts.any():
        smoothing = _SMOOTHING / (low_counts.sum() + other_counts.sum())
        ratio = (low_counts / low_counts.sum() + smoothing) / (
            other_counts / other_counts.sum() + smoothing
        )
        weights[buckets.astype(int)] = np.log(ratio)
    return np.rint(weights / _WEIGHT_UNIT).astype(int).tolist()


def _fit_calibration_curve(scored: DataFrame) -> list[float]:
    """Return the intercept and slope of a logistic regression of `is_low` on `score`.

    Runs Newton's method on a histogram of the scores, whose logarithmic scale limits it to a few
    thousand bins. A unit L2 penalty keeps the fit finite when the classes are perfectly separable.
    """
    scores, counts = _class_counts(scored, F.round("score", 2))
    low_counts, other_counts = _sum_normalised_folds(counts)
    design = np.column_stack([np.ones_like(scores), scores])
    review_counts = low_counts + other_counts
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (low_counts - review_counts * probability) - coefficients
        hessian = (
            design.T * review_counts * probability * (1 - probability)
        ) @ design + np.eye(2)
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients.tolist()


def _class_counts(df: DataFrame, key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded numeric key's distinct values and row counts by value, fold and class."""
    fold_class = F.expr("int(2 * fold + int(NOT is_low)) AS cell")
    count_table = df.groupBy(key.alias("key"), fold_class).count().toArrow()
    values, value_indices = np.unique(
        count_table["key"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(values), 2 * _NUM_FOLDS))
    counts[value_indices, count_table["cell"].to_numpy()] = count_table[
        "count"
    ].to_numpy()
    return values, counts.reshape(-1, _NUM_FOLDS, 2)


def _sum_normalised_folds(counts: np.ndarray) -> np.ndarray:
    """Sum each value's low and other counts across folds, scaling every fold to the median size."""
    fold_sizes = counts.sum(axis=(0, 2))
    median_size = np.median(fold_sizes[fold_sizes > 0]) if fold_sizes.any() else 0
    return np.einsum("vfc,f->cv", counts, median_size / np.maximum(fold_sizes, 1))
