"""Predict daily check-in counts from calendar and weather features."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weather import WET_CONDITION
from starcast.operators.scratch import materialize_with_totals

# Inclusive date ranges in which visits were abnormal for reasons other than the weather.
DISRUPTIONS = ((date(2020, 3, 15), date(2020, 5, 31)),)

# Minimal regularisation, to keep the fit well defined when a feature is constant.
_REG_PARAM = 1e-4
# Huber threshold, in standard deviations. Beyond it, a day's loss is linear in its residual.
_HUBER_DEVIATIONS = 4
_MOST_REWEIGHTINGS, _SETTLED = 20, 0.02
_FEATURES = (
    "datediff(date, DATE '2020-01-01') / 365.25",
    *(f"weekday(date) = {weekday}" for weekday in range(1, 7)),
    # Nearly linear for realistic temperatures, but compresses outliers to prevent overflow.
    "4 * asinh(temperature_max / 40)",
    WET_CONDITION,
    "log1p(greatest(0, precipitation))",
)


def predict_checkins(
    days: DataFrame,
    first_held_out: date,
    disruptions: Sequence[tuple[date, date]] = DISRUPTIONS,
) -> DataFrame:
    """Train on days before `first_held_out` and return a `predicted` count for each holdout day.

    The model is a Poisson regression with multiplicative trend, weekday and weather effects. Each
    disruption has its own indicator feature so that it does not bias the trend. Every day is used
    with its actual count, and Huber loss limits the influence of outliers. If the training data
    has no check-ins, the prediction is 0.
    """
    features = (
        *_FEATURES,
        *(f"date BETWEEN '{start}' AND '{end}'" for start, end in disruptions),
    )
    is_training = F.col("date") < first_held_out
    training_count = F.when(
        is_training & (F.col("checkin_count") > 0), F.col("checkin_count")
    )
    daily_features, totals = materialize_with_totals(
        days.selectExpr(
            "date",
            "checkin_count",
            f"array({', '.join(f'double({feature})' for feature in features)}) AS features",
        ),
        "demand",
        F.median(training_count).alias("typical"),
    )
    examples = daily_features.withColumn("features", array_to_vector("features"))
    holdout = examples.filter(~is_training)
    if totals["typical"] is None:
        return holdout.select("date", "checkin_count", F.lit(0.0).alias("predicted"))
    estimator = GeneralizedLinearRegression(
        family="poisson",
        labelCol="checkin_count",
        weightCol="weight",
        predictionCol="predicted",
        regParam=_REG_PARAM,
        tol=1e-4,
    )
    scored = examples.withColumn("predicted", F.lit(totals["typical"]))
    prev_coefficients = np.inf
    for _ in range(_MOST_REWEIGHTINGS):
        model = estimator.fit(
            _with_huber_weights(scored.filter(is_training)).drop("predicted")
        )
        scored = model.transform(examples)
        coefficients = np.append(model.coefficients.toArray(), model.intercept)
        if np.abs(coefficients - prev_coefficients).max() < _SETTLED:
            break
        prev_coefficients = coefficients
    return scored.filter(~is_training).select("date", "checkin_count", "predicted")


def _with_huber_weights(scored: DataFrame) -> DataFrame:
    residual = F.expr("abs(checkin_count - predicted) / sqrt(predicted + 1e-9)")
    # Estimate the standard deviation from the median absolute residual, floored at Poisson's 1.
    stddev = max(1.0, scored.agg(F.median(residual)).first()[0] / 0.6745)
    threshold = F.lit(_HUBER_DEVIATIONS * stddev)
    return scored.withColumn("weight", threshold / F.greatest(residual, threshold))
