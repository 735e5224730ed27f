"""Linear regression of star ratings on weather features."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import weighted
from starcast.operators.reshape import literal_rows

PREDICTORS = ("temperature_max", "precipitation", "weekend")


def fit_weather_regression(facts: DataFrame) -> DataFrame:
    """Return the least-squares `coefficient` of each `term`: an intercept and the `PREDICTORS`.

    Spark aggregates the facts into exact sums of all pairwise products of the variables, and the
    normal equations are solved from that single row. If the solution is not unique, such as when
    a predictor is constant, the minimum-norm slopes are returned.
    """
    sums = _sum_cross_products(facts)
    fact_count = sums["one", "one"]

    def mean(x: str, y: str = "one") -> Fraction:
        return Fraction(sums[x, y], max(fact_count, 1))

    def covariances(x: str) -> list[float]:
        return [float(mean(x, y) - mean(x) * mean(y)) for y in PREDICTORS]

    slopes = np.linalg.lstsq([covariances(x) for x in PREDICTORS], covariances("star"))[
        0
    ].tolist()
    intercept = mean("star") - sum(
        slope * mean(x) for slope, x in zip(slopes, PREDICTORS)
    )
    terms = [
        {"term": term, "coefficient": coefficient, "fact_count": fact_count}
        for term, coefficient in zip(("intercept", *PREDICTORS), (intercept, *slopes))
    ]
    schema = "term string, coefficient double, fact_count bigint"
    return literal_rows(facts.sparkSession, terms, schema)


def _sum_cross_products(facts: DataFrame) -> dict[tuple[str, str], int]:
    variables = ("one", *PREDICTORS, "star")
    pairs = list(combinations_with_replacement(variables, 2))
    # Pre-aggregate identical rows so the slow decimal arithmetic runs on only a few thousand.
    frequencies = (
        facts.withColumns(
            {"one": F.lit(1), "weekend": F.expr("int(weekday(date) >= 5)")}
        )
        .dropna(subset=variables)
        .groupBy(*variables)
        .agg(weighted.count().alias("copies"))
    )
    products = (weighted.total(f"CAST({x} AS decimal(38,0)) * {y}") for x, y in pairs)
    sums = {
        pair: int(total or 0)
        for pair, total in zip(pairs, frequencies.agg(*products).first())
    }
    return sums | {(y, x): total for (x, y), total in sums.items()}
