"""Correlation, wet-spell and lag analyses of weather effects on ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions import weighted
from starcast.functions.weather import WET_CONDITION
from starcast.olap.cube import summarize

_CORRELATION_COLUMNS = ("temperature_min", "temperature_max", "precipitation")


def yearly_correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between star rating and each weather measure, per year.

    The facts are first aggregated into a small frequency table of integer pairs. Values can then
    be mean-centered before squaring, which keeps the result numerically stable at any scale.
    """
    frequencies = (
        facts.selectExpr("year(date) AS year", "star", "copies", *_CORRELATION_COLUMNS)
        .unpivot(
            ["year", "star", "copies"], list(_CORRELATION_COLUMNS), "measure", "value"
        )
        .groupBy("year", "measure", "star", "value")
        .agg(weighted.count("star IS NOT NULL AND value IS NOT NULL").alias("copies"))
    )

    def mean_center(column: str) -> str:
        window_sql = "OVER (PARTITION BY year, measure)"
        return f"{column} - try_divide(sum(double({column}) * copies) {window_sql}, sum(copies) {window_sql})"

    denominator = F.sqrt(weighted.total("x * x") * weighted.total("y * y"))
    # Clamp to [-1, 1]: rounding error can push a perfect correlation slightly out of range.
    coefficient = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), weighted.total("x * y") / denominator)
    )
    return (
        frequencies.selectExpr(
            "*", f"{mean_center('star')} AS x", f"{mean_center('value')} AS y"
        )
        .groupBy("year", "measure")
        .agg(
            weighted.count().alias("pair_count"),
            F.when(denominator > 0, coefficient).alias("correlation"),
        )
    )


def wet_spell_ratings(facts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compute ratings by `spell_day`, the number of consecutive wet days ending on the review date.

    `daily_weather` has `date` and `precipitation` for every observed day, with or without reviews.
    """
    spell_days = _spell_days(daily_weather)
    daily_counts = (
        _daily_star_counts(facts)
        .join(spell_days, "date", "left")
        .fillna({"spell_day": 0})
    )
    return summarize(
        daily_counts, ["spell_day"], ["day_count", "fact_count", "avg_star"]
    )


def lagged_ratings(
    facts: DataFrame, daily_precipitation: DataFrame, max_lag: int
) -> DataFrame:
    """Compute ratings by the `band` observed `lag_days` before the review, for lags 0 to `max_lag`.

    Reviews are often written days after the visit. The lag with the largest wet/dry difference
    indicates which day's weather matters. Only daily aggregates are exploded per lag, not facts.
    """
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, got {max_lag}")
    lagged = (
        _daily_star_counts(facts)
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("date", F.date_sub("date", "lag_days"))
        .join(daily_precipitation, "date", "left")
    )
    return summarize(
        lagged, ["lag_days", "band"], ["fact_count", "low_count", "avg_star"]
    )


def _daily_star_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("date", "star").agg(weighted.count().alias("copies"))


def _spell_days(daily_weather: DataFrame) -> DataFrame:
    # There is one row per wet day, so window size is bounded by the date range. Gaps and islands:
    # date minus row number is constant within a run of consecutive days and identifies that run.
    wet_days = daily_weather.filter(WET_CONDITION).select("date").distinct()
    run_id = F.unix_date("date") - F.row_number().over(Window.orderBy("date"))
    spell_day = F.row_number().over(Window.partitionBy("run").orderBy("date"))
    return wet_days.withColumn("run", run_id).select(
        "date", spell_day.alias("spell_day")
    )
