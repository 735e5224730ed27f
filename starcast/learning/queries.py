"""Entry points for the models. Each takes a SparkSession and the staging directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.learning import demand, effects, low_ratings, regression
from starcast.plans.activity import checkin_times
from starcast.plans.climate import climate_days
from starcast.plans.operational import operational_layer
from starcast.plans.summary import facts_without_ids
from starcast.sources.staging import Staging

HOLDOUT_START_DATE = date(2021, 1, 1)


def rating_effects(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    iterations: int = effects.ITERATIONS,
) -> DataFrame:
    """Decompose ratings into business, user and weather effects."""
    layer = operational_layer(spark, staging_dir, store_dir)
    return effects.fit_effects(
        layer.reviews("business_id", "user_id", "star"), iterations
    )


def learn_weather_regression(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Regress star ratings on temperature, precipitation and a weekend indicator."""
    return regression.fit_weather_regression(
        facts_without_ids(Staging(spark, staging_dir), store_dir)
    )


def learn_low_rating(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    first_held_out: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the probability that each holdout review has two stars or fewer."""
    reviews = operational_layer(spark, staging_dir, store_dir).reviews(
        "review_id", "star", "text"
    )
    return low_ratings.predict_low_ratings(reviews, first_held_out)
