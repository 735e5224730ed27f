"""Test the models for agreement with a reference fit, holdout accuracy and label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.learning import demand, low_ratings, queries, regression
from starcast.learning.queries import HOLDOUT_START_DATE
from starcast.operators.reshape import repeat_rows
from starcast.plans.activity import reviews_with_weather
from starcast.plans.sql import WITH_TABLES
from starcast.sources.staging import Staging
from tests.support import assert_matches_sql, assert_same_rows, run_duckdb_sql

USABLE_FACTS_SQL = f"""{WITH_TABLES}
SELECT 1, temperature_max, precipitation, (isodow(date) >= 6)::INT, star FROM facts
WHERE star + temperature_max + precipitation IS NOT NULL
"""

HELD_OUT_REVIEWS_SQL = f"""{WITH_TABLES}
SELECT review_id, date, star <= 2 AS is_low FROM reviews
WHERE star IS NOT NULL AND date >= '{HOLDOUT_START_DATE}'
"""

USABLE_DAYS_SQL = f"""{WITH_TABLES},
busy AS (SELECT date::DATE AS date, count(*) AS n FROM checkin_records GROUP BY ALL)
SELECT date, coalesce(n, 0) AS checkin_count
FROM (SELECT DISTINCT date FROM climate_pairs WHERE temperature_max + precipitation IS NOT NULL)
LEFT JOIN busy USING (date)
WHERE date BETWEEN (SELECT min(date) FROM busy) AND (SELECT max(date) FROM busy)
"""


def test_regression_matches_numpy_least_squares(spark, staging_dir):
    facts = np.array(
        run_duckdb_sql(USABLE_FACTS_SQL, staging_dir)[1], dtype=float
    ).reshape(-1, 5)
    coefficients = np.linalg.lstsq(facts[:, :4], facts[:, 4])[0].tolist()
    terms = ("intercept", *regression.PREDICTORS)
    expected = [(term, coef, len(facts)) for term, coef in zip(terms, coefficients)]
    assert_same_rows(
        queries.learn_weather_regression(spark, staging_dir).collect(), expected
    )


def test_constant_predictor_has_zero_coefficient(spark):
    facts_df = spark.range(10).selectExpr(
        "DATE '2020-06-01' AS date",
        "id AS temperature_max",
        "5 AS precipitation",
        "1 + 2 * id AS star",
        "id + 1 AS copies",
    )
    actual = {
        row.term: row.coefficient
        for row in regression.fit_weather_regression(facts_df).collect()
    }
    expected = {"intercept": 1, "temperature_max": 2, "precipitation": 0, "weekend": 0}
    assert actual == pytest.approx(expected)


def test_every_holdout_review_is_scored(spark, staging_dir):
    scored_df = queries.learn_low_rating(spark, staging_dir)
    assert_matches_sql(scored_df.drop("probability"), HELD_OUT_REVIEWS_SQL, staging_dir)
    assert all(0 < row.probability < 1 for row in scored_df.collect())


def test_classifier_has_high_auc_and_calibrated_probabilities(spark, sample_dir):
    scored = (
        queries.learn_low_rating(spark, sample_dir)
        .select("is_low", "probability")
        .collect()
    )
    positives, negatives = (
        np.array([row[1] for row in scored if row[0] is label])
        for label in (True, False)
    )
    assert np.mean(positives[:, None] > negatives) > 0.85
    assert positives.sum() + negatives.sum() == pytest.approx(len(positives), rel=0.2)


def test_classifier_is_robust_to_heavily_duplicated_review(spark, sample_dir):
    reviews_df = reviews_with_weather(
        Staging(spark, sample_dir), "review_id", "star", "text"
    )
    longest_df = (
        reviews_df.filter("star = 1 AND year(date) = 2016")
        .orderBy(F.desc(F.length("text")))
        .limit(1)
    )
    skewed_df = reviews_df.union(
        repeat_rows(longest_df.withColumn("copies", F.lit(reviews_df.count() // 2)))
    )
    scored = low_ratings.predict_low_ratings(skewed_df, HOLDOUT_START_DATE).collect()
    positives, negatives = (
        np.array([row[3] for row in scored if row[2] is label])
        for label in (True, False)
    )
    assert np.mean(positives[:, None] > negatives) > 0.85


@pytest.mark.parametrize(
    "texts", [("Terrible food.", "Lovely place."), ("awful", "great")]
)
def test_classifier_separates_classes_with_only_two_distinct_texts(spark, texts):
    reviews_df = spark.range(3500).selectExpr(
        "string(id) AS review_id",
        "DATE '2012-07-01' + int(id) AS date",
        "if(id % 3 = 0, 1, 5) AS star",
        "'dry' AS band",
        "10 AS temperature_max",
        "if(id % 3 = 0, '{}', '{}') AS text".format(*texts),
    )
    scored = low_ratings.predict_low_ratings(reviews_df, HOLDOUT_START_DATE).collect()
    assert scored and all(abs(row.probability - row.is_low) < 0.1 for row in scored)


def test_holdout_ratings_do_not_leak_into_training(spark, sample_dir):
    def collect_probabilities(df):
        return (
            low_ratings.predict_low_ratings(df, HOLDOUT_START_DATE)
            .drop("is_low")
            .collect()
        )

    reviews_df = reviews_with_weather(
        Staging(spark, sample_dir), "review_id", "star", "text"
    )
    flipped_star = F.expr(f"if(date >= '{HOLDOUT_START_DATE}', 6 - star, star)")
    assert_same_rows(
        collect_probabilities(reviews_df.withColumn("star", flipped_star)),
        collect_probabilities(reviews_df),
    )


def test_classifier_predicts_low_ratings_from_weather_alone(spark):
    reviews_df = spark.range(2000).selectExpr(
        "string(id) AS review_id",
        "DATE '2016-01-01' + int(id) AS date",
        "if(id % 2 = 0, 1, 5) AS star",
        "if(id % 2 = 0, 'heavy', 'dry') AS band",
        "10 AS temperature_max",
        "concat('Visit ', id) AS text",
    )
    scored = low_ratings.predict_low_ratings(reviews_df, HOLDOUT_START_DATE).collect()
    assert scored and all(abs(row.probability - row.is_low) < 0.1 for row in scored)


def test_holdout_checkin_counts_do_not_leak_into_training(spark):
    def collect_predictions(holdout_count: int):
        daily_df = spark.range(400).selectExpr(
            "DATE '2020-01-01' + int(id) AS date",
            "id % 30 AS temperature_max",
            "id % 4 AS precipitation",
            f"if(id < 366, 20 + id % 30, {holdout_count}) AS checkin_count",
        )
        return (
            demand.predict_checkins(daily_df, HOLDOUT_START_DATE)
            .drop("checkin_count")
            .collect()
        )

    assert_same_rows(collect_predictions(0), collect_predictions(1000))


def test_demand_model_is_robust_to_single_day_outlier(spark):
    daily_df = spark.range(1200).selectExpr(
        "DATE '2018-01-01' + int(id) AS date",
        "id % 30 AS temperature_max",
        "id % 4 AS precipitation",
        "if(id = 500, 60000, 100) AS checkin_count",
    )
    predictions = [
        row.predicted
        for row in demand.predict_checkins(daily_df, HOLDOUT_START_DATE).collect()
    ]
    assert predictions == pytest.approx([100] * 104, rel=0.05)


def test_demand_model_fits_rare_tenfold_spikes(spark):
    daily_df = spark.range(4400).selectExpr(
        "DATE '2010-01-01' + int(id) AS date",
        "id % 30 AS temperature_max",
        "if(id % 150 = 0, 5, 0) AS precipitation",
        "if(id % 150 = 0, 1000, 100) AS checkin_count",
    )
    for row in demand.predict_checkins(daily_df, HOLDOUT_START_DATE).collect():
        assert row.predicted == pytest.approx(row.checkin_count, rel=0.05)
