"""Rating analyses by reviewer and review text, over reviews with a daily precipitation `band`.

Reviews are pre-aggregated by user and band to limit skew from highly active users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.text import contains_any_word
from starcast.functions.weighted import mean_star_from_partials

RAIN_WORDS = ("rain", "rainy", "storm")

# Pre-aggregate facts by review, then by reviewer, before each join to avoid skewed join keys.
COHORT_RATINGS_STATEMENT = """
WITH per_review AS (
    SELECT f.review_id, year(d.date) AS year, count(*) AS facts,
           count_if(w.precipitation >= 1) AS wet, sum(double(star)) AS stars, count(star) AS rated
    FROM warehouse.fact_rating f
    JOIN warehouse.dim_date d ON d.id = f.date_id
    JOIN warehouse.dim_atmospheric_condition w ON w.id = f.atmospheric_condition_id
    GROUP BY ALL),
reviewers AS (SELECT review_id, min(user_id) AS user_id FROM ods.review GROUP BY ALL),
per_reviewer AS (
    SELECT user_id, year, sum(facts) AS facts, sum(wet) AS wet, sum(stars) AS stars,
           sum(rated) AS rated
    FROM per_review LEFT JOIN reviewers USING (review_id) GROUP BY ALL),
cohorts AS (SELECT user_id, year(min(member_since)) AS cohort FROM ods.user GROUP BY ALL)
SELECT cohort, year, sum(facts) AS fact_count, count(user_id) AS user_count,
       sum(wet) AS wet_count, try_divide(sum(stars), sum(rated)) AS avg_star
FROM per_reviewer LEFT JOIN cohorts USING (user_id) GROUP BY ALL
"""


def elite_ratings(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Aggregate ratings by band and the reviewer's elite status in the year of the review."""
    elite_statuses = elite_years.selectExpr(
        "user_id", "elite AS year", "true AS elite"
    ).distinct()
    return (
        reviews.groupBy("user_id", F.year("date").alias("year"), "band")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("sum(double(star)) AS star_sum"),
            F.expr("count(star) AS star_count"),
        )
        .join(elite_statuses, ["user_id", "year"], "left")
        .fillna({"elite": False})
        .groupBy("elite", "band")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.count_distinct("user_id").alias("user_count"),
            mean_star_from_partials().alias("avg_star"),
        )
    )


def rating_shift_from_baseline(reviews: DataFrame) -> DataFrame:
    """Compare each band's average rating with its reviewers' leave-one-out average.

    This separates the weather effect from selection bias in who goes out in the rain. The
    leave-one-out average is derived from per-user totals, which avoids a self-join on reviews.
    """
    user_window = Window.partitionBy("user_id")
    baseline_sum_sql = "(review_count * user_stars - star_sum) / (user_reviews - 1)"
    return (
        reviews.filter("user_id IS NOT NULL AND star IS NOT NULL")
        .groupBy("user_id", "band")
        .agg(
            F.expr("count(*) AS review_count"), F.expr("sum(double(star)) AS star_sum")
        )
        .withColumns(
            {
                "user_reviews": F.sum("review_count").over(user_window),
                "user_stars": F.sum("star_sum").over(user_window),
            }
        )
        .filter("user_reviews >= 2")
        .groupBy("band")
        .agg(
            F.expr("sum(review_count) AS review_count"),
            F.expr("count(*) AS user_count"),
            F.expr("sum(star_sum) / sum(review_count) AS avg_star"),
            F.expr(f"sum({baseline_sum_sql}) / sum(review_count) AS avg_usual_star"),
        )
    )


def ratings_by_mention(
    reviews: DataFrame, words: Sequence[str] = RAIN_WORDS
) -> DataFrame:
    """Aggregate ratings by band and whether the review text contains any of `words`."""
    has_mention = contains_any_word(F.col("text"), words).alias("mentions")
    return reviews.groupBy("band", has_mention).agg(
        F.count("*").alias("review_count"), F.avg("star").alias("avg_star")
    )
