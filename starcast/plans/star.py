"""Build the four dimensions and the fact table from operational tables, without surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import repeat_rows
from starcast.operators.scratch import materialize
from starcast.operators.sizing import fits_broadcast, materialize_if_large
from starcast.sources.feeds import VOTES

TEMPERATURE_COLUMNS = {
    name: f"temperature_{name}" for name in ("min", "max", "normal_min", "normal_max")
}


def dim_business(business: DataFrame) -> DataFrame:
    """Return the distinct (business id, name) pairs."""
    return business.selectExpr("business_id", "name AS business_name").distinct()


def dim_date(review: DataFrame) -> DataFrame:
    """Return the distinct review dates."""
    return review.selectExpr("date(date) AS date").distinct()


def dim_review(review: DataFrame) -> DataFrame:
    """Return the distinct (review id, text) pairs."""
    return review.select("review_id", "text").distinct()


def dim_atmospheric_condition(
    temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Return the distinct combinations of readings for dates present in both climate tables."""
    renamed_df = (
        temperature.drop("id").withColumnsRenamed(TEMPERATURE_COLUMNS).distinct()
    )
    return renamed_df.join(precipitation.drop("id").distinct(), "date")


def fact_rating(
    review: DataFrame,
    businesses: DataFrame,
    dates: DataFrame,
    conditions: DataFrame,
    texts: DataFrame,
) -> DataFrame:
    """Return one fact per stored review and combination of matching dimension rows.

    Adds the `year` and `month` partition columns and `tie`, a tiebreaker for identical facts.
    """
    ratings_df = review.selectExpr(
        "review_id",
        "business_id",
        "date(date) AS date",
        "star",
        *VOTES,
        "monotonically_increasing_id() AS place",
    )
    joined_df = match_dimensions(
        ratings_df.filter("review_id IS NOT NULL"),
        businesses,
        texts,
        Lookup(dates.selectExpr("date", "id AS date_id"), "date"),
        Lookup(conditions.selectExpr("date", "id AS atmospheric_condition_id"), "date"),
    )
    columns = [*model.FACT_RATING.data_columns, *model.FACT_RATING.folders]
    facts_df = with_month(joined_df).selectExpr(
        *columns, "place", "name_count * text_count AS copies"
    )
    exploded_df = repeat_rows(facts_df, evenly=True, copy_column="copy")
    return exploded_df.selectExpr(*columns, "xxhash64(place, copy) AS tie")


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def match_dimensions(
    ratings_df: DataFrame,
    businesses: DataFrame,
    texts: DataFrame,
    *extra_lookups: Lookup,
) -> DataFrame:
    """Add the number of matching business and review dimension rows to each stored rating.

    Facts take no columns from these two dimensions, so `name_count` and `text_count` fully capture
    the join fan-out. Every rating must have a `review_id` and so matches at least its own text.
    Only the few edited reviews then need a lookup, which avoids joining a dimension as large as
    the ratings. `extra_lookups` are joined unchanged.
    """
    text_counts_df = texts.groupBy("review_id").agg(F.expr("count(*) AS text_count"))
    business_lookup, name_count = business_name_counts(ratings_df, businesses)
    joined_df = lookup_join(
        ratings_df,
        *extra_lookups,
        business_lookup,
        Lookup(
            materialize_if_large(text_counts_df.filter("text_count > 1")),
            "review_id",
            "left",
        ),
        stored=True,
    )
    return joined_df.withColumn("name_count", name_count).fillna({"text_count": 1})


def business_name_counts(df: DataFrame, businesses: DataFrame) -> tuple[Lookup, Column]:
    """Return a lookup for `df` and a post-join expression for each business's dimension row count.

    Nearly every business has one row. If the counts are too large to broadcast, they are joined to
    the distinct ids in `df`, and the lookup holds only the few with zero or multiple matches.
    """
    name_counts_df = materialize_if_large(
        businesses.groupBy("business_id").agg(F.expr("count(*) AS name_count"))
    )
    if fits_broadcast(name_counts_df):
        return Lookup(name_counts_df, "business_id", "left"), F.expr(
            "coalesce(name_count, 0)"
        )
    referenced_df = (
        df.select("business_id").distinct().join(name_counts_df, "business_id", "left")
    )
    overrides_df = materialize(
        referenced_df.fillna({"name_count": 0}).filter("name_count != 1"), "businesses"
    )
    count_or_default = F.expr("coalesce(name_count, if(business_id IS NULL, 0, 1))")
    return Lookup(overrides_df, "business_id", "left"), count_or_default
