"""Denormalized marts with one row per business or user, built from the stored operational layer.

Every source is pre-aggregated by the mart's key before joining. This avoids key skew and leaves
the aggregates co-partitioned, so joining them requires no additional shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.weather import WET_CONDITION
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import union_all
from starcast.operators.scratch import materialize, scratch_scope
from starcast.plans.operational import StoredLayer
from starcast.social.friends import get_directed_friend_pairs
from starcast.sources.store import TableStore

NAMESPACE = "mart"

BUSINESS_MART = Table(
    NAMESPACE,
    "business",
    """business_id string, name string, city string, categories string, features string,
       outdoor_seating boolean, restaurants_price_range bigint, open_day_count bigint,
       delivery_or_take_out boolean, review_count bigint, tip_count bigint, checkin_count bigint,
       avg_star double, wet_avg_star double, wet_checkin_count bigint""",
    natural_key="business_id",
)
REVIEWER_MART = Table(
    NAMESPACE,
    "reviewer",
    """user_id string, member_since timestamp_ntz, elite_year_count bigint, review_count bigint,
       tip_count bigint, business_count bigint, last_active timestamp_ntz, avg_star double,
       wet_avg_star double, friend_count bigint, friend_avg_star double""",
    natural_key="user_id",
)

_FLAG_TABLES = (
    model.AMBIENCE_ATTRIBUTE,
    model.GOOD_FOR_MEAL_ATTRIBUTE,
    model.BUSINESS_PARKING_ATTRIBUTE,
)
_USER_CONTENT_TABLES = (model.REVIEW, model.TIP)
_ACTIVITY_TABLES = (*_USER_CONTENT_TABLES, model.PRECIPITATION)
BUSINESS_SOURCES = (
    model.BUSINESS,
    model.ADDRESS,
    model.CATEGORY_BUSINESS,
    *_FLAG_TABLES,
    model.OTHER_ATTRIBUTE,
    model.OPEN_AND_CLOSE_TIME,
    model.COVID,
    model.CHECKIN,
    *_ACTIVITY_TABLES,
)
REVIEWER_SOURCES = (model.USER, model.USER_ELITE, model.USER_FRIEND, *_ACTIVITY_TABLES)

_RATING_AGGREGATES = (
    "count(*) AS review_count",
    "avg(star) AS avg_star",
    f"avg(star) FILTER (WHERE {WET_CONDITION}) AS wet_avg_star",
)


def write_business_mart(store: TableStore) -> DataFrame:
    """Overwrite and return the business mart.

    Conflicting names or cities resolve to the minimum value. `categories` and `features` (the
    ambience, meal and parking flags that are true) are sorted, comma-separated lists. A day counts
    as open if it has both an opening and a closing time.
    """
    layer = StoredLayer(store)

    def agg_by_business(source: DataFrame | Table, *aggregates: str) -> DataFrame:
        return _aggregate_by_key(store, source, "business_id", aggregates)

    features = union_all(
        store.read(table).select(
            "business_id", F.explode(_true_flags(table)).alias("name")
        )
        for table in _FLAG_TABLES
    )
    name_list_sql = "array_join(sort_array(collect_set(name)), ',')"
    open_days = store.read(model.OPEN_AND_CLOSE_TIME).dropna(
        subset=["open_time", "close_time"]
    )
    join_inputs = [
        agg_by_business(model.BUSINESS, "min(name) AS name"),
        agg_by_business(model.ADDRESS, "min(city) AS city"),
        agg_by_business(layer.categories(), f"{name_list_sql} AS categories"),
        agg_by_business(features, f"{name_list_sql} AS features"),
        layer.rows(
            model.OTHER_ATTRIBUTE,
            "business_id",
            "outdoor_seating",
            "restaurants_price_range",
        ),
        agg_by_business(open_days, "count(DISTINCT day_of_the_week) AS open_day_count"),
        agg_by_business(
            model.COVID, "max(delivery_or_take_out) AS delivery_or_take_out"
        ),
        agg_by_business(layer.with_readings(model.REVIEW), *_RATING_AGGREGATES),
        agg_by_business(model.TIP, "count(*) AS tip_count"),
        agg_by_business(
            layer.with_readings(model.CHECKIN),
            "count(*) AS checkin_count",
            f"count_if({WET_CONDITION}) AS wet_checkin_count",
        ),
    ]
    return _write_mart(
        store,
        BUSINESS_MART,
        BUSINESS_SOURCES,
        _left_join_all(join_inputs, "business_id"),
    )


def write_reviewer_mart(store: TableStore) -> DataFrame:
    """Overwrite and return the reviewer mart.

    `business_count` and `last_active` cover reviews and tips. Friends are the known users in a
    user's friend list, and `friend_avg_star` is the average rating across all their reviews.
    """
    layer = StoredLayer(store)

    def agg_by_user(source: DataFrame | Table, *aggregates: str) -> DataFrame:
        return _aggregate_by_key(store, source, "user_id", aggregates)

    visits = (
        layer.rows(table, "user_id", "business_id", "date")
        for table in _USER_CONTENT_TABLES
    )
    star_aggregates = ("sum(double(star)) AS star_sum", "count(star) AS star_count")
    with scratch_scope():
        join_inputs = [
            agg_by_user(model.USER, "min(member_since) AS member_since"),
            agg_by_user(model.USER_ELITE, "count(DISTINCT elite) AS elite_year_count"),
            agg_by_user(
                layer.with_readings(model.REVIEW), *_RATING_AGGREGATES, *star_aggregates
            ),
            agg_by_user(model.TIP, "count(*) AS tip_count"),
            agg_by_user(
                union_all(visits),
                "count(DISTINCT business_id) AS business_count",
                "max(date) AS last_active",
            ),
        ]
        users = materialize(_left_join_all(join_inputs, "user_id"), "reviewers")
        friend_ratings = users.selectExpr(
            "user_id AS friend_id", "star_sum", "star_count"
        )
        friend_stats = agg_by_user(
            lookup_join(
                get_directed_friend_pairs(layer).distinct(),
                Lookup(friend_ratings, "friend_id"),
            ),
            "count(*) AS friend_count",
            "try_divide(sum(star_sum), sum(star_count)) AS friend_avg_star",
        )
        mart_df = _left_join_all([users, friend_stats], "user_id")
        return _write_mart(store, REVIEWER_MART, REVIEWER_SOURCES, mart_df)


def _true_flags(table: Table) -> Column:
    flag_columns = [name for name, type_ in table.types.items() if type_ == "boolean"]
    return F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in flag_columns))
    )


def _aggregate_by_key(
    store: TableStore, source: DataFrame | Table, key: str, aggregates: Sequence[str]
) -> DataFrame:
    df = store.read(source) if isinstance(source, Table) else source
    return df.groupBy(key).agg(*map(F.expr, aggregates))


def _left_join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Drop null join keys from the first DataFrame, then left join the others to it on `key`."""
    base_df, *other_dfs = dfs
    return reduce(
        lambda acc, df: acc.join(df, key, "left"), other_dfs, base_df.dropna(subset=key)
    )


def _write_mart(
    store: TableStore, mart: Table, sources: Sequence[Table], df: DataFrame
) -> DataFrame:
    count_columns = [name for name in mart.columns if name.endswith("_count")]
    filled_df = df.select(*mart.columns).fillna(0, count_columns)
    store.replace(mart, filled_df, inputs=store.input_versions(mart, sources))
    return store.read(mart)
