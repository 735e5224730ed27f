"""Value-level data quality checks for type coercion losses, invalid ranges and conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.values import flag, number, whole_number
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import aggregate_to_rows, union_all
from starcast.operators.sizing import materialize_if_large
from starcast.plans import businesses
from starcast.sources import feeds
from starcast.sources.feeds import Feed, Field
from starcast.sources.staging import StagedFeed, Staging

# The typed fields that reports depend on.
_AUDITED_FIELDS = {
    feeds.PRECIPITATION: ("date", "precipitation", "precipitation_normal"),
    feeds.TEMPERATURE: ("date", "min", "max"),
    feeds.BUSINESS: ("review_count",),
    feeds.USER: ("average_stars", "member_since"),
    feeds.REVIEW: ("star", *feeds.VOTES, "date"),
    feeds.TIP: ("compliment_count", "date"),
}

# Maps each feed to (numeric fields, {rule name: violation predicate}).
_RANGE_RULES = {
    feeds.REVIEW: (
        ("star", *feeds.VOTES),
        {
            "review_stars": "star NOT BETWEEN 1 AND 5",
            "review_votes": "least(useful, funny, cool) < 0",
        },
    ),
    feeds.BUSINESS: (
        ("star", "latitude", "longitude"),
        {
            "business_stars": "star NOT BETWEEN 1 AND 5",
            "business_position": "abs(latitude) > 90 OR abs(longitude) > 180",
        },
    ),
    feeds.TEMPERATURE: (("min", "max"), {"temperature_order": "min > max"}),
    feeds.PRECIPITATION: (
        ("precipitation",),
        {"precipitation_sign": "precipitation < 0"},
    ),
}


def coercion_losses(staging: Staging) -> DataFrame:
    """Count non-null source values per audited `field`, and those nulled or rounded by casting."""

    def count_feed_losses(feed: Feed, field_names: tuple[str, ...]) -> DataFrame:
        fields = map(feed.field, field_names)
        aggs = {
            f"{feed.name}.{field.source_key}": _loss_counts(field) for field in fields
        }
        return aggregate_to_rows(staging[feed].documents(*field_names), "field", aggs)

    return union_all(
        count_feed_losses(feed, names) for feed, names in _AUDITED_FIELDS.items()
    )


def range_violations(staging: Staging) -> DataFrame:
    """Count checked rows and violations for each range rule, using unrounded values."""

    def check_feed(
        feed: Feed, field_names: tuple[str, ...], rules: dict[str, str]
    ) -> DataFrame:
        documents = staging[feed].documents(*field_names)
        numeric_df = documents.withColumns(
            {name: number(F.col(name)) for name in field_names}
        )
        aggs = {
            rule: {
                "row_count": F.count("*"),
                "violation_count": F.count_if(F.expr(condition)),
            }
            for rule, condition in rules.items()
        }
        return aggregate_to_rows(numeric_df, "rule_name", aggs)

    return union_all(check_feed(feed, *rules) for feed, rules in _RANGE_RULES.items())


def business_conflicts(business_feed: StagedFeed) -> DataFrame:
    """Return the distinct count, min and max for each business and `field` with conflicting values.

    Exact duplicate documents are harmless, but conflicts force a load to pick a value or fan out.
    Null counts as a distinct value, except that attributes, flags and days omitted from a document
    are ignored. Nested fields are named like `attributes.WiFi`, `attributes.Ambience.casual` and
    `hours.MONDAY`. Declared fields are compared after casting, so `4` equals `"4.0"`.
    """
    parsed = business_feed.parsed_once()
    names = [field.name for field in business_feed.feed.fields if not field.is_object]
    records = parsed.records(*names).select(
        *(F.col(name).cast("string") for name in names)
    )

    value = F.col("value")
    for reader in (flag, whole_number):
        keys = [
            field.key for field in feeds.SCALAR_ATTRIBUTES if field.reader is reader
        ]
        normalized_value = reader(F.col("value")).cast("string")
        value = F.when(F.col("attribute").isin(keys), normalized_value).otherwise(value)
    attributes = businesses.attribute_rows(parsed).select(
        "business_id",
        F.expr("concat_ws('.', 'attributes', attribute, flag_key)"),
        value,
    )
    hours = businesses.opening_hours(parsed).selectExpr(
        "business_id",
        "'hours.' || day_of_the_week",
        "coalesce(open_time, '?') || '-' || coalesce(close_time, '?')",
    )
    field_values = records.unpivot("business_id", None, "field", "value").union(
        attributes
    )
    document_counts = parsed.records("business_id").groupBy("business_id").count()
    duplicate_ids = materialize_if_large(document_counts.filter("count > 1"))
    return (
        lookup_join(
            field_values, Lookup(duplicate_ids, "business_id", "left_semi"), stored=True
        )
        # Check hours for all businesses: one document can list a day twice with different casing.
        .union(hours)
        .distinct()
        .groupBy("business_id", "field")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter("value_count > 1")
    )


def _loss_counts(field: Field) -> dict[str, Column]:
    has_fraction = (
        number(field.text) % 1 != 0 if field.reader is whole_number else F.lit(False)
    )
    return {
        "present_count": F.count(field.text),
        "lost_count": F.count_if(field.is_unreadable),
        "rounded_count": F.count_if(has_fraction),
    }
