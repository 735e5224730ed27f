"""Operational tables built from the business and COVID feeds, without surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.text import flag_group, pieces, nullify_placeholder
from starcast.functions.values import clock_time
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import flatten_object, pivot_max, split_to_rows
from starcast.sources.feeds import FLAG_GROUPS, SCALAR_ATTRIBUTES
from starcast.sources.staging import StagedFeed


def businesses(business: StagedFeed) -> DataFrame:
    """Return one typed row per document. `is_open` is true only if the source value is 1."""
    records = business.records(*model.BUSINESS.columns)
    return records.withColumn("is_open", F.expr("is_open <=> 1"))


def addresses(business: StagedFeed) -> DataFrame:
    """Return one address per document, with empty fields converted to null."""
    return business.records(*model.ADDRESS.data_columns)


def pandemic_offers(covid: StagedFeed) -> DataFrame:
    """Return one typed row per COVID document, nulling FALSE placeholders in text fields."""
    return covid.records(*model.COVID.data_columns)


def listed_categories(business: StagedFeed) -> DataFrame:
    """Return `business_id` and `name` for each non-empty category entry, keeping duplicates."""
    exploded = split_to_rows(
        business.records("business_id", "categories"), "categories"
    )
    return exploded.filter("categories != ''").selectExpr(
        "business_id", "trim(categories) AS name"
    )


def categories(business: StagedFeed) -> DataFrame:
    """Return the distinct category names."""
    return listed_categories(business).select("name").distinct()


def category_links(business: StagedFeed, category: DataFrame) -> DataFrame:
    """Build the bridge table between businesses and their category ids."""
    category_lookup = Lookup(category.withColumnRenamed("id", "category_id"), "name")
    return lookup_join(listed_categories(business), category_lookup).drop("name")


def group_flags(business: StagedFeed, group: str) -> DataFrame:
    """Pivot a flag group into one column per flag, with one row per business that has the group.

    True takes precedence when documents conflict. Flags missing from every document are null.
    """
    documents = business.records("business_id", "attributes")
    flags = flag_group(F.col("attributes")[group])
    entries = flatten_object(documents, "business_id", flags, "flag", "is_set")
    return pivot_max(entries, "business_id", "flag", "is_set", FLAG_GROUPS[group])


def flags_with_defaults(business: StagedFeed) -> DataFrame:
    """Return one row per business with all flags, each false unless true in any document."""
    groups = business.records("business_id", "attributes").select(
        "business_id",
        *(flag_group(F.col("attributes")[name]).alias(name) for name in FLAG_GROUPS),
    )
    flags = (
        F.expr(f"bool_or({group}['{key}'] IS TRUE) AS {key}")
        for group, keys in FLAG_GROUPS.items()
        for key in keys
    )
    return groups.filter("business_id IS NOT NULL").groupBy("business_id").agg(*flags)


def scalar_attributes(business: StagedFeed, *names: str) -> DataFrame:
    """Return the requested scalar attributes (default: all) for each business with attributes.

    Conflicts between a business's documents are resolved by taking the maximum value.
    """
    fields = [field for field in SCALAR_ATTRIBUTES if field.name in names or not names]
    return (
        business.records("business_id", "attributes")
        .filter("size(attributes) > 0")
        .selectExpr(
            "business_id",
            *(f"attributes['{attr.key}'] AS {attr.name}" for attr in fields),
        )
        .groupBy("business_id")
        .agg(*(F.max(field.value).alias(field.name) for field in fields))
    )


def attribute_rows(business: StagedFeed) -> DataFrame:
    """Flatten all attributes, declared or not, to key-value rows. Groups yield one row per flag."""
    documents = business.records("business_id", "attributes")
    attributes = flatten_object(
        documents, "business_id", "attributes", "attribute", "text"
    )
    text = F.col("text")
    entry_type = "array<struct<flag_key: string, value: string>>"
    flags = F.map_entries(flag_group(text)).cast(entry_type)
    scalar = F.array(F.struct(F.lit(None), nullify_placeholder(text, "None"))).cast(
        entry_type
    )
    return attributes.select(
        "business_id", "attribute", F.inline(F.coalesce(flags, scalar))
    )


def explode_hours(business: StagedFeed) -> DataFrame:
    """Explode `hours` into rows with the uppercase day and raw `opens` and `closes` strings."""
    documents = business.records("business_id", "hours")
    entries = flatten_object(documents, "business_id", "hours", "day", "span")
    time_range = pieces(F.col("span"), "-")
    return entries.select(
        "business_id",
        F.upper("day").alias("day_of_the_week"),
        F.get(time_range, 0).alias("opens"),
        F.get(time_range, 1).alias("closes"),
    )


def opening_hours(business: StagedFeed) -> DataFrame:
    """Return opening hours per business and listed day. Unparseable times become null."""
    return explode_hours(business).select(
        "business_id",
        clock_time(F.col("opens")).alias("open_time"),
        clock_time(F.col("closes")).alias("close_time"),
        "day_of_the_week",
    )
