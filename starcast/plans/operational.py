"""Read access to operational tables for analyses and audits, from a store or from staging."""

from pyspark.sql import DataFrame, SparkSession

from starcast import model
from starcast.functions.weather import band
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.plans import activity, businesses, climate, users
from starcast.plans.loads import LOAD_BY_TABLE
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore


class StoredLayer:
    """Reads operational tables from a store, with no need for staging data or parsing."""

    def __init__(self, store: TableStore):
        self._store = store

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Read the requested columns of a table."""
        return self._store.read(table).select(*columns)

    def reviews(self, *columns: str) -> DataFrame:
        """Return reviews with `date`, the requested columns, weather readings and `band`."""
        weather = (
            "temperature_min",
            "temperature_max",
            "precipitation",
            band().alias("band"),
        )
        return self.with_readings(model.REVIEW).select("date", *columns, *weather)

    def categories(self) -> DataFrame:
        """Return `business_id` and category `name` pairs, keeping duplicates."""
        lookup = Lookup(
            self._store.read(model.CATEGORY).toDF("category_id", "name"), "category_id"
        )
        bridge = self._store.read(model.CATEGORY_BUSINESS)
        return lookup_join(bridge, lookup, stored=True).select("business_id", "name")

    def with_readings(self, table: Table) -> DataFrame:
        """Join reviews or check-ins to their weather readings on the climate foreign keys."""
        temperature = self._store.read(model.TEMPERATURE).selectExpr(
            "id AS temperature_id", "min AS temperature_min", "max AS temperature_max"
        )
        precipitation = self._store.read(model.PRECIPITATION).selectExpr(
            "id AS precipitation_id", "precipitation"
        )
        return lookup_join(
            self._store.read(table),
            Lookup(temperature, "temperature_id"),
            Lookup(precipitation, "precipitation_id"),
            stored=True,
        )


class StagedLayer:
    """Derives the rows a load would store, minus surrogate keys, parsing only requested fields."""

    def __init__(self, staging: Staging):
        self._staging = staging

    def rows(self, table: Table, *columns: str) -> DataFrame:
        staging = self._staging
        builders = {
            model.REVIEW: lambda: self.reviews(
                *(name for name in columns if name != "date")
            ),
            model.CHECKIN: lambda: climate.with_weather(
                activity.checkin_times(staging.checkin), staging
            ),
            model.OTHER_ATTRIBUTE: lambda: businesses.scalar_attributes(
                staging.business, *columns
            ),
            model.USER_ELITE: lambda: users.elite_years(staging.user),
            model.USER_FRIEND: lambda: users.listed_friends(staging.user),
        }
        if table in builders:
            return builders[table]().select(*columns)
        (feed,) = LOAD_BY_TABLE[table].feeds
        return staging[feed].records(*columns)

    def reviews(self, *columns: str) -> DataFrame:
        return activity.reviews_with_weather(self._staging, *columns)

    def categories(self) -> DataFrame:
        return businesses.listed_categories(self._staging.business)


Layer = StoredLayer | StagedLayer


def operational_layer(
    spark: SparkSession, staging_dir: str, store_dir: str | None
) -> Layer:
    """Return a layer backed by `store_dir` if given, otherwise by staging."""
    if store_dir:
        return StoredLayer(TableStore(spark, store_dir))
    return StagedLayer(Staging(spark, staging_dir))
