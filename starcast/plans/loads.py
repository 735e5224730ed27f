"""Load definitions: the build function and sources for each table."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from starcast import model
from starcast.model import Table
from starcast.operators.keys import number_days, number_in_clusters, number_rows
from starcast.plans import activity, businesses, climate, star, users
from starcast.sources import feeds
from starcast.sources.feeds import Feed
from starcast.sources.staging import StagedFeed, broken_lines


@dataclass(frozen=True)
class Load:
    """Definition of how to build one table.

    Attributes:
        build: Takes one argument per source, a `StagedFeed` for a feed and a DataFrame for a
            table, and returns the table's rows without the surrogate key.
        number: Adds the surrogate key, given the DataFrame and the key column name.
        stamp: Additional metadata to record in the table's stamp.
    """

    table: Table
    build: Callable[..., DataFrame]
    sources: tuple[Feed | Table, ...]
    number: Callable[[DataFrame, str], DataFrame] = number_rows
    stamp: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def feeds(self) -> list[Feed]:
        return [source for source in self.sources if isinstance(source, Feed)]

    @property
    def inputs(self) -> list[Table]:
        return [source for source in self.sources if isinstance(source, Table)]

    def rows(self, *sources: StagedFeed | DataFrame) -> DataFrame:
        """Build the table's rows, adding the surrogate key if it has one."""
        df = self.build(*sources)
        key = self.table.surrogate_key
        return self.number(df, key) if key else df


def _flag_load(table: Table, group: str) -> Load:
    return Load(table, partial(businesses.group_flags, group=group), (feeds.BUSINESS,))


_CLIMATE_TABLES = (model.TEMPERATURE, model.PRECIPITATION)
_DIMENSIONS = (
    model.DIM_BUSINESS,
    model.DIM_DATE,
    model.DIM_ATMOSPHERIC_CONDITION,
    model.DIM_REVIEW,
)
_number_facts = partial(
    number_in_clusters, cluster_by=(*model.FACT_RATING.folders, "business_id")
)

# Loads in both layers are listed in dependency order.
OPERATIONAL_LOADS = (
    Load(model.PRECIPITATION, climate.readings, (feeds.PRECIPITATION,), number_days),
    Load(model.TEMPERATURE, climate.readings, (feeds.TEMPERATURE,), number_days),
    Load(model.BUSINESS, businesses.businesses, (feeds.BUSINESS,)),
    Load(model.ADDRESS, businesses.addresses, (feeds.BUSINESS,)),
    Load(model.CATEGORY, businesses.categories, (feeds.BUSINESS,)),
    Load(
        model.CATEGORY_BUSINESS,
        businesses.category_links,
        (feeds.BUSINESS, model.CATEGORY),
    ),
    _flag_load(model.AMBIENCE_ATTRIBUTE, "Ambience"),
    _flag_load(model.GOOD_FOR_MEAL_ATTRIBUTE, "GoodForMeal"),
    _flag_load(model.BUSINESS_PARKING_ATTRIBUTE, "BusinessParking"),
    Load(model.OTHER_ATTRIBUTE, businesses.scalar_attributes, (feeds.BUSINESS,)),
    Load(model.OPEN_AND_CLOSE_TIME, businesses.opening_hours, (feeds.BUSINESS,)),
    Load(model.COVID, businesses.pandemic_offers, (feeds.COVID,)),
    Load(model.USER, users.profiles, (feeds.USER,)),
    Load(model.USER_ELITE, users.elite_years, (feeds.USER,)),
    Load(model.USER_FRIEND, users.listed_friends, (feeds.USER,)),
    Load(model.REVIEW, activity.reviews, (feeds.REVIEW, *_CLIMATE_TABLES)),
    Load(model.CHECKIN, activity.checkins, (feeds.CHECKIN, *_CLIMATE_TABLES)),
    Load(model.TIP, activity.tips, (feeds.TIP,)),
)

STAR_LOADS = (
    Load(model.DIM_BUSINESS, star.dim_business, (model.BUSINESS,)),
    Load(model.DIM_DATE, star.dim_date, (model.REVIEW,), number_days),
    Load(
        model.DIM_ATMOSPHERIC_CONDITION,
        star.dim_atmospheric_condition,
        _CLIMATE_TABLES,
        number_days,
    ),
    Load(model.DIM_REVIEW, star.dim_review, (model.REVIEW,)),
    Load(
        model.FACT_RATING, star.fact_rating, (model.REVIEW, *_DIMENSIONS), _number_facts
    ),
)

REJECT_LOAD = Load(model.REJECTED_LINE, broken_lines, feeds.JSON_FEEDS)

OPERATIONAL_TABLES = tuple(load.table for load in OPERATIONAL_LOADS)
STAR_TABLES = tuple(load.table for load in STAR_LOADS)
ALL_TABLES = OPERATIONAL_TABLES + STAR_TABLES
LOAD_BY_TABLE = {load.table: load for load in OPERATIONAL_LOADS + STAR_LOADS}


def get_table(name: str) -> Table:
    """Look up an operational or star schema table by name."""
    tables = {table.name: table for table in ALL_TABLES}
    if name not in tables:
        raise ValueError(f"unknown table {name!r}; choose from {', '.join(tables)}")
    return tables[name]


def resolve_loads(tables: Iterable[Table]) -> list[Load]:
    """Return the loads for `tables` and all their upstream tables, in dependency order."""
    required_tables, resolved_loads = set(tables), []
    for load in reversed(LOAD_BY_TABLE.values()):
        if load.table in required_tables:
            resolved_loads.insert(0, load)
            required_tables.update(load.inputs)
    return resolved_loads
