"""Table definitions: 18 operational tables, five star schema tables, and the reject table.

Loads do not enforce primary or foreign key constraints and retain whatever the feeds deliver.
`starcast.quality` validates the constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from starcast.functions.values import flag, whole_number
from starcast.sources import feeds


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, constraints and storage layout of a table.

    Attributes:
        schema: Ordered, comma-separated `name type` column definitions.
        surrogate_key: A key column generated during the load, starting at 1.
        natural_key: A primary key from the source feed, expected to be non-null and unique.
        unique: Other columns whose values should be unique.
        foreign_keys: Maps each foreign key column to the table whose primary key it references.
        sort_by: The sort order within each file, which enables page skipping on read.
        partition_by: The partition column of a table whose partitions are written individually.
            It must be the last column in the schema.
        folders: Integer partition columns, outside the declared schema, for a table that is
            written in full. Filters on them enable partition pruning.
        generations: The number of versions to retain. With more than one, readers can use the
            last completed version while the next is being written.
    """

    namespace: str
    name: str
    schema: str
    surrogate_key: str | None = None
    natural_key: str | None = None
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None
    folders: tuple[str, ...] = ()
    generations: int = 1

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def data_columns(self) -> list[str]:
        """All columns except the surrogate key."""
        return [column for column in self.types if column != self.surrogate_key]

    @property
    def primary_key(self) -> str | None:
        return self.surrogate_key or self.natural_key

    def __repr__(self) -> str:
        return f"{self.namespace}.{self.name}"


ODS_NAMESPACE = "ods"
WAREHOUSE_NAMESPACE = "warehouse"
QUALITY_NAMESPACE = "quality"

PRECIPITATION = Table(
    ODS_NAMESPACE,
    "precipitation",
    "id bigint, date date, precipitation bigint, precipitation_normal bigint",
    surrogate_key="id",
    unique=("date",),
)
TEMPERATURE = Table(
    ODS_NAMESPACE,
    "temperature",
    "id bigint, date date, min bigint, max bigint, normal_min bigint, normal_max bigint",
    surrogate_key="id",
    unique=("date",),
)
BUSINESS = Table(
    ODS_NAMESPACE,
    "business",
    "business_id string, is_open boolean, review_count bigint, star double, name string",
    natural_key="business_id",
)
CATEGORY = Table(
    ODS_NAMESPACE,
    "category",
    "id bigint, name string",
    surrogate_key="id",
    unique=("name",),
)
USER = Table(
    ODS_NAMESPACE,
    "user",
    "user_id string, name string, "
    + "".join(f"{name} bigint, " for name in feeds.USER_NUMBERS)
    + "member_since timestamp_ntz",
    natural_key="user_id",
)


def _business_child_table(
    name: str, schema: str, unique: tuple[str, ...] = (), **foreign_keys
) -> Table:
    return Table(
        ODS_NAMESPACE,
        name,
        f"id bigint, business_id string, {schema}",
        surrogate_key="id",
        unique=unique,
        foreign_keys={"business_id": BUSINESS, **foreign_keys},
    )


def _flag_table(name: str, group: str) -> Table:
    return _business_child_table(
        name, ", ".join(f"{key} boolean" for key in feeds.FLAG_GROUPS[group])
    )


_ATTRIBUTE_TYPES = {flag: "boolean", whole_number: "bigint", None: "string"}
_WEATHER_KEYS = {"precipitation_id": PRECIPITATION, "temperature_id": TEMPERATURE}

ADDRESS = _business_child_table(
    "address",
    """street string, city string, postal_code string, state string,
       latitude double, longitude double""",
    unique=("business_id",),
)
CATEGORY_BUSINESS = _business_child_table(
    "category_business", "category_id bigint", category_id=CATEGORY
)
AMBIENCE_ATTRIBUTE = _flag_table("ambience_attribute", "Ambience")
GOOD_FOR_MEAL_ATTRIBUTE = _flag_table("good_for_meal_attribute", "GoodForMeal")
BUSINESS_PARKING_ATTRIBUTE = _flag_table(
    "business_parking_attribute", "BusinessParking"
)
OTHER_ATTRIBUTE = _business_child_table(
    "other_attribute",
    ", ".join(
        f"{attr.name} {_ATTRIBUTE_TYPES[attr.reader]}"
        for attr in feeds.SCALAR_ATTRIBUTES
    ),
)
OPEN_AND_CLOSE_TIME = _business_child_table(
    "open_and_close_time", "open_time string, close_time string, day_of_the_week string"
)
CHECKIN = _business_child_table(
    "checkin",
    "precipitation_id bigint, temperature_id bigint, date timestamp_ntz",
    **_WEATHER_KEYS,
)
COVID = _business_child_table(
    "covid",
    """call_to_action_enabled boolean, covid_banner string, grubhub_enabled boolean,
       request_a_quote_enabled boolean, temporary_closed_until timestamp_ntz,
       virtual_services_offered string, delivery_or_take_out boolean, highlights string""",
)
TIP = _business_child_table(
    "tip",
    "user_id string, compliment_count bigint, text string, date timestamp_ntz",
    user_id=USER,
)
REVIEW = Table(
    ODS_NAMESPACE,
    "review",
    """review_id string, business_id string, user_id string, precipitation_id bigint,
       temperature_id bigint, cool bigint, funny bigint, star bigint, useful bigint,
       text string, date timestamp_ntz""",
    natural_key="review_id",
    foreign_keys={"business_id": BUSINESS, "user_id": USER, **_WEATHER_KEYS},
)
USER_ELITE = Table(
    ODS_NAMESPACE,
    "user_elite",
    "id bigint, user_id string, elite bigint",
    surrogate_key="id",
    foreign_keys={"user_id": USER},
)
USER_FRIEND = Table(
    ODS_NAMESPACE,
    "user_friend",
    "id bigint, user_id_1 string, user_id_2 string",
    surrogate_key="id",
    foreign_keys={"user_id_1": USER, "user_id_2": USER},
)

DIM_BUSINESS = Table(
    WAREHOUSE_NAMESPACE,
    "dim_business",
    "business_id string, business_name string",
    natural_key="business_id",
    sort_by=("business_id",),
)
DIM_DATE = Table(
    WAREHOUSE_NAMESPACE,
    "dim_date",
    "id bigint, date date",
    surrogate_key="id",
    unique=("date",),
)
DIM_REVIEW = Table(
    WAREHOUSE_NAMESPACE,
    "dim_review",
    "review_id string, text string",
    natural_key="review_id",
)
DIM_ATMOSPHERIC_CONDITION = Table(
    WAREHOUSE_NAMESPACE,
    "dim_atmospheric_condition",
    """id bigint, temperature_min bigint, temperature_max bigint, temperature_normal_min bigint,
       temperature_normal_max bigint, precipitation bigint, precipitation_normal bigint,
       date date""",
    surrogate_key="id",
)
FACT_RATING = Table(
    WAREHOUSE_NAMESPACE,
    "fact_rating",
    """fact_id bigint, business_id string, date_id bigint, atmospheric_condition_id bigint,
       review_id string, cool bigint, funny bigint, star bigint, useful bigint""",
    surrogate_key="fact_id",
    foreign_keys={
        "business_id": DIM_BUSINESS,
        "date_id": DIM_DATE,
        "atmospheric_condition_id": DIM_ATMOSPHERIC_CONDITION,
        "review_id": DIM_REVIEW,
    },
    sort_by=("business_id", "date_id"),
    folders=("year", "month"),
)

REJECTED_LINE = Table(QUALITY_NAMESPACE, "rejected_line", "feed string, line string")
