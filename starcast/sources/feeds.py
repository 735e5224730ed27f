"""Definitions of the eight feeds: staging table schemas, fields and field parsers."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.text import nullify_placeholder
from starcast.functions.values import compact_day, flag, number, timestamp, whole_number


@dataclass(frozen=True)
class Field:
    """A feed field and its parsing rules.

    Attributes:
        name: Column name used within the library.
        reader: Parses the raw string into a typed value. If None, the value is left unchanged.
        key: Field name in the source feed, if different from `name`.
        placeholder: Sentinel string that the feed uses for a missing value.
        is_object: Whether the field is a JSON object, read as a string map. Non-objects become null.
    """

    name: str
    reader: Callable[[Column], Column] | None = None
    key: str | None = None
    placeholder: str | None = None
    is_object: bool = False

    @property
    def source_key(self) -> str:
        return self.key or self.name

    @property
    def is_number(self) -> bool:
        return self.reader in (number, whole_number)

    @property
    def raw_type(self) -> str:
        return "map<string,string>" if self.is_object else "string"

    @cached_property
    def text(self) -> Column:
        """The field's raw column in a documents DataFrame, with the placeholder mapped to null."""
        column = F.col(self.name)
        return (
            column
            if self.placeholder is None
            else nullify_placeholder(column, self.placeholder)
        )

    @cached_property
    def value(self) -> Column:
        """The typed value, or null if the raw string cannot be parsed."""
        return self.reader(self.text) if self.reader else self.text

    @property
    def is_unreadable(self) -> Column:
        return self.text.isNotNull() & self.value.isNull()


@dataclass(frozen=True)
class Feed:
    """A staging table. JSON feeds store one raw line per row; climate feeds, one column per field."""

    name: str
    schema: str
    fields: tuple[Field, ...]
    is_json: bool = True

    @property
    def columns(self) -> list[str]:
        return [column_ddl.split()[0] for column_ddl in self.schema.split(",")]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"the {self.name} feed has no field {name!r}")


COMPLIMENTS = (
    "cool",
    "cute",
    "funny",
    "hot",
    "list",
    "more",
    "note",
    "photos",
    "plain",
    "profile",
    "writer",
)
USER_NUMBERS = (
    "average_stars",
    *(f"compliment_{kind}" for kind in COMPLIMENTS),
    "cool",
    "fans",
    "funny",
    "review_count",
    "useful",
)
VOTES = ("cool", "funny", "useful")

BUSINESS = Feed(
    "business",
    "businessjson string",
    (
        Field("business_id"),
        Field("name"),
        Field("street", key="address", placeholder=""),
        Field("city", placeholder=""),
        Field("postal_code", placeholder=""),
        Field("state", placeholder=""),
        Field("latitude", number),
        Field("longitude", number),
        Field("star", number, key="stars"),
        Field("review_count", whole_number),
        Field("is_open", whole_number),
        Field("categories"),
        Field("attributes", is_object=True),
        Field("hours", is_object=True),
    ),
)

CHECKIN = Feed(
    "checkin", "checkinjson string", (Field("business_id"), Field("dates", key="date"))
)

COVID = Feed(
    "covid",
    "covidjson string",
    (
        Field("business_id"),
        Field("call_to_action_enabled", flag, key="Call To Action enabled"),
        Field("covid_banner", key="Covid Banner", placeholder="FALSE"),
        Field("grubhub_enabled", flag, key="Grubhub enabled"),
        Field("request_a_quote_enabled", flag, key="Request a Quote Enabled"),
        Field(
            "temporary_closed_until",
            timestamp,
            key="Temporary Closed Until",
            placeholder="FALSE",
        ),
        Field(
            "virtual_services_offered",
            key="Virtual Services Offered",
            placeholder="FALSE",
        ),
        Field("delivery_or_take_out", flag, key="delivery or takeout"),
        Field("highlights", placeholder="FALSE"),
    ),
)

REVIEW = Feed(
    "review",
    "reviewjson string",
    (
        Field("review_id"),
        Field("business_id"),
        Field("user_id"),
        Field("star", whole_number, key="stars"),
        *(Field(name, whole_number) for name in VOTES),
        Field("text"),
        Field("date", timestamp),
    ),
)

TIP = Feed(
    "tip",
    "tipjson string",
    (
        Field("business_id"),
        Field("user_id"),
        Field("compliment_count", whole_number),
        Field("text"),
        Field("date", timestamp),
    ),
)

USER = Feed(
    "user",
    "customerjson string",
    (
        Field("user_id"),
        Field("name"),
        *(Field(name, whole_number) for name in USER_NUMBERS),
        Field("member_since", timestamp),
        Field("elite", placeholder=""),
        Field("friends"),
    ),
)

TEMPERATURE = Feed(
    "temperature",
    "date bigint, min double, max double, normal_min double, normal_max double",
    (
        Field("date", compact_day),
        *(
            Field(name, whole_number)
            for name in ("min", "max", "normal_min", "normal_max")
        ),
    ),
    is_json=False,
)

PRECIPITATION = Feed(
    "precipitation",
    "date string, precipitation string, precipitation_normal string",
    (
        Field("date", compact_day),
        Field("precipitation", whole_number),
        Field("precipitation_normal", whole_number),
    ),
    is_json=False,
)

JSON_FEEDS = (BUSINESS, CHECKIN, COVID, REVIEW, TIP, USER)
CLIMATE_FEEDS = (PRECIPITATION, TEMPERATURE)
ALL_FEEDS = JSON_FEEDS + CLIMATE_FEEDS

# Two additional staging tables, read only by the incremental jobs.
REVIEW_REPAIR = Feed(
    "review_repair",
    "line string, repaired_line string, repaired_at string",
    (
        Field("original_line", key="line"),
        Field("repaired_line"),
        Field("repaired_at", timestamp),
    ),
    is_json=False,
)

BUSINESS_VERSION = Feed(
    "business_version",
    "versionjson string, delivery bigint",
    (
        Field("business_id"),
        Field("business_name", key="name"),
        *map(BUSINESS.field, ("street", "city", "state", "postal_code")),
        Field("valid_from", timestamp),
    ),
)

# Scalar-valued keys in a business's `attributes` object.
SCALAR_ATTRIBUTES = tuple(
    Field(name, reader, key, placeholder="None")
    for name, reader, key in (
        ("by_appointment_only", flag, "ByAppointmentOnly"),
        ("business_accepts_credit_card", flag, "BusinessAcceptsCreditCards"),
        ("bike_parking", flag, "BikeParking"),
        ("cater", flag, "Caters"),
        ("coat_check", flag, "CoatCheck"),
        ("dogs_allowed", flag, "DogsAllowed"),
        ("happy_hour", flag, "HappyHour"),
        ("has_tv", flag, "HasTV"),
        ("outdoor_seating", flag, "OutdoorSeating"),
        ("restaurants_delivery", flag, "RestaurantsDelivery"),
        ("restaurants_price_range", whole_number, "RestaurantsPriceRange2"),
        ("restaurants_reservation", flag, "RestaurantsReservations"),
        ("restaurants_take_out", flag, "RestaurantsTakeOut"),
        ("wheelchair_accessible", flag, "WheelchairAccessible"),
        ("wifi", None, "WiFi"),
        ("alcohol", None, "Alcohol"),
        ("good_for_kid", flag, "GoodForKids"),
        ("drive_thru", flag, "DriveThru"),
        ("restaurants_attire", None, "RestaurantsAttire"),
        ("restaurants_good_for_group", flag, "RestaurantsGoodForGroups"),
        ("restaurants_table_service", flag, "RestaurantsTableService"),
        ("noise_level", None, "NoiseLevel"),
        ("business_accepts_bitcoin", flag, "BusinessAcceptsBitcoin"),
    )
)

# Keys in a business's `attributes` object that hold nested flags, mapped to their flag names.
FLAG_GROUPS = {
    "Ambience": (
        "romantic",
        "intimate",
        "touristy",
        "hipster",
        "divey",
        "classy",
        "trendy",
        "upscale",
        "casual",
    ),
    "GoodForMeal": ("dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"),
    "BusinessParking": ("garage", "street", "validated", "lot", "valet"),
}


def feed_named(name: str) -> Feed:
    """Look up a feed in `ALL_FEEDS` by name."""
    feeds_by_name = {feed.name: feed for feed in ALL_FEEDS}
    if name not in feeds_by_name:
        raise ValueError(
            f"unknown feed {name!r}; choose from {', '.join(feeds_by_name)}"
        )
    return feeds_by_name[name]
