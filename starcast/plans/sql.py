"""DuckDB reference queries used to test the operational and star schema loads.

Surrogate keys are omitted where their assignment order is unspecified.
"""

from starcast.functions import values
from starcast.sources.feeds import FLAG_GROUPS, SCALAR_ATTRIBUTES, USER_NUMBERS
from starcast.sources.sql import (
    WITH_RECORDS,
    day,
    flag,
    number,
    text,
    texts,
    time_of_day,
    timestamp,
    whole,
    integer_columns_sql,
)

BAND = """CASE WHEN precipitation IS NULL THEN 'unknown' WHEN precipitation <= 0 THEN 'dry'
               WHEN precipitation < 10 THEN 'light' ELSE 'heavy' END"""


def _json_entries_sql(key: str) -> str:
    return f"""
    SELECT business_id, key, json_extract_string(object, '/' || key) AS value
    FROM (SELECT business_id, object, unnest(json_keys(object)) AS key
          FROM (SELECT business_id, json_extract(document, '$.{key}') AS object
                FROM business_records))"""


_AS_JSON = """replace(replace(replace(replace(regexp_replace(value, '([{, ])u''', '\\1''', 'g'),
                  '''', '"'), 'True', 'true'), 'False', 'false'), 'None', 'null')"""

WITH_TABLES = f"""{WITH_RECORDS},
attributes AS ({_json_entries_sql("attributes")}),
attribute_groups AS (
    SELECT business_id, key, value,
           if(json_valid(as_json) AND starts_with(as_json, '{{'), as_json, NULL) AS flags
    FROM (SELECT *, {_AS_JSON} AS as_json FROM attributes)),
group_flags AS (
    SELECT business_id, key, flag_key,
           {flag("json_extract_string(flags, '/' || flag_key)")} AS value
    FROM (SELECT *, unnest(json_keys(flags)) AS flag_key FROM attribute_groups)),
opening_hours AS (
    SELECT business_id, upper(key) AS day_of_the_week,
           {time_of_day("string_split(value, '-')[1]")} AS opens,
           {time_of_day("string_split(value, '-')[2]")} AS closes
    FROM ({_json_entries_sql("hours")})),
listed_categories AS (
    SELECT business_id, trim(piece, ' ') AS name
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM business_records)
    WHERE piece != ''),
elite_years AS (
    SELECT user_id, {whole("piece")} AS elite
    FROM (SELECT user_id, unnest(string_split(elite, ',')) AS piece
          FROM user_records WHERE elite != '')),
listed_friends AS (
    SELECT user_id AS user_id_1, unnest(string_split(friends, ',')) AS user_id_2 FROM user_records),
climate_pairs AS (
    SELECT min AS temperature_min, max AS temperature_max, normal_min AS temperature_normal_min,
           normal_max AS temperature_normal_max, precipitation, precipitation_normal, date
    FROM temperature_records JOIN precipitation_records USING (date)),
reviews AS (
    SELECT r.*, temperature_min, temperature_max, precipitation, {BAND} AS band
    FROM review_records r JOIN climate_pairs w ON w.date = r.date::DATE),
checkins AS (
    SELECT c.*, temperature_max, precipitation
    FROM checkin_records c JOIN climate_pairs w ON w.date = c.date::DATE),
dim_business AS (SELECT DISTINCT business_id, name AS business_name FROM business_records),
dim_review AS (SELECT DISTINCT review_id, text FROM reviews),
dim_weather AS (SELECT DISTINCT * FROM climate_pairs),
facts AS (
    SELECT *, year(date)::INT AS year, month(date)::INT AS month, {BAND} AS band
    FROM (SELECT review_id, business_id, cool, funny, star, useful, w.*
          FROM reviews r
          JOIN dim_business USING (business_id)
          JOIN dim_review USING (review_id)
          JOIN dim_weather w ON w.date = r.date::DATE)),
unmultiplied_facts AS (
    SELECT review_id, business_id, date::DATE AS date, cool, funny, star, useful
    FROM review_records r
    WHERE review_id IS NOT NULL AND business_id IN (SELECT business_id FROM business_records)
      AND r.date::DATE IN (SELECT date FROM climate_pairs))"""

PRECIPITATION_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY date, precipitation, precipitation_normal) AS id, *
FROM precipitation_records
"""

TEMPERATURE_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY date, min, max, normal_min, normal_max) AS id, *
FROM temperature_records
"""

BUSINESSES_SQL = f"""{WITH_TABLES}
SELECT business_id, coalesce({whole(text("is_open"))} = 1, false) AS is_open,
       {integer_columns_sql("review_count")}, {number(text("stars"))} AS star, name
FROM business_records
"""

ADDRESSES_SQL = f"""{WITH_TABLES}
SELECT business_id, nullif({text("address")}, '') AS street, nullif({text("city")}, '') AS city,
       nullif({text("postal_code")}, '') AS postal_code, nullif({text("state")}, '') AS state,
       {number(text("latitude"))} AS latitude, {number(text("longitude"))} AS longitude
FROM business_records
"""

CATEGORIES_SQL = f"{WITH_TABLES} SELECT DISTINCT name FROM listed_categories"

CATEGORY_LINKS_SQL = f"""{WITH_TABLES}
SELECT business_id, name AS category_name FROM listed_categories
"""


def _group_flags_sql(group: str) -> str:
    flag_exprs = (
        f"max(value) FILTER (flag_key = '{key}') AS {key}" for key in FLAG_GROUPS[group]
    )
    return f"""{WITH_TABLES}
    SELECT business_id, {", ".join(flag_exprs)} FROM group_flags WHERE key = '{group}' GROUP BY ALL"""


AMBIENCE_FLAGS_SQL = _group_flags_sql("Ambience")
MEAL_FLAGS_SQL = _group_flags_sql("GoodForMeal")
PARKING_FLAGS_SQL = _group_flags_sql("BusinessParking")

_FLAGS_OR_FALSE = ", ".join(
    f"count(*) FILTER (key = '{group}' AND flag_key = '{key}' AND value) > 0 AS {key}"
    for group, keys in FLAG_GROUPS.items()
    for key in keys
)
FLAGS_WITH_DEFAULTS_SQL = f"""{WITH_TABLES}
SELECT business_id, {_FLAGS_OR_FALSE}
FROM (SELECT DISTINCT business_id FROM business_records) LEFT JOIN group_flags USING (business_id)
WHERE business_id IS NOT NULL GROUP BY business_id
"""

_READERS = {values.flag: flag, values.whole_number: whole, None: str}
_SCALARS = ", ".join(
    f"max({_READERS[attr.reader]('value')}) FILTER (key = '{attr.key}' AND value != 'None')"
    f" AS {attr.name}"
    for attr in SCALAR_ATTRIBUTES
)
SCALAR_ATTRIBUTES_SQL = f"""{WITH_TABLES}
SELECT business_id, {_SCALARS} FROM attributes GROUP BY business_id
"""

ATTRIBUTE_ROWS_SQL = f"""{WITH_TABLES}
SELECT business_id, key AS attribute, flag_key, value::VARCHAR AS value FROM group_flags
UNION ALL
SELECT business_id, key, NULL, nullif(value, 'None') FROM attribute_groups WHERE flags IS NULL
"""

OPENING_HOURS_SQL = f"""{WITH_TABLES}
SELECT business_id, opens::VARCHAR AS open_time, closes::VARCHAR AS close_time, day_of_the_week
FROM opening_hours
"""

PANDEMIC_OFFERS_SQL = f"""{WITH_TABLES}
SELECT business_id,
       {flag(text("Call To Action enabled"))} AS call_to_action_enabled,
       nullif({text("Covid Banner")}, 'FALSE') AS covid_banner,
       {flag(text("Grubhub enabled"))} AS grubhub_enabled,
       {flag(text("Request a Quote Enabled"))} AS request_a_quote_enabled,
       {timestamp(text("Temporary Closed Until"))} AS temporary_closed_until,
       nullif({text("Virtual Services Offered")}, 'FALSE') AS virtual_services_offered,
       {flag(text("delivery or takeout"))} AS delivery_or_take_out,
       nullif({text("highlights")}, 'FALSE') AS highlights
FROM covid_records
"""

USER_PROFILES_SQL = f"""{WITH_TABLES}
SELECT user_id, {texts("name")}, {integer_columns_sql(*USER_NUMBERS)},
       {timestamp(text("member_since"))} AS member_since
FROM user_records
"""

ELITE_YEARS_SQL = f"{WITH_TABLES} SELECT * FROM elite_years"

LISTED_FRIENDS_SQL = f"{WITH_TABLES} SELECT * FROM listed_friends"

TIPS_SQL = f"{WITH_TABLES} SELECT * FROM tip_records"

REVIEWS_SQL = f"""{WITH_TABLES}
SELECT review_id, business_id, user_id, cool, funny, star, useful, text, date,
       temperature_max, precipitation
FROM reviews
"""

CHECKINS_SQL = f"{WITH_TABLES} SELECT * FROM checkins"

NUMBERED_CHECKINS_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY date, business_id NULLS LAST) AS id, * FROM checkin_records
"""

BUSINESS_DIMENSION_SQL = f"{WITH_TABLES} SELECT * FROM dim_business"

DATE_DIMENSION_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY date) AS id, date
FROM (SELECT DISTINCT date::DATE AS date FROM reviews)
"""

REVIEW_DIMENSION_SQL = f"{WITH_TABLES} SELECT * FROM dim_review"

WEATHER_DIMENSION_SQL = f"""{WITH_TABLES}
SELECT row_number() OVER (
           ORDER BY date, temperature_min, temperature_max, temperature_normal_min,
                    temperature_normal_max, precipitation, precipitation_normal) AS id, *
FROM dim_weather
"""

RATING_FACTS_SQL = f"""{WITH_TABLES}
SELECT business_id, review_id, cool, funny, star, useful, date, temperature_max, precipitation
FROM facts
"""

RATING_SUMMARY_SQL = f"""{WITH_TABLES}
SELECT date, temperature_min, temperature_max, temperature_normal_min, temperature_normal_max,
       precipitation, precipitation_normal, star, cool, funny, useful, count(*) AS copies
FROM facts GROUP BY ALL
"""

FACTS_WITHOUT_FANOUT_SQL = f"{WITH_TABLES} SELECT * FROM unmultiplied_facts"


def _row_counts_sql(**relations: str) -> str:
    count_queries = (
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {relation}"
        for table, relation in relations.items()
    )
    return f"{WITH_TABLES}\n" + "\nUNION ALL ".join(count_queries)


_BUSINESSES_WITH_FLAG_GROUP = (
    "(SELECT DISTINCT business_id FROM group_flags WHERE key = '{}')".format
)

OPERATIONAL_ROW_COUNTS_SQL = _row_counts_sql(
    precipitation="stg_precipitation",
    temperature="stg_temperature",
    business="business_records",
    address="business_records",
    category="(SELECT DISTINCT name FROM listed_categories)",
    category_business="listed_categories",
    ambience_attribute=_BUSINESSES_WITH_FLAG_GROUP("Ambience"),
    good_for_meal_attribute=_BUSINESSES_WITH_FLAG_GROUP("GoodForMeal"),
    business_parking_attribute=_BUSINESSES_WITH_FLAG_GROUP("BusinessParking"),
    other_attribute="(SELECT DISTINCT business_id FROM attributes)",
    open_and_close_time="opening_hours",
    covid="covid_records",
    user="user_records",
    user_elite="elite_years",
    user_friend="listed_friends",
    review="reviews",
    checkin="checkins",
    tip="tip_records",
)

STAR_ROW_COUNTS_SQL = _row_counts_sql(
    dim_business="dim_business",
    dim_date="(SELECT DISTINCT date::DATE FROM reviews)",
    dim_review="dim_review",
    dim_atmospheric_condition="dim_weather",
    fact_rating="facts",
)

YEARLY_BUSINESS_SUMMARY_SQL = f"""{WITH_TABLES}
SELECT business_id, year, count(*) AS fact_count, avg(star) AS avg_star,
       count(*) FILTER (precipitation >= 1) AS wet_count,
       min(date) AS first_day, max(date) AS last_day
FROM facts GROUP BY ALL
"""


def _cast_failure_sql(cast_fn, *raw_exprs: str) -> str:
    return " OR ".join(
        f"({expr} IS NOT NULL AND {cast_fn(expr)} IS NULL)" for expr in raw_exprs
    )


def _key_cast_failure_sql(cast_fn, *keys: str) -> str:
    return _cast_failure_sql(cast_fn, *map(text, keys))


_COVID_FLAGS = (
    "Call To Action enabled",
    "Grubhub enabled",
    "Request a Quote Enabled",
    "delivery or takeout",
)
_CAST_FAILURE_CONDITIONS = {
    "business": [
        _key_cast_failure_sql(
            whole, "is_open", "review_count", "stars", "latitude", "longitude"
        )
    ],
    "review": [
        _key_cast_failure_sql(whole, "stars", "cool", "funny", "useful"),
        _key_cast_failure_sql(timestamp, "date"),
    ],
    "tip": [
        _key_cast_failure_sql(whole, "compliment_count"),
        _key_cast_failure_sql(timestamp, "date"),
    ],
    "user": [
        _key_cast_failure_sql(whole, *USER_NUMBERS),
        _key_cast_failure_sql(timestamp, "member_since"),
    ],
    "checkin": [
        f"len([p FOR p IN string_split({text('date')}, ',') IF {timestamp('p')} IS NULL]) > 0"
    ],
    "covid": [
        _key_cast_failure_sql(flag, *_COVID_FLAGS),
        _cast_failure_sql(
            timestamp, f"nullif({text('Temporary Closed Until')}, 'FALSE')"
        ),
    ],
    "temperature": [
        _cast_failure_sql(day, "date"),
        _cast_failure_sql(whole, "min", "max", "normal_min", "normal_max"),
    ],
    "precipitation": [_cast_failure_sql(day, "date")],
}
_BAD_ROWS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, (SELECT count(*) FROM stg_{feed}) AS row_count,
               count(*) AS documents, count(*) FILTER ({" OR ".join(conditions)}) AS unreadable_count
        FROM {feed}_documents"""
    for feed, conditions in _CAST_FAILURE_CONDITIONS.items()
)
FEED_VERDICTS_SQL = f"""{WITH_TABLES}
SELECT feed, row_count, row_count - documents AS broken_count, unreadable_count,
       (broken_count + unreadable_count) * 100 <= row_count AS accepted
FROM ({_BAD_ROWS})
"""
