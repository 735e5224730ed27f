"""DuckDB reference queries for testing the audits, checks and profiles."""

from collections.abc import Sequence

from starcast.functions import values
from starcast.plans.sql import ATTRIBUTE_ROWS_SQL, USER_PROFILES_SQL, WITH_TABLES
from starcast.sources.feeds import SCALAR_ATTRIBUTES, USER_NUMBERS
from starcast.sources.sql import LINE_COLUMNS, day, flag, number, text, timestamp, whole


def _union_all_sql(selects) -> str:
    return f"{WITH_TABLES}\n" + "\nUNION ALL ".join(selects)


def _duplicate_keys_sql(relation: str, key: str) -> str:
    is_null_or_duplicate = f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1"
    return f"(SELECT {key} FROM {relation} QUALIFY {is_null_or_duplicate})"


STAR_CHECKS_SQL = _union_all_sql(
    f"SELECT '{check}' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM {violations}"
    for check, violations in {
        "business_key": _duplicate_keys_sql("dim_business", "business_id"),
        "review_key": _duplicate_keys_sql("dim_review", "review_id"),
        "weather_day": _duplicate_keys_sql("dim_weather", "date"),
        "fact_references": "facts ANTI JOIN dim_business USING (business_id)",
        "fact_grain": _duplicate_keys_sql("facts", "review_id"),
        "star_range": "facts WHERE star IS NULL OR star < 1 OR star > 5",
    }.items()
)

_HAS_WEATHER_PREDICATE = "r.date::DATE IN (SELECT date FROM climate_pairs)"
_STAGES = {
    **{(feed, "lines"): f"stg_{feed}" for feed in LINE_COLUMNS},
    **{(feed, "documents"): f"{feed}_documents" for feed in LINE_COLUMNS},
    **{
        (feed, "operational"): f"{feed}_documents"
        for feed in ("business", "user", "tip", "covid")
    },
    ("checkin", "pieces"): "checkin_pieces",
    ("checkin", "dated"): "checkin_records",
    ("checkin", "with_weather"): f"checkin_records r WHERE {_HAS_WEATHER_PREDICATE}",
    ("checkin", "operational"): "checkins",
    ("review", "dated"): "review_records WHERE date IS NOT NULL",
    ("review", "with_weather"): f"review_records r WHERE {_HAS_WEATHER_PREDICATE}",
    ("review", "operational"): "reviews",
    ("review", "facts"): "facts",
}
FLOW_COUNTS_SQL = _union_all_sql(
    f"SELECT '{flow}' AS flow, '{stage}' AS stage, count(*) AS row_count FROM {relation}"
    for (flow, stage), relation in _STAGES.items()
)

WEATHER_GAPS_SQL = f"""{WITH_TABLES}
SELECT *, if(least(temperature_rows, precipitation_rows) = 0, 'dropped', 'multiplied') AS effect
FROM (SELECT date, count(*) FILTER (kind = 'temperature') AS temperature_rows,
             count(*) FILTER (kind = 'precipitation') AS precipitation_rows,
             count(*) FILTER (kind = 'review') AS review_count,
             count(*) FILTER (kind = 'checkin') AS checkin_count
      FROM (SELECT date, 'temperature' AS kind FROM temperature_records
            UNION ALL SELECT date, 'precipitation' FROM precipitation_records
            UNION ALL SELECT date::DATE, 'review' FROM review_records
            UNION ALL SELECT date::DATE, 'checkin' FROM checkin_records)
      WHERE date IS NOT NULL GROUP BY date)
WHERE review_count + checkin_count > 0 AND (temperature_rows != 1 OR precipitation_rows != 1)
"""

FACT_FANOUT_SQL = f"""{WITH_TABLES},
multiplied AS (
    SELECT review_id, count(*) AS fact_count FROM facts GROUP BY ALL HAVING count(*) > 1),
day_pairs AS (SELECT date AS day, count(*) AS pairs FROM climate_pairs GROUP BY ALL),
name_counts AS (SELECT business_id, count(*) AS name_count FROM dim_business GROUP BY ALL)
SELECT review_id, fact_count, count(*) AS document_count, count(DISTINCT [text]) AS text_count,
       max(pairs) > 1 AS repeated_day, max(coalesce(name_count, 0)) > 1 AS renamed_business
FROM review_records JOIN multiplied USING (review_id) JOIN day_pairs ON day = date::DATE
LEFT JOIN name_counts USING (business_id) GROUP BY review_id, fact_count
"""

BUSINESS_TOTALS_SQL = f"""{WITH_TABLES},
delivered AS (
    SELECT business_id, count(DISTINCT review_id) AS n, avg(star) AS found_star
    FROM review_records GROUP BY ALL)
SELECT business_id, round({number(text("review_count"))})::BIGINT AS stated_count,
       {number(text("stars"))} AS stated_star, coalesce(n, 0) AS found_count, found_star,
       coalesce(stated_count = found_count, false) AS count_matches
FROM business_records LEFT JOIN delivered USING (business_id) WHERE business_id IS NOT NULL
"""

DUPLICATE_KEYS_SQL = _union_all_sql(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count
        FROM {relation} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key, relation in (
        ("business", "business_id", "business_records"),
        ("user", "user_id", "user_records"),
        ("review", "review_id", "reviews"),
        ("temperature", "date", "temperature_records WHERE date IS NOT NULL"),
        ("precipitation", "date", "precipitation_records WHERE date IS NOT NULL"),
    )
)

ORPHAN_COUNTS_SQL = _union_all_sql(
    f"""SELECT '{table}.{column}' AS reference, count(*) AS row_count,
               count(*) - count(key) AS null_count,
               count(key) FILTER (parent IS NULL) AS orphan_count,
               count(DISTINCT key) FILTER (parent IS NULL) AS orphan_key_count
        FROM (SELECT {column} AS key FROM {relation})
        LEFT JOIN (SELECT DISTINCT {parent}_id AS parent FROM {parent}_records) ON parent = key"""
    for table, column, relation, parent in (
        ("review", "business_id", "reviews", "business"),
        ("review", "user_id", "reviews", "user"),
        ("checkin", "business_id", "checkins", "business"),
        ("tip", "business_id", "tip_records", "business"),
        ("tip", "user_id", "tip_records", "user"),
        ("covid", "business_id", "covid_records", "business"),
        ("user_friend", "user_id_2", "listed_friends", "user"),
    )
)


def _coercion_losses_sql(feed: str, key: str, reader) -> str:
    raw = text(key) if feed in LINE_COLUMNS else key
    has_fraction = "value != trunc(value)" if reader is number else "false"
    return f"""SELECT '{feed}.{key}' AS field, count(raw) AS present_count,
                      count(raw) - count(value) AS lost_count,
                      count(*) FILTER ({has_fraction}) AS rounded_count
               FROM (SELECT {raw} AS raw, {reader(raw)} AS value FROM {feed}_documents)"""


COERCION_LOSSES_SQL = _union_all_sql(
    [
        _coercion_losses_sql("precipitation", "precipitation", number),
        _coercion_losses_sql("precipitation", "precipitation_normal", number),
        _coercion_losses_sql("precipitation", "date", day),
        _coercion_losses_sql("temperature", "min", number),
        _coercion_losses_sql("temperature", "max", number),
        _coercion_losses_sql("temperature", "date", day),
        _coercion_losses_sql("business", "review_count", number),
        _coercion_losses_sql("user", "average_stars", number),
        _coercion_losses_sql("user", "member_since", timestamp),
        *(
            _coercion_losses_sql("review", key, number)
            for key in ("stars", "useful", "funny", "cool")
        ),
        _coercion_losses_sql("review", "date", timestamp),
        _coercion_losses_sql("tip", "compliment_count", number),
        _coercion_losses_sql("tip", "date", timestamp),
    ]
)

_ANY_NEGATIVE_VOTE = " OR ".join(
    f"{number(text(key))} < 0" for key in ("useful", "funny", "cool")
)
_COORDINATES_OUT_OF_RANGE = f"""{number(text("latitude"))} NOT BETWEEN -90 AND 90
                     OR {number(text("longitude"))} NOT BETWEEN -180 AND 180"""
RANGE_VIOLATIONS_SQL = _union_all_sql(
    f"""SELECT '{rule}' AS rule_name, count(*) AS row_count,
               count(*) FILTER ({is_violation}) AS violation_count FROM {feed}_documents"""
    for rule, feed, is_violation in (
        ("review_stars", "review", f"{number(text('stars'))} NOT BETWEEN 1 AND 5"),
        ("review_votes", "review", _ANY_NEGATIVE_VOTE),
        ("business_stars", "business", f"{number(text('stars'))} NOT BETWEEN 1 AND 5"),
        ("business_position", "business", _COORDINATES_OUT_OF_RANGE),
        ("temperature_order", "temperature", f"{number('min')} > {number('max')}"),
        ("precipitation_sign", "precipitation", f"{number('precipitation')} < 0"),
    )
)

QUARANTINED_REVIEWS_SQL = f"""{WITH_TABLES}
SELECT line, 'broken' AS reason FROM review_lines WHERE document IS NULL
UNION ALL
SELECT * FROM (
    SELECT line, CASE WHEN date IS NULL THEN 'bad_date'
                      WHEN NOT {_HAS_WEATHER_PREDICATE} THEN 'no_weather'
                      WHEN review_id IS NULL THEN 'no_review_id'
                      WHEN (business_id IN (SELECT business_id FROM business_records)) IS NOT TRUE
                      THEN 'unknown_business' END AS reason
    FROM review_records r)
WHERE reason IS NOT NULL
"""

JSON_KEYS_SQL = _union_all_sql(f"""SELECT '{feed}' AS feed, json_key,
               CASE WHEN kind = 'varchar' THEN 'string'
                    WHEN kind IN ('boolean', 'null', 'object', 'array') THEN kind
                    ELSE 'number' END AS json_type,
               count(*) AS document_count
        FROM (SELECT json_key, lower(json_type(document, '/' || json_key)) AS kind
              FROM (SELECT document, unnest(json_keys(document)) AS json_key FROM {feed}_documents))
        GROUP BY ALL""" for feed in LINE_COLUMNS)


def _column_profile_sql(
    relation: str, range_cols: Sequence[str], other_cols: Sequence[str], range_type: str
) -> str:
    return _union_all_sql(
        f"""SELECT '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_count,
                   count(DISTINCT {column}) AS distinct_count,
                   min({value})::{range_type} AS min_value, max({value})::{range_type} AS max_value
            FROM {relation}"""
        for column, value in (
            *zip(range_cols, range_cols),
            *((name, "NULL") for name in other_cols),
        )
    )


REVIEW_PROFILE_SQL = _column_profile_sql(
    "reviews",
    ("cool", "funny", "star", "useful"),
    ("review_id", "business_id", "user_id", "text", "date"),
    "BIGINT",
)

USER_COLUMN_PROFILE_SQL = _column_profile_sql(
    f"({USER_PROFILES_SQL})",
    (*USER_NUMBERS, "user_id", "name", "member_since"),
    (),
    "VARCHAR",
)

FRESH_STAR_DRIFT_SQL = f"""{WITH_TABLES}
SELECT date, count(*) AS stored_count, count(*) AS staged_count, true AS in_step
FROM facts GROUP BY date
"""

_TOP_LEVEL_VALUES = " UNION ALL ".join(
    f"SELECT business_id, '{field}' AS field, ({value})::VARCHAR AS value FROM business_records"
    for field, value in {
        **{key: text(key) for key in ("name", "categories")},
        **{key: f"nullif({text(key)}, '')" for key in ("city", "postal_code", "state")},
        **{key: number(text(key)) for key in ("latitude", "longitude")},
        **{key: whole(text(key)) for key in ("review_count", "is_open")},
        "street": f"nullif({text('address')}, '')",
        "star": number(text("stars")),
    }.items()
)
_FLAG_KEYS = tuple(
    field.key for field in SCALAR_ATTRIBUTES if field.reader is values.flag
)

BUSINESS_CONFLICTS_SQL = f"""{WITH_TABLES}
SELECT business_id, field, count(*) AS value_count, min(value) AS least_value,
       max(value) AS greatest_value
FROM ({_TOP_LEVEL_VALUES}
      UNION SELECT business_id, concat_ws('.', 'attributes', attribute, flag_key),
                   CASE WHEN attribute IN {_FLAG_KEYS} THEN ({flag("value")})::VARCHAR
                        WHEN attribute = 'RestaurantsPriceRange2' THEN {whole("value")}::VARCHAR
                        ELSE value END
            FROM ({ATTRIBUTE_ROWS_SQL})
      UNION SELECT business_id, 'hours.' || day_of_the_week,
                   coalesce(opens::VARCHAR, '?') || '-' || coalesce(closes::VARCHAR, '?')
            FROM opening_hours)
WHERE business_id IS NOT NULL GROUP BY ALL HAVING value_count > 1
"""


def _constraint_check_sql(
    table: str, column: str, name: str, violations: str = "(SELECT 1 WHERE false)"
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS check_name,
                      count(*) AS violations, count(*) = 0 AS passed FROM {violations}"""


def _shared(relation: str, column: str, null_is_violation: str) -> str:
    is_duplicate = f"count(*) OVER (PARTITION BY {column}) > 1"
    return f"(SELECT 1 FROM {relation} QUALIFY if({column} IS NULL, {null_is_violation}, {is_duplicate}))"


def _orphan_rows_sql(relation: str, column: str) -> str:
    parent_key = column.rstrip("_12")
    parent = f"{parent_key.removesuffix('_id')}_records"
    return f"""{relation} c WHERE {column} IS NOT NULL
               AND NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = c.{column})"""


_BUSINESS_DETAIL_TABLES = """address category_business ambience_attribute good_for_meal_attribute
                       business_parking_attribute other_attribute open_and_close_time""".split()
_OTHER_SURROGATE_KEY_TABLES = (
    "precipitation temperature category checkin covid tip user_elite user_friend"
)

OPERATIONAL_CHECKS_SQL = _union_all_sql(
    [
        *(
            _constraint_check_sql(t, "id", "primary_key")
            for t in _BUSINESS_DETAIL_TABLES + _OTHER_SURROGATE_KEY_TABLES.split()
        ),
        *(
            _constraint_check_sql(
                table,
                f"{table}_id",
                "primary_key",
                _shared(relation, f"{table}_id", "true"),
            )
            for table, relation in (
                ("business", "business_records"),
                ("user", "user_records"),
                ("review", "reviews"),
            )
        ),
        *(
            _constraint_check_sql(
                table, "date", "unique", _shared(f"{table}_records", "date", "false")
            )
            for table in ("precipitation", "temperature")
        ),
        _constraint_check_sql(
            "address",
            "business_id",
            "unique",
            _shared("business_records", "business_id", "false"),
        ),
        _constraint_check_sql("category", "name", "unique"),
        *(
            _constraint_check_sql(table, "business_id", "foreign_key")
            for table in _BUSINESS_DETAIL_TABLES
        ),
        _constraint_check_sql("category_business", "category_id", "foreign_key"),
        *(
            _constraint_check_sql(
                table, column, "foreign_key", _orphan_rows_sql(relation, column)
            )
            for table, relation, *columns in (
                ("checkin", "checkins", "business_id"),
                ("covid", "covid_records", "business_id"),
                ("review", "reviews", "business_id", "user_id"),
                ("tip", "tip_records", "business_id", "user_id"),
                ("user_elite", "elite_years", "user_id"),
                ("user_friend", "listed_friends", "user_id_1", "user_id_2"),
            )
            for column in columns
        ),
        *(
            _constraint_check_sql(table, column, name)
            for table in ("review", "checkin")
            for column in ("temperature_id", "precipitation_id")
            for name in ("foreign_key", "weather_day")
        ),
    ]
)
