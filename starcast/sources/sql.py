"""DuckDB SQL for feed documents and typed records, over views named after the staging tables.

Each package's `sql` module is a reference implementation, written for clarity rather than scale.
The tests compare Spark job output against these queries; the jobs themselves never run them.
"""


def text(key: str, document: str = "document") -> str:
    return f"""json_extract_string({document}, '$."{key}"')"""


def whole(value: str) -> str:
    is_number = (
        rf"regexp_full_match({value}, ' *[+-]?(\d+\.?\d*|\.\d+) *|-?[\d.]+e[+-]?\d+')"
    )
    return f"if({is_number}, try_cast(try_cast(trim({value}) AS DECIMAL(38, 0)) AS BIGINT), NULL)"


def number(value: str) -> str:
    return f"if({whole(value)} IS NULL, NULL, try_cast({value} AS DOUBLE))"


def flag(value: str) -> str:
    return f"CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def timestamp(value: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)? *"
    return f"if(regexp_full_match({value}, '{pattern}'), try_cast(trim({value}) AS TIMESTAMP), NULL)"


def day(value: str) -> str:
    parsed = f"try_strptime({value}, '%Y%m%d')::DATE"
    return rf"if(regexp_full_match({value}, '\d{{8}}'), {parsed}, NULL)"


def time_of_day(value: str) -> str:
    pattern = r"([01]?\d|2[0-3]):[0-5]?\d"
    return f"if(regexp_full_match({value}, '{pattern}'), try_strptime({value}, '%H:%M')::TIME, NULL)"


def texts(*keys: str) -> str:
    return ", ".join(f"{text(key)} AS {key}" for key in keys)


def integer_columns_sql(*keys: str) -> str:
    return ", ".join(f"{whole(text(key))} AS {key}" for key in keys)


LINE_COLUMNS = {
    "business": "businessjson",
    "checkin": "checkinjson",
    "covid": "covidjson",
    "review": "reviewjson",
    "tip": "tipjson",
    "user": "customerjson",
}

_DOCUMENT_CTES = "".join(
    f"""
{feed}_lines AS (
    SELECT {column} AS line,
           if(json_valid({column}) AND regexp_matches({column}, '^\\s*{{'), {column}, NULL) AS document
    FROM stg_{feed}),
{feed}_documents AS (SELECT * FROM {feed}_lines WHERE document IS NOT NULL),"""
    for feed, column in LINE_COLUMNS.items()
)

WITH_RECORDS = f"""WITH {_DOCUMENT_CTES}
temperature_documents AS (SELECT COLUMNS(*)::VARCHAR FROM stg_temperature),
precipitation_documents AS (SELECT * FROM stg_precipitation),
temperature_records AS (
    SELECT {day("date")} AS date, {whole("min")} AS min, {whole("max")} AS max,
           {whole("normal_min")} AS normal_min, {whole("normal_max")} AS normal_max
    FROM temperature_documents),
precipitation_records AS (
    SELECT {day("date")} AS date, {whole("precipitation")} AS precipitation,
           {whole("precipitation_normal")} AS precipitation_normal
    FROM precipitation_documents),
business_records AS (
    SELECT {texts("business_id", "name", "categories")}, document FROM business_documents),
user_records AS (SELECT {texts("user_id", "elite", "friends")}, document FROM user_documents),
covid_records AS (SELECT {texts("business_id")}, document FROM covid_documents),
review_records AS (
    SELECT {texts("review_id", "business_id", "user_id", "text")},
           {integer_columns_sql("cool", "funny", "useful")}, {whole(text("stars"))} AS star,
           {timestamp(text("date"))} AS date, line
    FROM review_documents),
tip_records AS (
    SELECT {texts("business_id", "user_id")}, {integer_columns_sql("compliment_count")}, {texts("text")},
           {timestamp(text("date"))} AS date
    FROM tip_documents),
checkin_pieces AS (
    SELECT business_id, {timestamp("piece")} AS date
    FROM (SELECT {texts("business_id")}, unnest(string_split({text("date")}, ',')) AS piece
          FROM checkin_documents)),
checkin_records AS (SELECT * FROM checkin_pieces WHERE date IS NOT NULL)"""
