"""DuckDB reference queries for testing quarantine replay and business history."""

from starcast.plans.sql import WITH_TABLES
from starcast.quality.sql import QUARANTINED_REVIEWS_SQL
from starcast.sources.sql import text, texts, timestamp, whole, integer_columns_sql

_DOCUMENT = (
    r"if(json_valid(line) AND regexp_matches(line, '^\s*{'), line, NULL) AS document"
)

# Fact ids are omitted because their assignment order is unspecified.
REPLAY_OUTCOMES_SQL = f"""{WITH_TABLES},
repairs AS (
    FROM stg_review_repair WHERE repaired_line IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line
        ORDER BY {timestamp("repaired_at")} DESC NULLS LAST, repaired_line DESC) = 1),
offered AS (
    SELECT coalesce(repaired_line, line) AS line, reason AS old_reason
    FROM ({QUARANTINED_REVIEWS_SQL}) LEFT JOIN repairs USING (line)),
typed AS (
    SELECT *, {texts("review_id", "business_id")}, {timestamp(text("date"))}::DATE AS date,
           {integer_columns_sql("cool", "funny", "useful")}, {whole(text("stars"))} AS star
    FROM (SELECT *, {_DOCUMENT} FROM offered)),
judged AS (
    SELECT *, CASE WHEN document IS NULL THEN 'broken' WHEN date IS NULL THEN 'bad_date'
                   WHEN date NOT IN (SELECT date FROM climate_pairs) THEN 'no_weather'
                   WHEN review_id IS NULL THEN 'no_review_id'
                   WHEN (business_id IN (SELECT business_id FROM business_records)) IS NOT TRUE
                   THEN 'unknown_business' END AS reason
    FROM typed)
SELECT line, old_reason, reason, review_id, business_id, date, cool, funny, star, useful
FROM judged WHERE reason IS NULL
UNION ALL BY NAME SELECT line, old_reason, reason FROM judged WHERE reason IS NOT NULL
"""

BUSINESS_HISTORY_SQL = f"""
WITH documents AS (
    SELECT line, {texts("business_id")}, {timestamp(text("valid_from"))} AS since,
           [{text("name")}, nullif({text("address")}, ''), nullif({text("city")}, ''),
            nullif({text("state")}, ''), nullif({text("postal_code")}, '')] AS stated
    FROM (SELECT versionjson AS line, {_DOCUMENT} FROM stg_business_version)),
days AS (
    SELECT business_id, since::DATE AS valid_from, stated FROM documents
    WHERE business_id IS NOT NULL AND since IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id, since::DATE ORDER BY since DESC, line DESC) = 1),
starts AS (
    FROM days QUALIFY
    stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY business_id ORDER BY valid_from))
SELECT business_id, (row_number() OVER by_day)::INT AS version, stated[1] AS business_name,
       stated[2] AS street, stated[3] AS city, stated[4] AS state, stated[5] AS postal_code,
       valid_from, lead(valid_from) OVER by_day - 1 AS valid_to
FROM starts WINDOW by_day AS (PARTITION BY business_id ORDER BY valid_from)
"""

FACTS_AS_OF_SQL = f"""{WITH_TABLES}
SELECT review_id, f.business_id, date, star, version, business_name, city, state
FROM unmultiplied_facts f LEFT JOIN ({BUSINESS_HISTORY_SQL}) h
  ON h.business_id = f.business_id AND date BETWEEN valid_from AND coalesce(valid_to, date)
"""
