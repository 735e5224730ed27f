"""DuckDB reference queries for testing streaming job output after all input is processed."""

from starcast.plans.sql import WITH_TABLES

REVIEW_WEATHER_SQL = f"""{WITH_TABLES}
SELECT review_id, business_id, user_id, date, star, temperature_min, temperature_max, precipitation
FROM reviews
"""

UNIQUE_REVIEWS_SQL = f"""{WITH_TABLES}
SELECT DISTINCT review_id, business_id, date, star, text
FROM review_records WHERE review_id IS NOT NULL AND date IS NOT NULL
"""

DAILY_RATING_SQL = f"""{WITH_TABLES}
SELECT *,
       (SELECT max(max) FROM temperature_records WHERE date = d.date) AS temperature_max,
       (SELECT max(precipitation) FROM precipitation_records WHERE date = d.date) AS precipitation
FROM (SELECT date::DATE AS date, count(*) AS review_count, avg(star) AS avg_star
      FROM review_records WHERE date IS NOT NULL GROUP BY ALL) d
"""

HOURLY_CHECKINS_SQL = f"""{WITH_TABLES}
SELECT *, (SELECT max(precipitation) FROM precipitation_records
           WHERE date = hour_start::DATE) AS precipitation
FROM (SELECT date_trunc('hour', date) AS hour_start, count(*) AS checkin_count
      FROM checkin_records GROUP BY ALL)
"""
