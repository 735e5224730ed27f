"""DuckDB reference queries for testing the reports and analyses with their default parameters."""

from functools import partial

from starcast.olap.queries import FEATURED_BUSINESS
from starcast.plans.sql import BAND, SCALAR_ATTRIBUTES_SQL, WITH_TABLES
from starcast.sources.feeds import FLAG_GROUPS
from starcast.sources.sql import flag, text, timestamp

_WET_AND_DRY_MEANS = """avg(star) FILTER (precipitation >= 1) AS wet_avg_star,
       avg(star) FILTER (precipitation <= 0) AS dry_avg_star"""

BUSINESS_REPORT_SQL = f"""{WITH_TABLES}
SELECT business_name, date, cool, funny, star, useful,
       temperature_min, temperature_max, precipitation
FROM facts JOIN dim_business USING (business_id) WHERE business_id = '{FEATURED_BUSINESS}'
"""

QUARTERLY_ROLLUP_SQL = f"""{WITH_TABLES}
SELECT grouping(year, quarter, band)::INT AS rolled_up, year, quarter, band,
       count(*) AS fact_count, avg(star) AS avg_star, count(*) FILTER (star <= 2) AS low_count,
       sum(useful)::BIGINT AS useful_sum
FROM (SELECT *, quarter(date)::INT AS quarter FROM facts)
GROUP BY ROLLUP (year, quarter, band) HAVING count(*) > 0
"""

RATING_BY_WEATHER_SQL = f"""{WITH_TABLES}
SELECT band, (floor(temperature_max / 5) * 5)::BIGINT AS temperature_band,
       count(*) AS fact_count, avg(star) AS avg_star, sum(useful)::BIGINT AS useful_sum,
       sum(funny)::BIGINT AS funny_sum, sum(cool)::BIGINT AS cool_sum
FROM facts GROUP BY ALL
"""

DATE_DRILLDOWN_SQL = f"""{WITH_TABLES}
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
            WHEN day IS NULL THEN 'month' ELSE 'day' END AS level,
       year, month, day, count(*) AS fact_count, count(*) FILTER (precipitation >= 1) AS wet_count,
       avg(star) AS avg_star, avg(temperature_max) AS avg_temperature_max
FROM (SELECT *, day(date)::INT AS day FROM facts)
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
"""

RATING_CUBE_SQL = f"""{WITH_TABLES}
SELECT grouping(band, year, star)::INT AS rolled_up, band, year, star, count(*) AS fact_count,
       count(DISTINCT business_id) AS business_count, sum(useful)::BIGINT AS useful_sum
FROM facts GROUP BY CUBE (band, year, star) HAVING count(*) > 0
"""

HEAVY_PRECIPITATION_SLICE_SQL = f"""{WITH_TABLES}
SELECT business_id, year, count(*) AS fact_count, count(*) FILTER (star <= 2) AS low_count,
       avg(star) AS avg_star, avg(precipitation) AS avg_precipitation
FROM facts WHERE precipitation >= 10 GROUP BY ALL
"""

SUMMER_DICE_SQL = f"""{WITH_TABLES}
SELECT year, month, star, count(*) AS fact_count, count(DISTINCT business_id) AS business_count,
       sum(useful)::BIGINT AS useful_sum
FROM facts
WHERE year BETWEEN 2016 AND 2020 AND month BETWEEN 6 AND 8
  AND temperature_max >= 25 AND precipitation <= 0
GROUP BY ALL
"""

_STAR_COUNTS = ", ".join(
    f"count(*) FILTER (star = {n}) AS star_{n}" for n in range(1, 6)
)
STARS_BY_ANOMALY_SQL = f"""{WITH_TABLES}
SELECT month,
       CASE WHEN excess <= -4 THEN 'colder' WHEN excess <= 3 THEN 'usual'
            WHEN excess >= 4 THEN 'warmer' ELSE 'unknown' END AS anomaly,
       {_STAR_COUNTS}, count(*) FILTER (star IS NULL OR star < 1 OR star > 5) AS star_other
FROM (SELECT *, temperature_max - temperature_normal_max AS excess FROM facts) GROUP BY ALL
"""

YEARLY_CORRELATIONS_SQL = WITH_TABLES + " UNION ALL ".join(
    f"""
SELECT year, '{measure}' AS measure, count(star + {measure}) AS pair_count,
       nullif(corr(star, {measure}), 'NaN'::DOUBLE) AS correlation
FROM facts GROUP BY year"""
    for measure in ("temperature_min", "temperature_max", "precipitation")
)

WET_SPELL_RATINGS_SQL = f"""{WITH_TABLES},
wet_days AS (SELECT DISTINCT date FROM dim_weather WHERE precipitation >= 1),
first_days AS (SELECT date FROM wet_days WHERE date - 1 NOT IN (SELECT date FROM wet_days)),
spells AS (
    SELECT w.date, min(w.date - f.date) + 1 AS spell_day
    FROM wet_days w JOIN first_days f ON f.date <= w.date GROUP BY ALL)
SELECT coalesce(spell_day, 0)::INT AS spell_day, count(DISTINCT date) AS day_count,
       count(*) AS fact_count, avg(star) AS avg_star
FROM facts LEFT JOIN spells USING (date) GROUP BY ALL
"""

LAGGED_RATINGS_SQL = f"""{WITH_TABLES}
SELECT lag_days, {BAND} AS band, count(*) AS fact_count, count(*) FILTER (star <= 2) AS low_count,
       avg(star) AS avg_star
FROM (SELECT star, lag_days, (SELECT max(precipitation) FROM precipitation_records p
                              WHERE p.date = f.date - lag_days) AS precipitation
      FROM (SELECT date, star, unnest(range(8))::INT AS lag_days FROM facts) f)
GROUP BY ALL
"""

RATING_TREND_SQL = f"""{WITH_TABLES}
SELECT DISTINCT business_id, date, count(*) OVER today AS fact_count,
       avg(star) OVER today AS avg_star, max(precipitation) OVER today AS precipitation,
       count(*) OVER recent AS trailing_count, avg(star) OVER recent AS trailing_avg_star
FROM facts
WINDOW today AS (PARTITION BY business_id, date),
       recent AS (PARTITION BY business_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

RAIN_EFFECT_SQL = f"""{WITH_TABLES},
sides AS (
    SELECT business_id, precipitation >= 1 AS is_wet, count(*) AS n, avg(star) AS mean,
           var_samp(star) AS variance
    FROM facts WHERE star IS NOT NULL GROUP BY ALL)
SELECT business_id, wet.n AS wet_count, dry.n AS dry_count, wet.mean AS wet_avg_star,
       dry.mean AS dry_avg_star, sqrt(wet.variance / wet.n + dry.variance / dry.n) AS standard_error
FROM sides wet JOIN sides dry USING (business_id) WHERE wet.is_wet AND NOT dry.is_wet
"""

TOP_RATED_BUSINESSES_SQL = f"""{WITH_TABLES},
rated AS (
    SELECT band, year, business_id, count(*) AS fact_count, sum(star) / count(*) AS avg_star
    FROM facts WHERE star IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
least_names AS (
    SELECT business_id, min(business_name) AS business_name FROM dim_business GROUP BY ALL)
SELECT band, year,
       row_number() OVER (PARTITION BY band, year
                          ORDER BY avg_star DESC, fact_count DESC, business_id)::INT AS position,
       business_id, business_name, fact_count, avg_star
FROM rated JOIN least_names USING (business_id) QUALIFY position <= 10
"""

RATINGS_BY_PLACE_SQL = f"""{WITH_TABLES},
places AS (
    SELECT business_id, coalesce(nullif({text("state")}, ''), 'unknown') AS state,
           coalesce(nullif({text("city")}, ''), 'unknown') AS city
    FROM business_records
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY state, city) = 1)
SELECT CASE WHEN state IS NULL THEN 'total' WHEN city IS NULL THEN 'state' ELSE 'city' END AS level,
       state, city, count(*) AS fact_count, {_WET_AND_DRY_MEANS}
FROM facts JOIN places USING (business_id) GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

RATINGS_BY_CATEGORY_SQL = f"""{WITH_TABLES}
SELECT name AS category, count(DISTINCT business_id) AS business_count, count(*) AS fact_count,
       count(*) FILTER (precipitation >= 1) AS wet_count,
       count(*) FILTER (precipitation <= 0) AS dry_count, {_WET_AND_DRY_MEANS}
FROM facts JOIN (SELECT DISTINCT * FROM listed_categories WHERE name != '') USING (business_id)
GROUP BY name
"""

RATINGS_BY_ATTRIBUTE_SQL = f"""{WITH_TABLES},
stated AS (
    SELECT business_id, key AS attribute, flag_key, value::VARCHAR AS value FROM group_flags
    UNION
    SELECT business_id, key, NULL, lower(regexp_replace(value, '^u?''(.*)''$', '\\1'))
    FROM attribute_groups WHERE flags IS NULL AND value != 'None')
SELECT attribute, flag_key, value, count(DISTINCT business_id) AS business_count,
       count(*) AS fact_count, count(*) FILTER (precipitation >= 1) AS wet_count,
       count(*) FILTER (precipitation <= 0) AS dry_count, {_WET_AND_DRY_MEANS}
FROM facts JOIN stated USING (business_id) WHERE value IS NOT NULL GROUP BY ALL
"""

_FLAG_STATUS = """CASE WHEN business_id IN (SELECT business_id FROM answers WHERE answer) THEN 'yes'
            WHEN business_id IN (SELECT business_id FROM answers WHERE NOT answer) THEN 'no'
            ELSE 'unknown' END"""

RATINGS_BY_SEATING_SQL = f"""{WITH_TABLES},
answers AS (
    SELECT business_id, {flag("value")} AS answer FROM attributes WHERE key = 'OutdoorSeating')
SELECT seating, band, count(DISTINCT business_id) AS business_count, count(*) AS fact_count,
       avg(star) AS avg_star
FROM (SELECT *, {_FLAG_STATUS} AS seating FROM facts) GROUP BY ALL
"""

RATINGS_BY_DELIVERY_SQL = f"""{WITH_TABLES},
answers AS (SELECT business_id, {flag(text("delivery or takeout"))} AS answer FROM covid_records)
SELECT delivery, if(date < DATE '2020-03-01', 'before', 'during') AS period, band,
       count(DISTINCT business_id) AS business_count, count(*) AS fact_count, avg(star) AS avg_star
FROM (SELECT *, {_FLAG_STATUS} AS delivery FROM facts) GROUP BY ALL
"""

ELITE_RATINGS_SQL = f"""{WITH_TABLES}
SELECT elite, band, count(*) AS review_count, count(DISTINCT user_id) AS user_count,
       avg(star) AS avg_star
FROM (SELECT *, EXISTS (SELECT 1 FROM elite_years e
                        WHERE e.user_id = r.user_id AND e.elite = year(r.date)) AS elite
      FROM reviews r)
GROUP BY ALL
"""

RATING_SHIFT_FROM_BASELINE_SQL = f"""{WITH_TABLES}
SELECT band, count(*) AS review_count, count(DISTINCT user_id) AS user_count,
       avg(star) AS avg_star, avg(usual) AS avg_usual_star
FROM (SELECT *, avg(star) OVER (PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING
                                AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS usual
      FROM reviews WHERE user_id IS NOT NULL AND star IS NOT NULL)
WHERE usual IS NOT NULL GROUP BY band
"""

RATINGS_BY_MENTION_SQL = f"""{WITH_TABLES}
SELECT band,
       list_has_any([lower(word) FOR word IN regexp_extract_all(coalesce(text, ''), '[A-Za-z]+')],
                    ['rain', 'rainy', 'storm']) AS mentions,
       count(*) AS review_count, avg(star) AS avg_star
FROM reviews GROUP BY ALL
"""

CHECKINS_BY_WEEKDAY_SQL = f"""{WITH_TABLES},
busy AS (SELECT date::DATE AS date, count(*) AS n FROM checkin_records GROUP BY ALL),
observed AS (
    SELECT date, max(precipitation) AS precipitation FROM climate_pairs
    WHERE date BETWEEN (SELECT min(date) FROM busy) AND (SELECT max(date) FROM busy) GROUP BY date)
SELECT isodow(date)::INT AS weekday, {BAND} AS band, count(*) AS day_count,
       sum(coalesce(n, 0))::BIGINT AS checkin_count, avg(coalesce(n, 0)) AS checkins_per_day
FROM observed LEFT JOIN busy USING (date) GROUP BY ALL
"""

RAIN_SENSITIVITY_SQL = f"""{WITH_TABLES},
rain AS (
    SELECT date, max(precipitation) >= 1 AS is_wet FROM precipitation_records
    WHERE precipitation IS NOT NULL GROUP BY date),
visited AS (
    SELECT business_id, min(rain.date) AS first_day, max(rain.date) AS last_day,
           count(*) FILTER (is_wet) AS wet_checkins, count(*) FILTER (NOT is_wet) AS dry_checkins
    FROM checkin_records c JOIN rain ON rain.date = c.date::DATE
    WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT business_id, count(*) FILTER (is_wet) AS wet_days, count(*) FILTER (NOT is_wet) AS dry_days,
       wet_checkins, dry_checkins,
       wet_checkins * dry_days / nullif(dry_checkins * wet_days, 0) AS wet_to_dry_ratio
FROM visited JOIN rain ON date BETWEEN first_day AND last_day
GROUP BY business_id, wet_checkins, dry_checkins
"""

CHECKINS_WITHIN_HOURS_SQL = f"""{WITH_TABLES},
spans AS (
    SELECT * FROM opening_hours
    WHERE opens IS NOT NULL AND closes IS NOT NULL AND day_of_the_week IN
          ('MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY')),
marked AS (
    SELECT business_id,
           EXISTS (SELECT 1 FROM spans s WHERE s.business_id = c.business_id) AS has_hours,
           EXISTS (SELECT 1 FROM spans s WHERE s.business_id = c.business_id AND (
               (day_of_the_week = upper(dayname(date)) AND date::TIME >= opens
                AND (closes <= opens OR date::TIME < closes))
               OR (day_of_the_week = upper(dayname(date::DATE - 1))
                   AND closes <= opens AND date::TIME < closes))) AS is_open
    FROM checkin_records c WHERE business_id IS NOT NULL)
SELECT business_id, count(*) AS checkin_count, count(*) FILTER (is_open) AS open_count, has_hours
FROM marked GROUP BY ALL
"""

MONTHLY_ACTIVITY_SQL = f"""{WITH_TABLES},
activity AS (
    SELECT business_id, date_trunc('month', date)::DATE AS month, kind
    FROM (SELECT business_id, date, 'review' AS kind FROM review_records
          UNION ALL SELECT business_id, date, 'tip' FROM tip_records
          UNION ALL SELECT business_id, date, 'checkin' FROM checkin_records)
    WHERE business_id IS NOT NULL AND date IS NOT NULL),
wet AS (
    SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT date) AS wet_days
    FROM precipitation_records WHERE precipitation >= 1 GROUP BY ALL)
SELECT business_id, month, count(*) FILTER (kind = 'review') AS review_count,
       count(*) FILTER (kind = 'tip') AS tip_count,
       count(*) FILTER (kind = 'checkin') AS checkin_count, coalesce(wet_days, 0) AS wet_days
FROM activity LEFT JOIN wet USING (month) GROUP BY ALL
"""

EXACT_DISTINCT_COUNTS_SQL = f"""{WITH_TABLES}
SELECT year, coalesce(band, 'all') AS band, count(*) AS review_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT business_id) AS business_count
FROM (SELECT *, year(date)::INT AS year FROM reviews) GROUP BY year, ROLLUP (band)
"""

TEXT_LENGTH_QUANTILES_SQL = WITH_TABLES + " UNION ALL ".join(f"""
SELECT band, {percent} AS percent, count(*) AS review_count,
       list_sort(list(length(text)))[(count(*) * {percent} + 99) // 100] AS text_length
FROM reviews WHERE text IS NOT NULL GROUP BY band""" for percent in (25, 50, 90, 99))

BUSIEST_BUSINESSES_SQL = f"""{WITH_TABLES}
SELECT business_id, count(*) AS checkin_estimate, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM checkin_records WHERE business_id IS NOT NULL
GROUP BY business_id QUALIFY checkin_estimate * 500 >= total_count
"""

RATINGS_BY_NAME_SQL = f"""{WITH_TABLES}
SELECT business_name, band, count(*) AS fact_count, avg(star) AS avg_star,
       sum(useful)::BIGINT AS useful_sum
FROM facts JOIN dim_business USING (business_id) GROUP BY ALL
"""

_MEMBERS = f"""(SELECT user_id, min({timestamp(text("member_since"))}) AS member_since
               FROM user_records WHERE user_id IS NOT NULL GROUP BY user_id)"""

COHORT_RATINGS_SQL = f"""{WITH_TABLES}
SELECT year(member_since)::INT AS cohort, year, count(*) AS fact_count,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (precipitation >= 1) AS wet_count,
       avg(star) AS avg_star
FROM facts
JOIN (SELECT review_id, min(user_id) AS user_id FROM reviews GROUP BY review_id) USING (review_id)
LEFT JOIN {_MEMBERS} USING (user_id)
GROUP BY ALL
"""


def _correlated_subquery(
    key: str, aggregate: str, rows: str, condition: str = "true"
) -> str:
    return (
        f"(SELECT {aggregate} FROM {rows} x WHERE x.{key} = m.{key} AND ({condition}))"
    )


_of_business = partial(_correlated_subquery, "business_id")
_of_user = partial(_correlated_subquery, "user_id")
_IS_FEATURE = " OR ".join(
    f"value AND key = '{group}' AND flag_key IN {keys}"
    for group, keys in FLAG_GROUPS.items()
)

BUSINESS_MART_SQL = f"""{WITH_TABLES},
offers AS (SELECT business_id, {flag(text("delivery or takeout"))} AS offered FROM covid_records),
open_days AS (FROM opening_hours WHERE opens IS NOT NULL AND closes IS NOT NULL),
features AS (SELECT business_id, flag_key AS name FROM group_flags WHERE {_IS_FEATURE})
SELECT m.*,
       {_of_business("string_agg(DISTINCT name, ',' ORDER BY name)", "listed_categories")}
           AS categories,
       {_of_business("string_agg(DISTINCT name, ',' ORDER BY name)", "features")} AS features,
       outdoor_seating, restaurants_price_range,
       {_of_business("count(DISTINCT day_of_the_week)", "open_days")} AS open_day_count,
       {_of_business("max(offered)", "offers")} AS delivery_or_take_out,
       {_of_business("count(*)", "reviews")} AS review_count,
       {_of_business("count(*)", "tip_records")} AS tip_count,
       {_of_business("count(*)", "checkins")} AS checkin_count,
       {_of_business("avg(star)", "reviews")} AS avg_star,
       {_of_business("avg(star)", "reviews", "precipitation >= 1")} AS wet_avg_star,
       {_of_business("count(*)", "checkins", "precipitation >= 1")} AS wet_checkin_count
FROM (SELECT business_id, min(name) AS name, min(nullif({text("city")}, '')) AS city
      FROM business_records WHERE business_id IS NOT NULL GROUP BY business_id) m
LEFT JOIN ({SCALAR_ATTRIBUTES_SQL}) USING (business_id)
"""

REVIEWER_MART_SQL = f"""{WITH_TABLES},
visits AS (SELECT user_id, business_id, date FROM reviews
           UNION ALL SELECT user_id, business_id, date FROM tip_records),
friends AS (SELECT DISTINCT user_id_1 AS user_id, trim(user_id_2, ' ') AS friend_id
            FROM listed_friends
            WHERE friend_id != user_id_1 AND friend_id IN (SELECT u.user_id FROM user_records u)),
friend_stars AS (SELECT f.user_id, star FROM friends f JOIN reviews r ON r.user_id = f.friend_id)
SELECT m.*,
       {_of_user("count(DISTINCT elite)", "elite_years")} AS elite_year_count,
       {_of_user("count(*)", "reviews")} AS review_count,
       {_of_user("count(*)", "tip_records")} AS tip_count,
       {_of_user("count(DISTINCT business_id)", "visits")} AS business_count,
       {_of_user("max(date)", "visits")} AS last_active,
       {_of_user("avg(star)", "reviews")} AS avg_star,
       {_of_user("avg(star)", "reviews", "precipitation >= 1")} AS wet_avg_star,
       {_of_user("count(*)", "friends")} AS friend_count,
       {_of_user("avg(star)", "friend_stars")} AS friend_avg_star
FROM {_MEMBERS} m
"""
