"""DuckDB reference queries for the friend graph, used by the tests."""

from starcast.plans.sql import WITH_TABLES

_WITH_GRAPH = f"""{WITH_TABLES},
members AS (SELECT DISTINCT user_id FROM user_records WHERE user_id IS NOT NULL),
mentions AS (
    SELECT DISTINCT user_id_1 AS user_id, trim(user_id_2, ' ') AS friend_id FROM listed_friends
    WHERE user_id_1 != friend_id AND friend_id IN (SELECT user_id FROM members)),
arcs AS (SELECT * FROM mentions UNION SELECT friend_id, user_id FROM mentions)"""

FRIEND_EDGES_SQL = f"""{_WITH_GRAPH}
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       count(*) = 2 AS mutual
FROM mentions GROUP BY user_a, user_b
"""

FRIEND_COMPONENTS_SQL = f"""{_WITH_GRAPH}
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (
    WITH RECURSIVE reached(user_id, component) USING KEY (user_id) AS (
        SELECT user_id, user_id FROM members
        UNION ALL
        SELECT known.user_id, min(changed.component)
        FROM reached changed
        JOIN arcs USING (user_id)
        JOIN recurring.reached known ON known.user_id = friend_id
        WHERE changed.component < known.component GROUP BY known.user_id)
    SELECT * FROM reached)
"""

_PAGERANK_ITERATION_CTES = "".join(f""",
scores_{iteration + 1} AS (
    SELECT own.user_id, own.link_count,
           0.15 + 0.85 * coalesce(sum(friend.score / friend.link_count), 0) AS score
    FROM scores_0 own
    LEFT JOIN arcs USING (user_id)
    LEFT JOIN scores_{iteration} friend ON friend.user_id = friend_id
    GROUP BY own.user_id, own.link_count)""" for iteration in range(10))
INFLUENCE_SQL = f"""{_WITH_GRAPH},
scores_0 AS (
    SELECT user_id, count(friend_id) AS link_count, 1::DOUBLE AS score
    FROM members LEFT JOIN arcs USING (user_id) GROUP BY user_id){_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_10
"""
