"""DuckDB SQL reference implementation of the additive rating model, used by the tests."""

from starcast.plans.sql import WITH_TABLES

_EFFECT_KEYS = {"business": "business_id", "user": "user_id", "band": "band"}
_UPDATE_ORDER = [kind for _ in range(5) for kind in _EFFECT_KEYS]


def _build_update_cte(step: int, kind: str) -> str:
    other_effects = " - ".join(
        f"{other}_effect" for other in _EFFECT_KEYS if other != kind
    )
    return f""",
fit_{step + 1} AS (
    SELECT * REPLACE (sum(surplus - {other_effects}) OVER own / (count(*) OVER own + 5) AS {kind}_effect)
    FROM fit_{step} WINDOW own AS (PARTITION BY {_EFFECT_KEYS[kind]}))"""


_MEMBER_EFFECTS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {key} AS member, count(*) AS review_count,
               min({kind}_effect) AS effect FROM fit_{len(_UPDATE_ORDER)} GROUP BY {key}"""
    for kind, key in _EFFECT_KEYS.items()
)

RATING_EFFECTS_SQL = f"""{WITH_TABLES},
fit_0 AS (
    SELECT business_id, user_id, band, star - avg(star) OVER () AS surplus,
           0::DOUBLE AS business_effect, 0::DOUBLE AS user_effect, 0::DOUBLE AS band_effect
    FROM reviews WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND star IS NOT NULL)
{"".join(_build_update_cte(step, kind) for step, kind in enumerate(_UPDATE_ORDER))}
{_MEMBER_EFFECTS_SQL}
"""
