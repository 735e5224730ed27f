"""An additive model of star ratings: the global mean plus business, user and weather effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.weather import PRECIPITATION_BANDS
from starcast.operators.joins import RepeatedLookup
from starcast.operators.reshape import literal_rows, union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)

ITERATIONS = 5
SHRINKAGE = 5


def fit_effects(
    reviews: DataFrame, iterations: int = ITERATIONS, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Estimate each `kind` of effect by backfitting, controlling for the other two.

    Each iteration updates businesses, then users, then precipitation bands. A `member`'s effect
    is the sum of its partial residuals divided by its `review_count` plus `shrinkage`, which
    shrinks members with few reviews towards 0.

    Business and user effects stay in tables. The four band effects are literals, computed from
    totals collected while writing the user effects, so they need no extra pass over the data.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    ratings, band_counts = _centre_ratings(reviews)
    band_effects = [0.0] * len(PRECIPITATION_BANDS)
    residual_aggregates = [
        F.expr(f"coalesce(sum({band}), 0) AS {band}") for band in PRECIPITATION_BANDS
    ]
    residuals = ratings
    with (
        scratch_scope() as materialize_result,
        RepeatedLookup(ratings, "business_id") as by_business,
        RepeatedLookup(ratings, "user_id") as by_user,
    ):
        for iteration in range(1, iterations + 1):
            business_effects = _refit_effects(
                residuals, "business_id", band_effects, shrinkage
            )
            materialize_fn = (
                materialize_result if iteration == iterations else materialize
            )
            business_effects = materialize_fn(
                business_effects.drop(*PRECIPITATION_BANDS), "business-effects"
            )
            user_effects = _refit_effects(
                _subtract_effects(by_business, business_effects),
                "user_id",
                band_effects,
                shrinkage,
            )
            user_effects, residual_sums = materialize_with_totals(
                user_effects, "user-effects", *residual_aggregates
            )
            band_effects = [
                residual_sums[band] / (count + shrinkage) if count else 0.0
                for band, count in band_counts.items()
            ]
            if iteration < iterations:
                residuals = _subtract_effects(by_user, user_effects)
        user_effects = materialize_result(
            user_effects.drop(*PRECIPITATION_BANDS), "user-effects"
        )

    band_rows = [
        {"kind": "band", "member": band, "review_count": count, "effect": effect}
        for (band, count), effect in zip(band_counts.items(), band_effects)
        if count
    ]
    schema = "kind string, member string, review_count bigint, effect double"
    member_effects = (
        effects.selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS member", "review_count", "effect"
        )
        for kind, effects in (("business", business_effects), ("user", user_effects))
    )
    return union_all(
        [*member_effects, literal_rows(reviews.sparkSession, band_rows, schema)]
    )


def _centre_ratings(reviews: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the reviews without nulls; return them mean-centred, with the count per band.

    `surplus` is the rating minus the mean rating, and `band` is an index into
    `PRECIPITATION_BANDS`.
    """
    band_index = (
        F.array_position(F.lit(list(PRECIPITATION_BANDS)), F.col("band")) - 1
    ).cast("int")
    ratings, totals = materialize_with_totals(
        reviews.select(
            "business_id", "user_id", band_index.alias("band"), "star"
        ).dropna(),
        "stars",
        F.expr("coalesce(avg(star), 0) AS mean"),
        *(
            F.expr(f"count_if(band = {index}) AS {band}")
            for index, band in enumerate(PRECIPITATION_BANDS)
        ),
    )
    centred = ratings.withColumn("surplus", F.col("star") - totals["mean"]).drop("star")
    return centred, {band: totals[band] for band in PRECIPITATION_BANDS}


def _subtract_effects(ratings: RepeatedLookup, effects: DataFrame) -> DataFrame:
    """Subtract one kind of effect from each rating's `surplus`."""
    joined = ratings.join(effects.drop("review_count", *PRECIPITATION_BANDS))
    return joined.selectExpr(
        "business_id", "user_id", "band", "surplus - effect AS surplus"
    )


def _refit_effects(
    residuals: DataFrame, key: str, band_effects: list[float], shrinkage: float
) -> DataFrame:
    """Re-estimate the effect per `key` from ratings with the other kind's effects subtracted.

    One extra column per band holds its residual sum after removing business and user effects.
    """
    band_effect = f"array({', '.join(f'{value!r}D' for value in band_effects)})[band]"
    effect = f"sum(surplus - {band_effect}) / (count(*) + {shrinkage})"
    residual_sums = (
        f"sum(if(band = {index}, surplus, 0)) - count_if(band = {index}) * ({effect}) AS {band}"
        for index, band in enumerate(PRECIPITATION_BANDS)
    )
    aggregates = ("count(*) AS review_count", f"{effect} AS effect", *residual_sums)
    return residuals.groupBy(key).agg(*map(F.expr, aggregates))
