"""Dimension and measure definitions for the star schema, and OLAP queries built from them."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import weather, weighted
from starcast.functions.weather import DRY_CONDITION, WET_CONDITION

# Any fact column can also be used as a dimension, such as `date`, `star` or `business_id`.
DIMENSIONS: dict[str, Callable[[], Column]] = {
    "year": partial(F.year, "date"),
    "quarter": partial(F.quarter, "date"),
    "month": partial(F.month, "date"),
    "day": partial(F.dayofmonth, "date"),
    "weekday": partial(F.expr, "weekday(date) + 1"),
    "band": weather.band,
    "temperature_band": weather.temperature_band,
    "anomaly": weather.temperature_anomaly,
}


class Measure(NamedTuple):
    """A measure that can be computed directly from facts or by merging partial aggregates.

    Attributes:
        parts: The partial aggregates to compute at the finest grain.
        combine: A SQL template that merges the partial aggregates, referenced as `{0}`, `{1}`, etc.
        grain: Additional grouping columns that the pre-aggregation must retain.
    """

    direct: Callable[[], Column]
    parts: Sequence[Callable[[], Column]]
    combine: str
    grain: tuple[str, ...] = ()


def _count(where: str = "true") -> Measure:
    count = partial(weighted.count, where)
    return Measure(count, [count], "sum({0})")


def _total(column: str) -> Measure:
    total = partial(weighted.total, column)
    return Measure(total, [total], "sum({0})")


def _mean(column: str, where: str = "true") -> Measure:
    total = partial(weighted.total, f"double({column})", where)
    count = partial(weighted.count, f"({where}) AND {column} IS NOT NULL")
    mean = partial(weighted.mean, column, where)
    return Measure(mean, [total, count], "try_divide(sum({0}), sum({1}))")


def _distinct(column: str) -> Measure:
    return Measure(
        partial(F.count_distinct, column), [], f"count(DISTINCT {column})", (column,)
    )


def _date_bound(agg_function: str) -> Measure:
    bound = partial(F.expr, f"{agg_function}(date)")
    return Measure(bound, [bound], f"{agg_function}({{0}})")


MEASURES = {
    "fact_count": _count(),
    "wet_count": _count(WET_CONDITION),
    "dry_count": _count(DRY_CONDITION),
    "low_count": _count("star <= 2"),
    **{f"star_{star}": _count(f"star = {star}") for star in range(1, 6)},
    "star_other": _count("(star BETWEEN 1 AND 5) IS NOT TRUE"),
    "business_count": _distinct("business_id"),
    "day_count": _distinct("date"),
    "avg_star": _mean("star"),
    "wet_avg_star": _mean("star", WET_CONDITION),
    "dry_avg_star": _mean("star", DRY_CONDITION),
    "avg_temperature_max": _mean("temperature_max"),
    "avg_precipitation": _mean("precipitation"),
    "useful_sum": _total("useful"),
    "funny_sum": _total("funny"),
    "cool_sum": _total("cool"),
    "first_day": _date_bound("min"),
    "last_day": _date_bound("max"),
}

SUBTOTALS = ("rollup", "cube")

_QUOTED_TEXT = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""")


def summarize(
    facts: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    where: str | Column | None = None,
    subtotals: str | None = None,
) -> DataFrame:
    """Compute `measures` grouped by the `by` dimensions, with optional filtering and subtotals.

    Args:
        facts: See `starcast.plans.facts`.
        where: A predicate on fact columns and dimensions that defines the slice or dice.
        subtotals: 'rollup' adds a subtotal for each prefix of `by`, 'cube' for each subset.
            Both prepend a `rolled_up` grouping ID with a bit set for each rolled-up dimension,
            where the last dimension in `by` is the least significant bit.
    """
    _validate_names("dimension", by, [*DIMENSIONS, *facts.columns])
    _validate_names("measure", measures, list(MEASURES))
    _validate_names("kind of subtotals", [subtotals] if subtotals else [], SUBTOTALS)
    if not measures:
        raise ValueError("name at least one measure")

    required_dims = (
        DIMENSIONS if where is not None else [name for name in by if name in DIMENSIONS]
    )
    missing_dims = [name for name in required_dims if name not in facts.columns]
    enriched = facts.withColumns({name: DIMENSIONS[name]() for name in missing_dims})
    sliced = enriched if where is None else enriched.filter(where)
    if not subtotals:
        return sliced.groupBy(*by).agg(
            *(MEASURES[name].direct().alias(name) for name in measures)
        )
    return _with_subtotals(sliced, by, measures, subtotals)


def needs_ids(by: Sequence[str], measures: Sequence[str], where: str | None) -> bool:
    """Return whether a query may reference a fact ID column, which the rating summary omits."""
    return "business_count" in measures or _references_column("_id", by, where)


def needs_names(by: Sequence[str], where: str | None) -> bool:
    """Return whether a query uses `business_name`, which requires the business dimension join."""
    return _references_column("business_name", by, where)


def label_rollup_levels(rollup: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Replace a rollup's `rolled_up` with `level`: the finest remaining dimension, or 'total'."""
    levels = F.lit([*reversed(hierarchy), "total"])
    labeled = rollup.withColumn("rolled_up", levels[F.bit_count("rolled_up")])
    return labeled.withColumnRenamed("rolled_up", "level")


def _with_subtotals(
    facts: DataFrame, by: Sequence[str], measures: Sequence[str], subtotals: str
) -> DataFrame:
    """Compute subtotals, pre-aggregating to avoid replicating fact rows for each grouping set."""
    partials = []
    final_aggs = []
    grain = dict.fromkeys(by)
    for name in measures:
        measure = MEASURES[name]
        aliases = [f"{name}_{index}" for index in range(len(measure.parts))]
        partials += [
            build_agg().alias(alias) for build_agg, alias in zip(measure.parts, aliases)
        ]
        final_aggs.append(F.expr(measure.combine.format(*aliases)).alias(name))
        grain |= dict.fromkeys(measure.grain)
    pre_agg = (
        facts.groupBy(*grain).agg(*partials)
        if partials
        else facts.select(*grain).distinct()
    )
    grouped = pre_agg.rollup(*by) if subtotals == "rollup" else pre_agg.cube(*by)
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return grouped.agg(grouping_id, *final_aggs).select("rolled_up", *by, *measures)


def _references_column(name: str, by: Sequence[str], where: str | None) -> bool:
    return name in " ".join([*by, _QUOTED_TEXT.sub("", where or "")]).lower()


def _validate_names(kind: str, names: Sequence[str], allowed: Sequence[str]) -> None:
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed)}"
            )
