"""Aggregates weighted by `copies`, the number of identical rows that each row represents.

Arguments are SQL expressions, usually just column names. Like their unweighted equivalents, the
aggregates ignore nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count(where: str = "true") -> Column:
    """Return the weighted count of rows matching `where`, or 0 if none match."""
    return F.expr(f"coalesce(sum(copies) FILTER (WHERE {where}), 0)")


def total(value: str, where: str = "true") -> Column:
    """Return the weighted sum of `value`, or null if no matching row has a non-null value."""
    return F.expr(f"sum(({value}) * copies) FILTER (WHERE {where})")


def mean(value: str, where: str = "true") -> Column:
    """Return the weighted mean of `value`, or null if no matching row has a non-null value."""
    non_null_condition = f"({where}) AND ({value}) IS NOT NULL"
    return F.try_divide(total(f"double({value})", where), count(non_null_condition))


def partial_star_aggregates(prefix: str = "", where: str = "true") -> list[Column]:
    """Return the additive aggregates `fact_count`, `star_sum` and `star_count` for later rollup."""
    return [
        count(where).alias(f"{prefix}fact_count"),
        total("double(star)", where).alias(f"{prefix}star_sum"),
        count(f"({where}) AND star IS NOT NULL").alias(f"{prefix}star_count"),
    ]


def mean_star_from_partials(prefix: str = "") -> Column:
    """Compute the mean star rating from the output of `partial_star_aggregates`."""
    return F.expr(f"try_divide(sum({prefix}star_sum), sum({prefix}star_count))")
