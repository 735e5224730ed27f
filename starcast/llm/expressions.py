"""String and array column expressions that run in near-linear time in the length of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`.

    Spark re-evaluates expressions inside a lambda for every array element, and may inline a
    computed column there. Binding the value to a lambda variable prevents this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        num_steps = F.ceil(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(index_range(num_steps), array, scan_step)

    return let(values, scan)


def regex_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the `value` and `end` code point offset of each leftmost, non-overlapping match.

    The pattern must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        offset_deltas = F.zip_with(
            F.slice(F.split(text, pattern, -1), 1, F.size(values)),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        matches = F.zip_with(
            values,
            prefix_sums(offset_deltas),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
