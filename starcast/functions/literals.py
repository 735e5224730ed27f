"""Literals that are sent to the JVM in a single call, regardless of element count."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal, avoiding `F.lit`'s JVM call and expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
