"""Weather categories shared by all reports, derived from the weather dimension's columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds are in whole millimetres. A day with null precipitation is neither wet nor dry.
WET_CONDITION = "precipitation >= 1"
DRY_CONDITION = "precipitation <= 0"
HEAVY_PRECIPITATION_MM = 10

PRECIPITATION_BANDS = ("dry", "light", "heavy", "unknown")


def band() -> Column:
    """Classify daily precipitation into one of `PRECIPITATION_BANDS`."""
    return F.expr(f"""CASE WHEN precipitation >= {HEAVY_PRECIPITATION_MM} THEN 'heavy'
                 WHEN {WET_CONDITION} THEN 'light'
                 WHEN {DRY_CONDITION} THEN 'dry'
                 ELSE 'unknown' END""")


def temperature_band(degrees: int = 5) -> Column:
    """Round the daily maximum temperature down to a multiple of `degrees`."""
    return F.expr(f"temperature_max - pmod(temperature_max, {degrees:d})")


def temperature_anomaly(degrees: int = 4) -> Column:
    """Classify the daily maximum by whether it is at least `degrees` below or above normal."""
    return F.expr(
        f"""CASE WHEN temperature_max IS NULL OR temperature_normal_max IS NULL THEN 'unknown'
                 WHEN temperature_max <= temperature_normal_max - {degrees:d} THEN 'colder'
                 WHEN temperature_max >= temperature_normal_max + {degrees:d} THEN 'warmer'
                 ELSE 'usual' END"""
    )
