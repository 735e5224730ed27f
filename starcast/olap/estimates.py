"""Fast profiling of very large tables: distinct counts, quantiles, heavy hitters and samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.scratch import materialize_with_totals

# Each HyperLogLog sketch has 2**14 registers (8 KB), giving a standard error below 1%.
_SKETCH_BITS = 14

PERCENTS = (25, 50, 90, 99)
# Inverse sampling rate per precipitation band: a weight of N samples one in N reviews.
SAMPLE_WEIGHTS = {"dry": 20, "light": 10, "heavy": 2, "unknown": 2}


def approx_distinct_users_and_businesses(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users and businesses by year and band, with yearly totals as band 'all'.

    Only HyperLogLog sketches are shuffled. Yearly totals use the union of the per-band sketches.
    """
    sketches = reviews.groupBy(F.year("date").alias("year"), "band").agg(
        F.count("*").alias("review_count"),
        _hll_sketch("user_id").alias("users"),
        _hll_sketch("business_id").alias("businesses"),
    )
    return (
        sketches.withColumn("band", F.expr("explode(array(band, 'all'))"))
        .groupBy("year", "band")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("businesses")).alias(
                "business_estimate"
            ),
        )
    )


def text_length_quantiles(
    reviews: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute nearest-rank percentiles of review text length for each band.

    Lengths have low cardinality, so an exact histogram is as compact as a quantile sketch.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(
            f"percents must lie above 0 and at most at 100, got {percents}"
        )
    band_window = Window.partitionBy("band")
    return (
        reviews.filter("text IS NOT NULL")
        .groupBy("band", F.expr("bigint(length(text)) AS text_length"))
        .count()
        .withColumns(
            {
                "review_count": F.sum("count").over(band_window),
                "covered": F.sum("count").over(band_window.orderBy("text_length")),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter("covered * 100 >= review_count * percent")
        .groupBy("band", "percent", "review_count")
        .agg(F.min("text_length").alias("text_length"))
    )


def busiest_businesses(checkins: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return businesses that account for at least `1 / share_denominator` of all check-ins.

    Check-ins are clustered by business, so map-side aggregation makes exact counts cheaper than
    a sketch. `checkin_estimate` is therefore exact.
    """
    counts = checkins.filter("business_id IS NOT NULL").groupBy("business_id").count()
    counts, totals = materialize_with_totals(
        counts, "checkins", F.sum("count").alias("checkins")
    )
    total_count = F.lit(totals["checkins"]).cast("bigint")
    return counts.filter(F.col("count") * share_denominator >= total_count).select(
        "business_id",
        F.col("count").alias("checkin_estimate"),
        total_count.alias("total_count"),
    )


def stratified_sample(
    reviews: DataFrame,
    key_columns: Sequence[str],
    weights: Mapping[str, int] = SAMPLE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Add each band's `weight` as a column and sample rows with probability `1 / weight`.

    Sampling hashes the seed and `key_columns`, which must distinguish even duplicate rows.
    It requires no shuffle and is independent of input partitioning.
    """
    weight_map = F.create_map(
        *(F.lit(item) for entry in weights.items() for item in entry)
    )
    weighted = reviews.withColumn("weight", weight_map[F.col("band")].cast("bigint"))
    return weighted.filter(
        F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.col("weight")) == 0
    )


def _hll_sketch(id_column: str) -> Column:
    # Prefix each ID because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(F.concat(F.lit("#"), id_column), _SKETCH_BITS)
