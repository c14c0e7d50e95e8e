"""Approximate distinct device counts using bounded-size sketches that merge losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from firstlight.engagement.activity import MONTH_DAYS, WEEK_DAYS
from firstlight.functions.times import shift_day
from firstlight.operators.ordered import number_rows
from firstlight.sources.table import Table

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8%.
HLL_LG_K = 14
# Theta sketches keep 2^16 hashes, so an intersection's standard error is below 0.4% of the union.
THETA_LG_K = 16


def device_sketch() -> Column:
    """Aggregate `mid` into an HLL sketch, hashing it first because sketches skip empty strings."""
    return hll_sketch_agg(xxhash64("mid"), HLL_LG_K).alias("sketch")


class AreaSummaries:
    """A table with one HLL sketch of device IDs per event date and area."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "dt STRING, ar STRING, sketch BINARY", "dt")

    def refresh(self, dau_df: DataFrame) -> None:
        """Rebuild the sketches for the dates in `dau_df`, which must contain all their rows."""
        self.table.overwrite(dau_df.groupBy("dt", "ar").agg(device_sketch()))

    def rolling_actives(self) -> DataFrame:
        """Estimate DAU, WAU and MAU per date and area using only the stored sketches."""
        age = col("age")

        def estimate_active_devices(days: int) -> Column:
            return hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch"))))

        exploded_df = self.table.read().withColumn(
            "age", explode(lit(list(range(MONTH_DAYS))))
        )
        rolling_df = exploded_df.groupBy(shift_day("dt", age).alias("dt"), "ar").agg(
            estimate_active_devices(1).alias("dau"),
            estimate_active_devices(WEEK_DAYS).alias("wau"),
            estimate_active_devices(MONTH_DAYS).alias("mau"),
        )
        return rolling_df.filter(col("dau") > 0)


def estimate_channel_overlap(dau_df: DataFrame) -> DataFrame:
    """Estimate the device count of the union and intersection of each pair of channels.

    Rows are first aggregated to one sketch per channel, so the self-join emits one row per pair.
    """
    sketch = theta_sketch_agg(xxhash64("mid"), THETA_LG_K).alias("sketch")
    sketches_df = dau_df.filter(col("ch").isNotNull()).groupBy("ch").agg(sketch)
    numbered_df = number_rows(sketches_df, [], ["ch"], "number")
    left_df = numbered_df.toDF("ch_a", "sketch_a", "number")
    preceding_number = explode(sequence(lit(1), col("number") - 1))
    right_df = numbered_df.filter("number > 1").withColumn("number", preceding_number)
    pairs_df = left_df.join(right_df.toDF("ch_b", "sketch_b", "number"), "number")
    union_sketch = theta_union("sketch_a", "sketch_b", THETA_LG_K)
    intersection_sketch = theta_intersection("sketch_a", "sketch_b")
    return pairs_df.select(
        "ch_a",
        "ch_b",
        theta_sketch_estimate(union_sketch).alias("either_devices"),
        theta_sketch_estimate(intersection_sketch).alias("both_devices"),
    )
