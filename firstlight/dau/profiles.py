"""Profile table with one row per device, updated incrementally from batches of DAU rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    flatten,
    max_by,
    min_by,
    size,
    sort_array,
    when,
)

from firstlight.dau.rows import deduplicate_device_days
from firstlight.functions.text import null_if_empty
from firstlight.functions.times import day_number, format_day_number
from firstlight.plans.shaping import measure
from firstlight.sources.buckets import BucketedTable
from firstlight.sources.table import unshuffled

STORED_PROFILE_SCHEMA = (
    "mid STRING, days ARRAY<INT>, first_ch STRING, last_vc STRING, last_uid STRING,"
    " last_uid_day INT"
)


class DeviceProfiles:
    """Per-device first and last activity, acquisition channel, latest version and latest account.

    Each profile lists the days already merged, so its size is bounded by the number of calendar
    days regardless of event volume. Listed days are skipped, which makes merges idempotent and
    ignores later duplicates of a device-day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._profiles = BucketedTable(spark, path, STORED_PROFILE_SCHEMA, ("mid",))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of DAU rows written no earlier than those of the previous batch.

        Only devices in the batch are re-aggregated, and only their buckets are rewritten.
        """
        table = self._profiles.table
        devices = measure(self._profiles.with_bucket(batch.select("mid").distinct()))
        bucket_profiles = table.read(table.partitions_of(devices.rows))
        existing = bucket_profiles.join(devices.for_join(), "mid", "left_semi").drop(
            "bucket"
        )
        day = day_number("dt")
        new_device_days = (
            deduplicate_device_days(batch, "ch", "vc", "uid")
            .join(existing.select("mid", "days"), "mid", "left")
            .filter(col("days").isNull() | ~array_contains("days", day))
        )
        one_day_profiles = new_device_days.select(
            "mid",
            array(day).alias("days"),
            col("ch").alias("first_ch"),
            col("vc").alias("last_vc"),
            null_if_empty(col("uid")).alias("last_uid"),
            when(col("uid") != "", day).alias("last_uid_day"),
        )
        merged = (
            existing.unionByName(one_day_profiles)
            .groupBy("mid")
            .agg(
                sort_array(flatten(collect_list("days"))).alias("days"),
                min_by("first_ch", array_min("days")).alias("first_ch"),
                max_by("last_vc", array_max("days")).alias("last_vc"),
                max_by("last_uid", "last_uid_day").alias("last_uid"),
                F.max("last_uid_day").alias("last_uid_day"),
            )
        )
        unchanged = bucket_profiles.join(devices.for_join(), "mid", "left_anti")
        changed = self._profiles.with_bucket(merged).hint("rebalance", "bucket")
        table.rewrite(unchanged.unionByName(changed), layout=unshuffled)
        self._profiles.split_if_full()

    def read(self) -> DataFrame:
        return self._profiles.read().select(
            "mid",
            format_day_number(array_min("days")).alias("first_dt"),
            format_day_number(array_max("days")).alias("last_dt"),
            size("days").cast("bigint").alias("active_days"),
            "first_ch",
            "last_vc",
            "last_uid",
        )
