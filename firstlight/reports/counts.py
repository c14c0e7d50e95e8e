"""Aggregations over the DAU table.

The table has one row per device and day, so an hourly count is the number of devices first seen
in that hour. All window functions here run over pre-aggregated counts, such as a day's 24 hours.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    median,
    struct,
    try_element_at,
    when,
)

from firstlight.dau.rows import deduplicate_device_days
from firstlight.functions.payloads import hour_counts
from firstlight.functions.times import HOURS, shift_day
from firstlight.operators.picks import top_per_key

TERM_FIELDS = ("hr", "ar", "ch", "vc", "uid")
TOP_TERMS = 24

BASELINE_DAYS = 7
# An hour is anomalous if its count exceeds factor * baseline + margin, or vice versa.
ANOMALY_FACTOR = 2
ANOMALY_MARGIN = 5


def count_daily_devices(dau_df: DataFrame) -> DataFrame:
    return dau_df.groupBy("index_day").agg(count("*").alias("dau"))


def count_hourly_devices(dau_df: DataFrame) -> DataFrame:
    return dau_df.groupBy("index_day", "hr").agg(count("*").alias("dau"))


def get_hourly_counts_with_day_total(dau_df: DataFrame) -> DataFrame:
    day_total = F.sum("dau").over(Window.partitionBy("index_day"))
    return count_hourly_devices(dau_df).withColumn("day_total", day_total)


def get_hourly_counts_with_previous_day(dau_df: DataFrame) -> DataFrame:
    """Return hourly counts as `today` and the previous day's as `yesterday`, null if missing."""
    day_offset = col("days_later")
    exploded_df = count_hourly_devices(dau_df).withColumn(
        "days_later", explode(lit([0, 1]))
    )
    return exploded_df.groupBy(
        shift_day("index_day", day_offset).alias("index_day"), "hr"
    ).agg(
        F.max(when(day_offset == 0, col("dau"))).alias("today"),
        F.max(when(day_offset == 1, col("dau"))).alias("yesterday"),
    )


def compare_day_over_day(dau_df: DataFrame) -> DataFrame:
    """Compare each stored day's hourly counts and running totals with the previous calendar day."""
    day_window = Window.partitionBy("index_day")
    running_totals = {
        f"{series}_so_far": coalesce(
            F.sum(series).over(day_window.orderBy("hr")), lit(0)
        )
        for series in ("today", "yesterday")
    }
    hourly_df = get_hourly_counts_with_previous_day(dau_df).withColumns(running_totals)
    return (
        hourly_df.withColumn("stored", count("today").over(day_window) > 0)
        .filter("stored")
        .drop("stored")
    )


def get_top_terms(
    dau_df: DataFrame, fields: Sequence[str] = TERM_FIELDS, n: int = TOP_TERMS
) -> DataFrame:
    """Return the `n` most frequent values per day and field, breaking ties by ascending value."""
    terms_df = dau_df.unpivot("index_day", list(fields), "field_name", "term").dropna(
        subset="term"
    )
    counts_df = terms_df.groupBy("index_day", "field_name", "term").agg(
        count("*").alias("doc_count")
    )
    order_by = [desc("doc_count"), "term"]
    return top_per_key(counts_df, ["index_day", "field_name"], order_by, n, "term_no")


def build_dau_cube(dau_df: DataFrame) -> DataFrame:
    """Count devices and accounts per event day for every combination of area, channel and version.

    `rolled_up` is a bitmask of the rolled-up dimensions (area = 4, channel = 2, version = 1),
    which distinguishes subtotal nulls from nulls in the data.

    A cube expands its input eightfold, so rows are pre-aggregated by all three dimensions. Counts
    are additive for accounts seen in a single cell that day. Only the few accounts that span
    multiple cells keep their ID for a distinct count.
    """
    dimensions = ("ar", "ch", "vc")
    devices_df = deduplicate_device_days(dau_df, *dimensions, "uid")
    device_counts_df = devices_df.groupBy("dt", *dimensions).agg(
        count("*").alias("devices")
    )
    accounts = devices_df.filter(col("uid") != "").groupBy("dt", "uid")
    accounts = accounts.agg(collect_set(struct(*dimensions)).alias("cells"))
    multi_cell_uid = when(F.size("cells") > 1, col("uid")).alias("spread_uid")
    account_counts_df = (
        accounts.select("dt", inline("cells"), multi_cell_uid)
        .groupBy("dt", *dimensions, "spread_uid")
        .agg(count_if(col("spread_uid").isNull()).alias("lone_accounts"))
    )
    counts_df = device_counts_df.unionByName(
        account_counts_df, allowMissingColumns=True
    ).fillna(0)
    grouping_sets = [
        ("dt", *subset)
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    cube_df = counts_df.groupingSets(grouping_sets, "dt", *dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("devices").alias("dau"),
        (F.sum("lone_accounts") + count_distinct("spread_uid")).alias("accounts"),
    )
    return cube_df.select("dt", "rolled_up", *dimensions, "dau", "accounts")


def count_devices_by_event_hour(dau_df: DataFrame) -> DataFrame:
    """Count devices by first-seen hour for each event day with data, zero-filling missing hours."""
    counts_df = deduplicate_device_days(dau_df, "hr").groupBy("dt", "hr").count()
    daily_df = counts_df.groupBy("dt").agg(
        hour_counts(col("hr"), col("count")).alias("hours")
    )
    hourly_df = daily_df.withColumn("hr", explode(lit(HOURS)))
    dau = coalesce(try_element_at("hours", col("hr")), lit(0))
    return hourly_df.select("dt", "hr", dau.alias("dau"))


def detect_hourly_anomalies(dau_df: DataFrame) -> DataFrame:
    """Flag hours that deviate sharply from the same hour's median over the previous seven days.

    Using the median prevents a single outage or spike from triggering alerts throughout the
    following week. Days without a full week of history are excluded.
    """
    day_offset = col("days_later")
    dau = col("dau")
    baseline = col("baseline")
    offsets = lit(list(range(BASELINE_DAYS + 1)))
    exploded_df = count_devices_by_event_hour(dau_df).withColumn(
        "days_later", explode(offsets)
    )
    comparison_df = exploded_df.groupBy(
        shift_day("dt", day_offset).alias("dt"), "hr"
    ).agg(
        count("*").alias("days"),
        F.max(when(day_offset == 0, dau)).alias("dau"),
        median(when(day_offset > 0, dau)).cast("bigint").alias("baseline"),
    )
    flag = (
        when(dau > ANOMALY_FACTOR * baseline + ANOMALY_MARGIN, "high")
        .when(baseline > ANOMALY_FACTOR * dau + ANOMALY_MARGIN, "low")
        .otherwise("normal")
    )
    full_history_df = comparison_df.filter(col("days") == BASELINE_DAYS + 1)
    return full_history_df.select("dt", "hr", "dau", "baseline", flag.alias("flag"))
