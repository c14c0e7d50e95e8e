"""Device engagement metrics by event day.

Each device is first aggregated to a sorted array of its active days. The arrays hold at most one
entry per calendar day and are built map-side, so devices with many rows do not cause skew.
After that single shuffle, no metric needs a self-join or a distinct count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from firstlight.functions.times import day_number, format_day_number

WEEK_DAYS = 7
MONTH_DAYS = 30


def collect_active_days(dau_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per device with `days`, its ascending day numbers, and any `extra_aggs`."""
    days = sort_array(collect_set(day_number("dt")))
    return dau_df.groupBy("mid").agg(days.alias("days"), *extra_aggs)


def get_adjacent_active_days(dau_df: DataFrame) -> DataFrame:
    """Return each active `day` of each device with its `previous` and `next` one, or null."""
    days_df = collect_active_days(dau_df).select(
        "days", posexplode("days").alias("place", "day")
    )
    return days_df.select(
        "day",
        get("days", col("place") - 1).alias("previous"),
        get("days", col("place") + 1).alias("next"),
    )


def rolling_actives(dau_df: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each day with activity.

    Each visit is forward-filled until the device's next visit. On any day only a device's latest
    visit is present, so counting recent visits counts distinct devices.
    """
    age, device_count = col("age"), col("count")
    span_days = least(col("next") - col("day"), lit(MONTH_DAYS)).alias("standing")
    spans_df = get_adjacent_active_days(dau_df).groupBy("day", span_days).count()
    filled_df = spans_df.withColumn(
        "age", explode(sequence(lit(0), col("standing") - 1))
    )
    actives_df = filled_df.groupBy(format_day_number(col("day") + age).alias("dt")).agg(
        F.sum(when(age == 0, device_count)).alias("dau"),
        F.sum(when(age < WEEK_DAYS, device_count)).alias("wau"),
        F.sum(device_count).alias("mau"),
    )
    return actives_df.filter(col("dau") > 0).withColumn(
        "stickiness", col("dau") / col("mau")
    )


def compute_growth_accounting(dau_df: DataFrame) -> DataFrame:
    """Split each day's active devices into new, retained and revived, and count lapsed devices."""
    day = col("day")
    previous_day = col("previous")
    status = when(previous_day.isNull(), "new_devices").when(
        previous_day == day - 1, "retained"
    )
    lapsed_status = when(~col("next").eqNullSafe(day + 1), "lapsed")
    transitions_df = get_adjacent_active_days(dau_df).select(
        stack(lit(2), day, status.otherwise("revived"), day + 1, lapsed_status).alias(
            "day", "kind"
        )
    )
    statuses = ("new_devices", "retained", "revived", "lapsed")
    counts_df = transitions_df.groupBy("day").agg(
        count_if(col("kind") != "lapsed").alias("dau"),
        *(count_if(col("kind") == name).alias(name) for name in statuses),
    )
    return counts_df.filter(col("dau") > 0).select(
        format_day_number("day").alias("dt"), "dau", *statuses
    )


def compute_retention(dau_df: DataFrame) -> DataFrame:
    """Count the devices active `day_no` days after their first day, by cohort day and channel."""
    first_channel = min_by("ch", struct("dt", "index_day")).alias("ch")
    activity_df = collect_active_days(dau_df, first_channel).select(
        array_min("days").alias("first_day"), "ch", explode("days").alias("day")
    )
    day_no = (col("day") - col("first_day")).alias("day_no")
    counts_df = activity_df.groupBy("first_day", "ch", day_no).agg(
        count("*").alias("active")
    )
    # The whole cohort is active on its first day, so the maximum count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("first_day", "ch"))
    return counts_df.select(
        format_day_number("first_day").alias("cohort_dt"),
        "ch",
        "day_no",
        cohort_size.alias("cohort_size"),
        "active",
    ).withColumn("rate", col("active") / col("cohort_size"))


def compute_streaks(dau_df: DataFrame) -> DataFrame:
    """Return each device's streaks of consecutive active days and the gap before each."""
    starts = array_except("days", transform("days", lambda day: day + 1))
    ends = array_except("days", transform("days", lambda day: day - 1))
    bounds_df = collect_active_days(dau_df).select(
        "mid", starts.alias("firsts"), ends.alias("lasts")
    )
    streaks_df = bounds_df.select(
        "mid", "lasts", posexplode_outer("firsts").alias("run", "first")
    )
    start_day = col("first")
    end_day = get("lasts", col("run"))
    return streaks_df.select(
        "mid",
        format_day_number(start_day).alias("from_dt"),
        format_day_number(end_day).alias("to_dt"),
        (end_day - start_day + 1).alias("streak_days"),
        (start_day - get("lasts", col("run") - 1) - 1).alias("pause_days"),
    )
