"""DAU forecasts: hourly counts for upcoming days, and end-of-day projections as of noon.

Both use medians over the last four weeks, which makes them robust to outages, spikes and event
dates that are years off because of device clock skew.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    median,
    pmod,
    try_divide,
    when,
)

from firstlight.dau.rows import deduplicate_device_days
from firstlight.engagement.activity import WEEK_DAYS
from firstlight.functions.times import HOURS, day_number, shift_day
from firstlight.plans.shaping import stage
from firstlight.reports.counts import count_devices_by_event_hour
from firstlight.sources.datasets import create_small_dataframe

HISTORY_DAYS = 28
NOON = "12"
# With no history, assume the count after noon equals the morning count.
DEFAULT_PM_TO_AM_RATIO = 1.0
# Morning device count at which the ratio estimate and the weekday baseline get equal weight.
EQUAL_WEIGHT_MORNING_COUNT = 100


def forecast_hourly_dau(
    dau_df: DataFrame, cutoff: date, horizon_days: int = WEEK_DAYS
) -> DataFrame:
    """Forecast first-seen devices per hour for the next `horizon_days`, using data as of `cutoff`.

    Each daily total is the median of past totals for the same weekday, each extrapolated at the
    median weekly growth rate. It is then distributed across hours by their median daily share.
    """
    in_lookback = col("dt").between(
        str(cutoff - timedelta(HISTORY_DAYS - 1)), str(cutoff)
    )
    hourly = stage(
        count_devices_by_event_hour(
            dau_df.filter((col("index_day") <= str(cutoff)) & in_lookback)
        )
    )
    daily_totals = hourly.groupBy(day_number("dt").alias("day")).agg(
        F.sum("dau").alias("total")
    )
    daily_totals = daily_totals.withColumn("weekday", pmod("day", lit(WEEK_DAYS)))

    target_dates = _build_date_range(
        dau_df.sparkSession, cutoff + timedelta(1), cutoff + timedelta(horizon_days)
    )
    target_dates = target_dates.withColumn(
        "weekday", pmod(day_number("dt"), lit(WEEK_DAYS))
    )
    weeks_ahead = (day_number("dt") - col("day")) / WEEK_DAYS
    extrapolated = col("total") * F.pow(
        lit(_estimate_weekly_growth(daily_totals)), weeks_ahead
    )
    levels = target_dates.join(daily_totals, "weekday", "left").groupBy("dt")
    levels = levels.agg(median(extrapolated).alias("level"))

    grid = levels.withColumn("hr", explode(lit(HOURS))).join(
        _median_hourly_shares(hourly), "hr", "left"
    )
    share = try_divide("share", F.sum("share").over(Window.partitionBy("dt")))
    forecast = coalesce("level", lit(0.0)) * coalesce(share, lit(1 / len(HOURS)))
    return grid.select("dt", "hr", forecast.alias("forecast"))


def project_daily_totals(
    dau_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Project each day's DAU from its morning count and the history stored before that day.

    Blends two estimates for the rest of the day: the morning count times the median PM-to-AM ratio
    of previous days, and the average for the same weekday. Low morning counts are noisy, so the
    lower the count, the more weight the weekday baseline gets.
    """
    in_range = col("dt").between(
        str(start_date - timedelta(HISTORY_DAYS)), str(end_date)
    )
    is_morning = (col("index_day") == col("dt")) & (col("hr") < NOON)
    counts = deduplicate_device_days(dau_df.filter(in_range), "hr").groupBy(
        "dt", "index_day"
    )
    counts = counts.agg(
        count("*").alias("total"), count_if(is_morning).alias("morning")
    )

    lag_days = col("age")
    exploded = counts.withColumn("age", explode(lit(list(range(HISTORY_DAYS + 1)))))
    lagged = exploded.withColumn("dt", shift_day("dt", lag_days))
    history = lagged.groupBy("dt", "age").agg(
        F.sum("morning").alias("morning"),
        F.sum(when(col("index_day") < col("dt"), col("total"))).alias("known_total"),
    )
    pm_count = col("known_total") - col("morning")
    daily_stats = history.groupBy("dt").agg(
        F.max(when(lag_days == 0, col("morning"))).alias("morning_dau"),
        median(when(lag_days > 0, try_divide(pm_count, "morning"))).alias("ratio"),
        avg(when(lag_days.isin(WEEK_DAYS, 2 * WEEK_DAYS), pm_count)).alias(
            "usual_rest"
        ),
    )
    target_dates = _build_date_range(dau_df.sparkSession, start_date, end_date).join(
        daily_stats, "dt", "left"
    )
    filled = target_dates.fillna({"morning_dau": 0, "ratio": DEFAULT_PM_TO_AM_RATIO})

    am_count = col("morning_dau")
    ratio_estimate = am_count * col("ratio")
    weight = am_count / (am_count + EQUAL_WEIGHT_MORNING_COUNT)
    pm_estimate = weight * ratio_estimate + (1 - weight) * coalesce(
        "usual_rest", ratio_estimate
    )
    return filled.select(
        "dt", "morning_dau", (am_count + pm_estimate).alias("projected_dau")
    )


def _build_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return create_small_dataframe(spark, [(str(day),) for day in days], "dt STRING")


def _estimate_weekly_growth(daily_totals: DataFrame) -> float:
    prev_week = (
        Window.partitionBy("weekday")
        .orderBy("day")
        .rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    ratios = daily_totals.select(
        (col("total") / F.max("total").over(prev_week)).alias("ratio")
    )
    return ratios.select(median("ratio")).first()[0] or 1.0


def _median_hourly_shares(hourly: DataFrame) -> DataFrame:
    shares = hourly.withColumn(
        "share", col("dau") / F.sum("dau").over(Window.partitionBy("dt"))
    )
    return shares.groupBy("hr").agg(median("share").alias("share"))
