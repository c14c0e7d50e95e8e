"""The two dashboard reports: the daily total, and hourly counts compared with the previous day.

Requests are processed as a batch. The table is aggregated once to one row per day and joined to
the requests, so the cost does not depend on how often a day is requested.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from firstlight.dau.rows import dau_table
from firstlight.functions import payloads
from firstlight.functions.times import parse_day, shift_day, valid_day_or_null
from firstlight.plans.shaping import broadcast_if_small
from firstlight.reports.counts import (
    count_daily_devices,
    get_hourly_counts_with_previous_day,
)
from firstlight.sources.datasets import create_small_dataframe

TOTAL_ENDPOINT = "realtime-total"
HOURLY_ENDPOINT = "realtime-hour"


def validate_report_dates(requests_df: DataFrame) -> DataFrame:
    """Add `status` to each request, plus `index_day` and `previous_day` for valid dates."""
    parsed_df = requests_df.withColumn(
        "index_day", valid_day_or_null(col("report_date"))
    )
    status = when(col("index_day").isNull(), "bad_date").otherwise("ok")
    return parsed_df.withColumns(
        {"status": status, "previous_day": shift_day("index_day", -1)}
    )


def build_total_responses(
    requests_df: DataFrame,
    dau_df: DataFrame,
    label_id: str = payloads.TOTAL_ID,
    label_name: str = payloads.TOTAL_NAME,
) -> DataFrame:
    """Return the DAU total for each request. An invalid date fails only its own request."""
    totals_df = broadcast_if_small(count_daily_devices(dau_df))
    is_ok = col("status") == "ok"
    dau = coalesce("dau", lit(0))
    return (
        validate_report_dates(requests_df)
        .join(totals_df, "index_day", "left")
        .select(
            "report_id",
            "status",
            when(is_ok, dau).alias("dau"),
            when(is_ok, payloads.total_payload(dau, label_id, label_name)).alias(
                "payload"
            ),
        )
    )


def build_hourly_responses(requests_df: DataFrame, dau_df: DataFrame) -> DataFrame:
    """Return the hourly counts of the requested day and the previous day for each request."""
    hourly_df = broadcast_if_small(_build_hourly_count_maps(dau_df))
    count_maps = (
        coalesce(day, payloads.empty_hour_counts()) for day in ("yesterday", "today")
    )
    payload = when(col("status") == "ok", payloads.hour_payload(*count_maps))
    joined_df = validate_report_dates(requests_df).join(hourly_df, "index_day", "left")
    return joined_df.select(
        "report_id", "status", "previous_day", payload.alias("payload")
    )


def build_daily_reports(dau_df: DataFrame) -> DataFrame:
    """Build the total and hourly reports for every day with data, in a single scan."""
    daily_df = _build_hourly_count_maps(dau_df).filter(col("dau").isNotNull())
    return daily_df.select(
        "index_day",
        "dau",
        payloads.total_payload(col("dau")).alias("total_payload"),
        payloads.hour_payload(col("yesterday"), col("today")).alias("hour_payload"),
    )


def read_total_report(
    spark: SparkSession,
    table_path: str,
    dates: Sequence[str | None],
    label_id: str = payloads.TOTAL_ID,
    label_name: str = payloads.TOTAL_NAME,
) -> DataFrame:
    """Return the DAU total for each of `dates`, reading only those days' partitions."""
    dau_df = dau_table(spark, table_path).read(_get_required_days(dates, days_back=[0]))
    return build_total_responses(
        _dates_to_requests(spark, dates), dau_df, label_id, label_name
    )


def read_hourly_report(
    spark: SparkSession, table_path: str, dates: Sequence[str | None]
) -> DataFrame:
    """Return each date's hourly report, reading only its partition and the previous day's."""
    dau_df = dau_table(spark, table_path).read(
        _get_required_days(dates, days_back=[0, 1])
    )
    return build_hourly_responses(_dates_to_requests(spark, dates), dau_df)


def _build_hourly_count_maps(dau_df: DataFrame) -> DataFrame:
    return (
        get_hourly_counts_with_previous_day(dau_df)
        .groupBy("index_day")
        .agg(
            F.sum("today").alias("dau"),
            payloads.hour_counts(col("hr"), col("yesterday")).alias("yesterday"),
            payloads.hour_counts(col("hr"), col("today")).alias("today"),
        )
    )


def _dates_to_requests(spark: SparkSession, dates: Sequence[str | None]) -> DataFrame:
    return create_small_dataframe(
        spark, enumerate(dates, start=1), "report_id BIGINT, report_date STRING"
    )


def _get_required_days(
    dates: Sequence[str | None], days_back: Sequence[int]
) -> set[str]:
    days = set()
    for date_str in dates:
        with suppress(ValueError, OverflowError):
            days.update(
                str(parse_day(date_str) - timedelta(offset)) for offset in days_back
            )
    return days
