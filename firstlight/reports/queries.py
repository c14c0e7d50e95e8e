"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from firstlight.dau.rows import dau_table
from firstlight.reports import answers, counts, drill
from firstlight.sources.datasets import read_dau_store, read_table
from firstlight.sources.folders import create_scratch_folder


def report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for every daily total request."""
    requests_df = _read_endpoint_requests(spark, data_dir, answers.TOTAL_ENDPOINT)
    return answers.build_total_responses(requests_df, read_dau_store(spark, data_dir))


def report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for every hourly report request."""
    requests_df = _read_endpoint_requests(spark, data_dir, answers.HOURLY_ENDPOINT)
    return answers.build_hourly_responses(requests_df, read_dau_store(spark, data_dir))


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per raw date string, with its validation status and previous day."""
    validated_df = answers.validate_report_dates(
        read_table(spark, data_dir, "report_requests")
    )
    requests_by_date = validated_df.groupBy("report_date", "status", "previous_day")
    return requests_by_date.agg(count("*").alias("requests"))


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices for every stored day."""
    return counts.count_daily_devices(read_dau_store(spark, data_dir))


def dau_total_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the total report payload for every stored day."""
    return answers.build_daily_reports(read_dau_store(spark, data_dir)).select(
        "index_day", "total_payload"
    )


def dau_hour_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the hourly report payload for every stored day."""
    return answers.build_daily_reports(read_dau_store(spark, data_dir)).select(
        "index_day", "hour_payload"
    )


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by first-seen hour for every stored day, including the daily total."""
    return counts.get_hourly_counts_with_day_total(read_dau_store(spark, data_dir))


def dau_today_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's hourly counts and running totals with the previous day."""
    return counts.compare_day_over_day(read_dau_store(spark, data_dir))


def terms_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 24 most frequent hours, areas, channels, versions and accounts."""
    return counts.get_top_terms(read_dau_store(spark, data_dir))


def dau_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices and accounts for every combination of area, channel and version."""
    return counts.build_dau_cube(read_dau_store(spark, data_dir))


def dau_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each hour as high, low or normal against that hour's median over the previous week."""
    return counts.detect_hourly_anomalies(read_dau_store(spark, data_dir))


def reports_during_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both daily reports before the pending writes, after a crash and after the retry."""
    table = dau_table(spark, create_scratch_folder(spark, "dau"))
    table.append(read_dau_store(spark, data_dir))
    return drill.snapshot_reports_around_crash(
        table, read_table(spark, data_dir, "dau_writes")
    )


def _read_endpoint_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return read_table(spark, data_dir, "report_requests").filter(
        col("endpoint") == endpoint
    )
