"""Entry points that run the raw log analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.sources.datasets import read_requests
from firstlight.traffic import delivery, devices, funnel, launches


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log arrival delays and count the logs that cross a day boundary."""
    return delivery.profile_delays(read_requests(spark, data_dir))


def resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request bodies that clients sent more than once."""
    return delivery.find_duplicate_requests(read_requests(spark, data_dir))


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log fields and their types by day to detect schema drift."""
    return delivery.profile_schema_drift(read_requests(spark, data_dir))


def dau_definitions_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare DAU based on device startups with all-event and account-based definitions."""
    return devices.compare_dau_definitions(read_requests(spark, data_dir))


def device_burst_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's peak log count over a 60-second sliding window."""
    return devices.compute_burst_peaks(read_requests(spark, data_dir))


def fake_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each device is to be an emulator or part of an install farm."""
    return devices.score_fake_devices(read_requests(spark, data_dir))


def event_launch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each event to the preceding startup on its device."""
    return launches.attribute_events(read_requests(spark, data_dir))


def launch_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact loading time percentiles by app version and device model."""
    return launches.compute_loading_percentiles(read_requests(spark, data_dir))


def open_ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily impressions, reach and skips for app-open ads."""
    return launches.aggregate_open_ads(read_requests(spark, data_dir))


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step: startup, browse, basket and checkout."""
    return funnel.screen_funnel(read_requests(spark, data_dir))
