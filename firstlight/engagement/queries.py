"""Engagement queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.engagement import activity, versions
from firstlight.sources.datasets import read_dau_store


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts, and stickiness."""
    return activity.rolling_actives(read_dau_store(spark, data_dir))


def dau_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, revived and lapsed devices per day."""
    return activity.compute_growth_accounting(read_dau_store(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device retention by cohort day and acquisition channel."""
    return activity.compute_retention(read_dau_store(spark, data_dir))


def device_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's streaks of consecutive active days."""
    return activity.compute_streaks(read_dau_store(spark, data_dir))


def device_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's app version history, with validity ranges."""
    return versions.build_version_history(read_dau_store(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of each app version."""
    return versions.version_adoption(read_dau_store(spark, data_dir))
