"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.logs.parse import startups
from firstlight.sketches import traffic
from firstlight.sketches.audiences import AreaSummaries, estimate_channel_overlap
from firstlight.sketches.seen_filter import DeviceBloomFilter
from firstlight.sources.datasets import read_requests, read_dau_store
from firstlight.sources.folders import create_scratch_folder


def approx_active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DAU, WAU and MAU per area from stored daily sketches."""
    summaries = AreaSummaries(spark, create_scratch_folder(spark, "area-summaries"))
    summaries.refresh(read_dau_store(spark, data_dir))
    return summaries.rolling_actives()


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many devices each pair of channels has in common."""
    return estimate_channel_overlap(read_dau_store(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles per ingestion hour."""
    return traffic.estimate_delay_quantiles(read_requests(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: device IDs that send a disproportionate share of all logs."""
    return traffic.find_heavy_hitters(read_requests(spark, data_dir))


def approx_new_vs_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each `(dt, mid)` in the startup logs against a Bloom filter of the DAU store."""
    bloom_filter = DeviceBloomFilter(spark, create_scratch_folder(spark, "seen-filter"))
    bloom_filter.refresh(read_dau_store(spark, data_dir))
    return bloom_filter.screen(startups(read_requests(spark, data_dir)))
