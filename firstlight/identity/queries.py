"""Identity resolution queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.identity import persons
from firstlight.sources.datasets import read_dau_store


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by their shared accounts."""
    return persons.cluster_devices(read_dau_store(spark, data_dir))


def dau_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active persons and daily active devices."""
    return persons.count_daily_persons(read_dau_store(spark, data_dir))


def shared_device_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices reachable from the device with the most accounts."""
    dau_df = read_dau_store(spark, data_dir)
    return persons.find_reachable_devices(
        dau_df, persons.find_device_with_most_accounts(dau_df)
    )
