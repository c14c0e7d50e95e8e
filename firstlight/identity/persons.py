"""Resolve devices that share an account to a single person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from firstlight.operators.graph import connected_components, find_shortest_paths
from firstlight.plans.shaping import broadcast_if_small, stage
from firstlight.sources.datasets import create_small_dataframe

# A device id with more accounts than this is treated as a placeholder that many phones report.
MAX_ACCOUNTS_PER_DEVICE = 10


def get_account_links(dau_df: DataFrame) -> DataFrame:
    """Return the distinct device-account pairs, excluding guests, who have no account."""
    return dau_df.filter(col("uid") != "").select("mid", "uid").distinct()


def with_person(df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add `person`, an id shared by all devices in the same connected component of `links_df`.

    Each device gets an edge to the minimum device id of each of its accounts. This yields the same
    components as connecting all pairs, with at most one edge per link.
    """
    anchors_df = _find_shared_accounts(links_df)
    edges_df = links_df.join(anchors_df, "uid").select(
        col("mid").alias("a"), col("anchor").alias("b")
    )
    components_df = broadcast_if_small(
        connected_components(edges_df).toDF("mid", "person")
    )
    return df.join(components_df, "mid", "left").withColumn(
        "person", coalesce("person", "mid")
    )


def cluster_devices(dau_df: DataFrame) -> DataFrame:
    """Return each device with its cluster's minimum device id, device count and account count."""
    device_accounts_df = stage(dau_df.select("mid", "uid").distinct())
    has_account = col("uid") != ""
    members_df = with_person(device_accounts_df, device_accounts_df.filter(has_account))
    cluster_stats_df = members_df.groupBy("person").agg(
        F.min("mid").alias("cluster_id"),
        count_distinct("mid").alias("cluster_devices"),
        count_distinct(when(has_account, col("uid"))).alias("cluster_accounts"),
    )
    devices_df = members_df.select("mid", "person").distinct()
    return devices_df.join(broadcast_if_small(cluster_stats_df), "person").drop(
        "person"
    )


def count_daily_persons(
    dau_df: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_DEVICE
) -> DataFrame:
    """Count devices and persons per event day. Each placeholder id is its own, unlinked person."""
    links_df = stage(get_account_links(dau_df))
    placeholders_df = (
        links_df.groupBy("mid").count().filter(col("count") > max_accounts)
    )
    valid_links_df = links_df.join(
        broadcast_if_small(placeholders_df), "mid", "left_anti"
    )
    active_df = with_person(dau_df.select("dt", "mid").distinct(), valid_links_df)
    return (
        active_df.groupBy("dt", "person")
        .count()
        .groupBy("dt")
        .agg(
            F.sum("count").alias("devices"),
            count("*").alias("persons"),
            count_if(col("count") > 1).alias("multi_device_persons"),
        )
    )


def find_device_with_most_accounts(dau_df: DataFrame) -> str | None:
    """Return the device with the most accounts (lowest id on ties), or None for an empty table."""
    account_count = count_distinct(when(col("uid") != "", col("uid"))).alias("accounts")
    counts_df = dau_df.groupBy("mid").agg(account_count)
    return counts_df.select(min_by("mid", struct(-col("accounts"), "mid"))).first()[0]


def find_reachable_devices(dau_df: DataFrame, origin: str | None) -> DataFrame:
    """Return devices reachable from `origin` via shared accounts, with hops and predecessor."""
    links_df = stage(get_account_links(dau_df))
    # Most accounts have one device and add no paths, so drop them before the traversal.
    shared_links_df = links_df.join(_find_shared_accounts(links_df), "uid").select(
        "mid", "uid"
    )
    origins_df = create_small_dataframe(
        dau_df.sparkSession, [(origin,)], "node STRING"
    ).dropna()
    return find_shortest_paths(shared_links_df.toDF("node", "hub"), origins_df).select(
        col("node").alias("mid"),
        lit(origin).cast("string").alias("origin_mid"),
        "hops",
        col("via").alias("via_mid"),
    )


def _find_shared_accounts(links_df: DataFrame) -> DataFrame:
    """Return the accounts with multiple devices, each with its minimum device id as `anchor`."""
    accounts_df = links_df.groupBy("uid").agg(
        F.min("mid").alias("anchor"), count("*").alias("devices")
    )
    return broadcast_if_small(accounts_df.filter(col("devices") > 1).drop("devices"))
