"""App launch analytics: event attribution, loading time percentiles and app-open ad metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from firstlight.functions.text import fingerprint
from firstlight.functions.times import floor_to
from firstlight.logs.parse import (
    is_startup,
    launch_entry,
    launch_number,
    startups,
    get_usable_logs,
)
from firstlight.operators.ordered import compute_running_aggregates, sort_into_blocks
from firstlight.plans.shaping import broadcast_if_small, stage

PERCENTILES = (50, 95, 99)
VALUES_PER_BLOCK = 2**16


def attribute_events(requests: DataFrame) -> DataFrame:
    """Attribute each event to its device's latest startup at or before it, with no lookback limit.

    This as-of join is a running maximum over startups and events in time order. The logs are split
    into evenly sized blocks, so a hot device is spread across tasks, and each event matches at
    most one launch.
    """
    logs = get_usable_logs(requests).select(
        "request_id", "mid", "ts", is_startup().alias("startup"), launch_entry()
    )
    # On timestamp ties, launches sort before events, and the lowest request id sorts last to win.
    blocks = sort_into_blocks(
        stage(logs), ["mid", "ts", desc("startup"), desc("request_id")]
    )
    launch = when(col("startup"), struct("place", "request_id", "entry", "ts"))
    with_launch = blocks.withColumn("launch", launch)
    attributed = compute_running_aggregates(
        with_launch, ["mid"], col("place"), col("block"), {"launch": F.max}
    )
    return attributed.filter(~col("startup")).select(
        "request_id",
        "mid",
        "ts",
        col("launch.request_id").alias("launch_request_id"),
        "launch.entry",
        (col("ts") - col("launch.ts")).alias("since_launch_ms"),
    )


def compute_loading_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of loading time by app version and device model.

    Percentiles are derived from each group's cumulative histogram, which avoids shuffling all of
    a group's launches into one partition.
    """
    loading_time = col("loading_time")
    group = struct("vc", "md").alias("group")
    launches = _distinct_launches(requests, "loading_time", "vc", "md")
    histogram = stage(
        launches.groupBy(group, loading_time).agg(count("*").alias("launches"))
    )
    sizes = histogram.groupBy("group").agg(F.sum("launches").alias("size"))
    block = floor_to(loading_time, VALUES_PER_BLOCK)
    cumulative = compute_running_aggregates(
        histogram, ["group"], loading_time, block, {"launches": F.sum}
    )

    def percentile(percent: int) -> Column:
        meets_rank = col("launches") * 100 >= col("size") * percent
        return F.min(when(meets_rank, loading_time)).alias(f"p{percent}_ms")

    return (
        cumulative.join(broadcast_if_small(sizes), "group")
        .groupBy("group.vc", "group.md")
        .agg(
            F.max("size").alias("launches"),
            *map(percentile, percentiles),
            F.max(loading_time).alias("max_ms"),
        )
    )


def aggregate_open_ads(requests: DataFrame) -> DataFrame:
    """Return daily impressions, reach, skips and mean duration for each app-open ad."""
    durations = launch_number("open_ad_ms"), launch_number("open_ad_skip_ms")
    impressions = _distinct_launches(requests, "open_ad_id", "dt", "mid", *durations)
    skips = count_if(col("open_ad_skip_ms") > 0)
    return impressions.groupBy("dt", "open_ad_id").agg(
        count("*").alias("shows"),
        count_distinct("mid").alias("devices"),
        skips.alias("skips"),
        (skips / count("*")).alias("skip_rate"),
        avg("open_ad_ms").alias("mean_ad_ms"),
    )


def _distinct_launches(
    requests: DataFrame, field_name: str, *columns: Column | str
) -> DataFrame:
    """Return startups that have the numeric launch field `field_name`, deduplicated by body."""
    body_hash = fingerprint("body").alias("text")
    launches = startups(requests).select(body_hash, launch_number(field_name), *columns)
    return launches.filter(col(field_name).isNotNull()).distinct()
