"""Approximate quantiles and heavy hitters in a single pass over the logs with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_millis,
)

from firstlight.functions.times import hour_of_millis
from firstlight.logs.parse import get_usable_logs
from firstlight.traffic.delivery import compute_delivery_delays
from firstlight.traffic.launches import PERCENTILES

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# With this many counters, the error in a device's count is below 0.03% of all logs.
MAX_TRACKED_DEVICES = 10_000
HEAVY_HITTER_SHARE = 0.0045
MERGE_GROUPS = 256


def estimate_delay_quantiles(requests_df: DataFrame) -> DataFrame:
    """Estimate delivery delay percentiles per ingestion hour."""
    hour = hour_of_millis(unix_millis("received_at")).alias("ingest_hr")
    probabilities = [percent / 100 for percent in PERCENTILES]
    hourly_df = (
        compute_delivery_delays(requests_df)
        .groupBy("ingest_date", hour)
        .agg(
            count("*").alias("logs"),
            percentile_approx("delay_ms", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    delay_cols = {
        f"p{percent}_ms": col("quantiles")[i] for i, percent in enumerate(PERCENTILES)
    }
    return hourly_df.withColumns(delay_cols).drop("quantiles")


def find_heavy_hitters(
    requests_df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return devices whose estimated share of all usable logs exceeds `min_share`.

    Each task builds a frequent-items sketch to avoid shuffling per-device counts. The sketches
    are merged in two stages, which bounds the final task's input regardless of scan parallelism.
    """
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group")
    partial_df = (
        get_usable_logs(requests_df)
        .select("mid", merge_group)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(mid, {MAX_TRACKED_DEVICES})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Without a grouping key, a task that gets no rows emits a sketch that Spark cannot serialize.
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_DEVICES})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_DEVICES})"))
    heavy_hitters_df = merged_df.select("total", top_k).filter(
        col("count") > min_share * col("total")
    )
    return heavy_hitters_df.select(col("item").alias("mid"), col("count").alias("logs"))
