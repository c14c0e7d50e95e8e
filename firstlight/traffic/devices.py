"""Device metrics from raw logs: DAU definitions, traffic bursts and fraud scoring."""

import math
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    log,
    lower,
    min_by,
    percentile_approx,
    struct,
    trim,
    unix_millis,
    when,
)

from firstlight.functions.text import null_if_empty
from firstlight.functions.times import HOUR_MS, MINUTE_MS, floor_to
from firstlight.logs.parse import is_startup, get_usable_logs
from firstlight.operators.ordered import compute_rolling_totals
from firstlight.plans.shaping import broadcast_if_small, stage

# Signals of an emulator or install farm. Each weight is the highest score that signal gives alone.
FRAUD_SIGNAL_WEIGHTS = {
    "peak_logs": 0.7,
    "active_hours": 0.6,
    "accounts": 0.9,
    "models": 0.8,
    "devices_at_address": 0.5,
}
# A signal contributes above this quantile of all devices, and saturates at this multiple of it.
BASELINE_QUANTILE = 0.95
OUTLIER_MULTIPLIER = 8


def compare_dau_definitions(requests: DataFrame) -> DataFrame:
    """Count active devices and accounts per event date, from startups only and from all logs."""
    logs = get_usable_logs(requests).select(
        "dt", is_startup().alias("startup"), "mid", "uid"
    )
    ids = logs.unpivot(["dt", "startup"], ["mid", "uid"], "kind", "id").filter(
        col("id") != ""
    )
    distinct_ids = ids.groupBy("dt", "kind", "id").agg(
        F.max("startup").alias("startup")
    )
    is_device = col("kind") == "mid"
    has_startup = col("startup")
    return distinct_ids.groupBy("dt").agg(
        count_if(is_device & has_startup).alias("startup_devices"),
        count_if(is_device).alias("any_devices"),
        count_if(is_device & ~has_startup).alias("event_only_devices"),
        count_if(~is_device & has_startup).alias("startup_accounts"),
        count_if(~is_device).alias("any_accounts"),
    )


def compute_burst_peaks(requests: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Return each device's log and account counts, and its peak rolling window by arrival time."""
    logs = _stage_timestamped_logs(requests, "uid")
    totals = logs.groupBy("mid").agg(
        count("*").alias("logs"),
        count_distinct(null_if_empty(col("uid"))).alias("accounts"),
    )
    return totals.join(_compute_rolling_peaks(logs, window_ms), "mid")


def score_fake_devices(requests: DataFrame) -> DataFrame:
    """Score each device from 0 to 1 by how far it deviates from typical single-user behavior.

    There is no labeled data, so each signal is compared with a population baseline and the
    signals are combined as independent evidence (noisy-OR). `reasons` lists those above baseline.
    """
    features = stage(
        _build_fraud_features(
            _stage_timestamped_logs(requests, "uid", "md", "client_ip")
        )
    )
    quantiles = (
        percentile_approx(signal, BASELINE_QUANTILE).alias(signal)
        for signal in FRAUD_SIGNAL_WEIGHTS
    )
    baselines = features.select(*quantiles).first()
    strengths = {}
    for signal in FRAUD_SIGNAL_WEIGHTS:
        ratio = greatest(col(signal) / (baselines[signal] or 1), lit(1.0))
        strengths[signal] = least(log(ratio) / math.log(OUTLIER_MULTIPLIER), lit(1.0))
    genuine_score = reduce(
        mul,
        (
            1 - weight * strengths[signal]
            for signal, weight in FRAUD_SIGNAL_WEIGHTS.items()
        ),
    )
    reasons = concat_ws(
        ",", *(when(strengths[signal] > 0, signal) for signal in FRAUD_SIGNAL_WEIGHTS)
    )
    return features.withColumns({"fake_score": 1 - genuine_score, "reasons": reasons})


def _stage_timestamped_logs(requests: DataFrame, *columns: str) -> DataFrame:
    received_ms = unix_millis("received_at").alias("time")
    return stage(get_usable_logs(requests).select("mid", received_ms, *columns))


def _compute_rolling_peaks(logs: DataFrame, window_ms: int) -> DataFrame:
    counts_by_time = logs.groupBy("mid", "time").agg(count("*").alias("weight"))
    return (
        compute_rolling_totals(counts_by_time, ["mid"], window_ms)
        .groupBy("mid")
        .agg(
            F.max("total").alias("peak_logs"),
            min_by("time", struct(-col("total"), "time")).alias("peak_ms"),
        )
    )


def _build_fraud_features(logs: DataFrame) -> DataFrame:
    device_stats = logs.groupBy("mid").agg(
        count("*").alias("logs"),
        count_distinct(floor_to(col("time"), HOUR_MS)).alias("active_hours"),
        count_distinct(null_if_empty(col("uid"))).alias("accounts"),
        count_distinct(lower(trim("md"))).alias("models"),
    )
    device_ips = logs.select("mid", "client_ip").dropna().distinct()
    devices_per_ip = broadcast_if_small(device_ips.groupBy("client_ip").count())
    by_device = device_ips.join(devices_per_ip, "client_ip").groupBy("mid")
    return (
        device_stats.join(
            _compute_rolling_peaks(logs, MINUTE_MS).drop("peak_ms"), "mid"
        )
        .join(by_device.agg(F.max("count").alias("devices_at_address")), "mid", "left")
        .fillna(0, "devices_at_address")
    )
