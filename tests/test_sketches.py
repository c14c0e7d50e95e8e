"""Compare sketch estimates with exact values on sample data and at cardinalities that force approximation."""

import math

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from firstlight.sketches import queries, sql
from firstlight.sketches.audiences import AreaSummaries, estimate_channel_overlap
from firstlight.sketches.seen_filter import DeviceBloomFilter
from firstlight.sketches.traffic import find_heavy_hitters
from firstlight.streaming.queries import approx_stream_dau
from firstlight.streaming.sql import EXACT_CHANNEL_COUNTS
from tests.helpers import list_data_files, requests, fetch_sql_rows, collect_sorted_rows


def approx_count(true_value):
    return pytest.approx(true_value, rel=0.05, abs=2)


def pair_estimates_with_exact(estimates_df, exact_sql, data_dir):
    """Return (estimates, exact values) for each row, using the first two columns as the join key."""
    rows = collect_sorted_rows(estimates_df)
    exact_by_key = {row[:2]: row[2:] for row in fetch_sql_rows(exact_sql, data_dir)}
    assert len(rows) == len(exact_by_key) and {row[:2] for row in rows} == set(
        exact_by_key
    )
    return [(row[2:], exact_by_key[row[:2]]) for row in rows]


def devices(spark, start, end, **constants):
    ids_df = spark.range(start, end).select(col("id").cast("string").alias("mid"))
    return ids_df.withColumns({name: lit(value) for name, value in constants.items()})


def test_rolling_actives(spark, data_dir):
    result_df = queries.approx_active_devices_rolling(spark, data_dir)
    for estimates, exact in pair_estimates_with_exact(
        result_df, sql.EXACT_AREA_ACTIVES, data_dir
    ):
        assert estimates == approx_count(exact)


def test_rolling_actives_with_large_overlapping_device_sets(spark, tmp_path):
    summaries = AreaSummaries(spark, str(tmp_path))
    summaries.refresh(devices(spark, 0, 200_000, dt="2024-03-01", ar="11"))
    summaries.refresh(devices(spark, 100_000, 400_000, dt="2024-03-08", ar="11"))
    estimates = collect_sorted_rows(
        summaries.rolling_actives().filter("dt = '2024-03-08'"), "dau", "wau", "mau"
    )
    assert estimates == [approx_count((300_000, 300_000, 400_000))]
    assert all(file.stat().st_size < 64_000 for file in list_data_files(tmp_path))


def test_streaming_channel_estimates(spark, data_dir):
    result_df = approx_stream_dau(spark, data_dir)
    for estimates, (record_count, distinct_count) in pair_estimates_with_exact(
        result_df, EXACT_CHANNEL_COUNTS, data_dir
    ):
        assert estimates == (record_count, approx_count(distinct_count))


def test_channel_overlap(spark, data_dir):
    result_df = queries.approx_channel_overlap(spark, data_dir)
    for estimates, (union_size, overlap_size) in pair_estimates_with_exact(
        result_df, sql.EXACT_CHANNEL_OVERLAP, data_dir
    ):
        assert estimates == (
            approx_count(union_size),
            pytest.approx(overlap_size, abs=max(2, 0.02 * union_size)),
        )


def test_channel_overlap_at_high_cardinality(spark):
    devices_df = devices(spark, 0, 500_000, ch="a").union(
        devices(spark, 300_000, 900_000, ch="b")
    )
    expected = (
        "a",
        "b",
        approx_count(900_000),
        pytest.approx(200_000, abs=0.02 * 900_000),
    )
    assert collect_sorted_rows(estimate_channel_overlap(devices_df)) == [expected]


def test_delay_quantiles(spark, data_dir):
    result_df = queries.approx_delay_quantiles(spark, data_dir)
    for (n, *quantiles), (delays,) in pair_estimates_with_exact(
        result_df, sql.SORTED_DELAYS, data_dir
    ):
        assert n == len(delays)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * n)
            max_rank = math.ceil((probability + 0.002) * n)
            assert (
                delays[max(min_rank, 1) - 1] <= estimate <= delays[min(max_rank, n) - 1]
            )


def test_heavy_hitters(spark, data_dir):
    estimated_counts = dict(
        collect_sorted_rows(queries.approx_heavy_devices(spark, data_dir))
    )
    exact_counts = dict(fetch_sql_rows(sql.LOGS_PER_DEVICE, data_dir))
    total = sum(exact_counts.values())
    assert {
        mid for mid, log_count in exact_counts.items() if log_count > 0.005 * total
    } <= set(estimated_counts)
    for mid, log_count in estimated_counts.items():
        assert (
            exact_counts[mid] >= 0.004 * total
            and abs(log_count - exact_counts[mid]) <= 0.001 * total
        )


def test_detects_heavy_hitter_near_threshold_when_devices_exceed_sketch_capacity(
    spark, uncoalesced
):
    row_id = col("id")
    mid = when(row_id % 190 == 0, "heavy").when(row_id % 260 == 1, "light")
    mid = mid.otherwise(row_id.cast("string"))
    body = format_string('{"common":{"mid":"%s"},"ts":1}', mid).alias("body")
    assert collect_sorted_rows(
        find_heavy_hitters(spark.range(190_000).select(body))
    ) == [("heavy", pytest.approx(1_000, abs=190))]


def test_no_heavy_hitters_without_valid_logs(spark):
    assert collect_sorted_rows(find_heavy_hitters(requests(spark, (0, None)))) == []


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    pairs = pair_estimates_with_exact(
        queries.approx_new_vs_seen(spark, data_dir), sql.EXACT_SEEN_FLAGS, data_dir
    )
    assert all(maybe_seen for (maybe_seen,), (seen,) in pairs if seen)
    false_positive_flags = [maybe_seen for (maybe_seen,), (seen,) in pairs if not seen]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    bloom_filter = DeviceBloomFilter(spark, str(tmp_path))
    bloom_filter.refresh(devices(spark, 0, 100_000, dt="2024-03-01"))
    flagged_df = bloom_filter.screen(
        devices(spark, 0, 200_000, dt="2024-03-01")
    ).filter("maybe_seen")
    counts = dict(
        flagged_df.groupBy(col("mid").cast("int") < 100_000).count().collect()
    )
    assert counts[True] == 100_000 and counts[False] < 500
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 3 * 100_000
