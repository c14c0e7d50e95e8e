"""Compare the generic operators with brute force, using small blocks so groups span many blocks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from firstlight.functions.times import floor_to
from firstlight.operators.ordered import (
    number_rows,
    compute_running_aggregates,
    sort_into_blocks,
    compute_rolling_totals,
)
from firstlight.operators.picks import first_per_key, last_per_key, nulls_last
from firstlight.sources.datasets import create_small_dataframe
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def points():
    """Return (key, time, weight) rows with distinct times per key, skewed toward the key `hot`."""
    rng = random.Random(3)
    rows_per_key = {"hot": 400, "cold": 5, "one": 1}
    return sorted(
        (key, time, rng.choice([0, 1, 1, 7]))
        for key, n_rows in rows_per_key.items()
        for time in rng.sample(range(-500, 500), n_rows)
    )


@pytest.fixture(scope="module")
def frame(spark, points):
    return create_small_dataframe(
        spark, points[::-1], "key STRING, time BIGINT, weight BIGINT"
    )


def test_number_rows_starts_at_one_per_key(frame, points):
    expected = [
        (key, time, sum(other_key == key and ts <= time for other_key, ts, _ in points))
        for key, time, _ in points
    ]
    assert (
        collect_sorted_rows(
            number_rows(frame, ["key"], ["time"], "n"), "key", "time", "n"
        )
        == expected
    )


def test_hot_key_is_numbered_across_balanced_blocks(spark, uncoalesced):
    skewed_df = spark.range(20_000).select(least("id", lit(3)).alias("key"), "id")
    block_sizes = dict(
        sort_into_blocks(skewed_df, ["key", "id"]).groupBy("block").count().collect()
    )
    assert len(block_sizes) == 8 and max(block_sizes.values()) < 4_000

    numbered_df = number_rows(skewed_df, ["key"], ["id"], "n")
    assert numbered_df.filter("n = id - key + 1").count() == 20_000


@pytest.mark.parametrize("include_own", [True, False])
def test_running_aggregates_accumulate_across_blocks(frame, points, include_own):
    time_col = col("time")
    result_df = compute_running_aggregates(
        frame, ["key"], time_col, floor_to(time_col, 16), {"weight": F.sum}, include_own
    )
    expected = []
    for key in ("cold", "hot", "one"):
        key_points = [point for point in points if point[0] == key]
        running_sums = list(accumulate(weight for _, _, weight in key_points))
        totals = running_sums if include_own else [None, *running_sums]
        expected += [(key, ts, total) for (_, ts, _), total in zip(key_points, totals)]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("span", [1, 5, 300])
def test_rolling_totals_match_brute_force(frame, points, span):
    expected = []
    for key, time, _ in points:
        window_rows = [
            (ts, w)
            for other_key, ts, w in points
            if other_key == key and time - span < ts <= time
        ]
        latest_ts = max((ts for ts, weight in window_rows if weight), default=None)
        expected.append(
            (key, time, sum(weight for _, weight in window_rows), latest_ts)
        )
    assert collect_sorted_rows(compute_rolling_totals(frame, ["key"], span)) == expected


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [("k", 1, None), ("k", 2, "b"), ("k", 3, None)],
        "key STRING, n INT, value STRING",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["n"], size=count("*"))) == [
        ("k", 1, None, 3)
    ]
    assert collect_sorted_rows(first_per_key(df, ["key"], nulls_last("value"))) == [
        ("k", 2, "b")
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["n"])) == [("k", 3, None)]
