"""Tests for physical plan properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest

from firstlight.dau import queries as dau
from firstlight.dau.rows import dau_table
from firstlight.engagement import queries as engagement
from firstlight.logs import queries as logs
from firstlight.plans.shaping import broadcast_if_small, stage
from firstlight.reports import queries as reports
from firstlight.search import queries as search
from firstlight.sources.folders import get_shared_root
from firstlight.topics import queries as topics
from tests.helpers import make_dau_row, make_dau_df, get_query_plan


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_query_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query", [logs.log_parse, dau.dau_earliest_startup, dau.dau_by_time_zone]
)
def test_json_is_parsed_once(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query", [topics.offset_ranges, topics.offset_gaps, topics.consumer_lag]
)
def test_audit_queries_prune_payload_column(spark, sample_dir, query):
    assert "payload" not in get_query_plan(query(spark, sample_dir))


def test_load_date_filter_is_pushed_down_to_history_scan(spark, sample_dir):
    assert re.search(
        r"PushedFilters: \[.*In\(dt",
        get_query_plan(dau.dau_new_vs_seen(spark, sample_dir)),
    )


def test_single_page_search_avoids_shuffle(spark, sample_dir):
    page_df = search.search_query(spark, sample_dir)
    assert (
        count_operators(page_df, "TakeOrderedAndProject") == 1
        and count_operators(page_df, "Exchange") == 0
    )


def test_top_terms_apply_group_limit_before_final_shuffle(spark, sample_dir):
    assert (
        count_operators(reports.terms_top_n(spark, sample_dir), "WindowGroupLimit") == 2
    )


def test_device_streaks_use_one_shuffle(spark, sample_dir):
    assert (
        count_operators(engagement.device_streaks(spark, sample_dir), "Exchange") == 1
    )


def test_read_lists_only_requested_date_partition(spark, tmp_path):
    dau_df = make_dau_df(
        spark, make_dau_row("a", "2024-03-01"), make_dau_row("a", "2024-03-02")
    )
    table = dau_table(spark, str(tmp_path))
    table.append(dau_df)
    assert [
        "=2024-03-02/" in file for file in table.read(["2024-03-02"]).inputFiles()
    ] == [True]


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr("firstlight.plans.shaping.MAX_BROADCAST_BYTES", 10_000)
    facts_df = spark.range(10**9)
    assert count_operators(
        facts_df.join(broadcast_if_small(spark.range(10)), "id"), "BroadcastHashJoin"
    )
    assert count_operators(
        facts_df.join(broadcast_if_small(spark.range(1_000)), "id"), "SortMergeJoin"
    )


def test_stage_writes_to_shared_directory(spark):
    files = stage(spark.range(3)).inputFiles()
    root = get_shared_root(spark).removeprefix("file:")
    assert files and all(root in file for file in files)


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
