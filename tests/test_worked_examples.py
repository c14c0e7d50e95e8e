"""Test query tie-breaking and boundaries on small synthetic inputs with hand-computed results."""

import json
import math

import pytest

from firstlight.catalog import discover_queries
from firstlight.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from firstlight.sources.datasets import SCHEMAS, create_small_dataframe
from tests.helpers import (
    make_dau_row,
    from_epoch_ms,
    make_log_json,
    to_epoch_ms,
    make_record,
    collect_sorted_rows,
)

DATES = [None, *(f"2024-03-{day:02d}" for day in range(1, 32))]
NOON_MS = to_epoch_ms(f"{DATES[2]} 12:00")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes any given tables and runs a query on all tables written so far."""

    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        for name, rows in tables.items():
            create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return collect_sorted_rows(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def make_visit_rows(**days_by_device: list[int]) -> list[tuple]:
    return [
        make_dau_row(mid, DATES[day])
        for mid in days_by_device
        for day in days_by_device[mid]
    ]


def logs(*timestamped_bodies) -> list[tuple]:
    return [
        (i, from_epoch_ms(ts), None, body)
        for i, (ts, body) in enumerate(timestamped_bodies, start=1)
    ]


def launch(mid: str, ts: int, **start_fields) -> str:
    return json.dumps({"common": {"mid": mid}, "ts": ts, "start": start_fields})


def commits(*positions: tuple[int, int]) -> list[tuple]:
    """Build commit rows from (partition, offset) pairs, with timestamps decreasing as IDs increase."""
    return [
        (i, from_epoch_ms(99 - i), "app_start", "g", *position)
        for i, position in enumerate(positions, start=1)
    ]


def test_rolling_windows_span_7_and_30_calendar_days(run):
    dau_rows = make_visit_rows(a=[1], b=[2], c=[24], d=[25], e=[31]) + [
        make_dau_row("e", DATES[31], DATES[30])
    ]
    assert run("active_devices_rolling", dau_store=dau_rows)[-1] == (
        DATES[31],
        1,
        2,
        4,
        0.25,
    )


def test_growth_and_streaks_use_calendar_days(run):
    assert run(
        "dau_growth_accounting", dau_store=make_visit_rows(a=[1, 2, 4], b=[1], c=[2])
    ) == [
        (DATES[1], 2, 2, 0, 0, 0),
        (DATES[2], 2, 1, 1, 0, 1),
        (DATES[4], 1, 0, 0, 1, 0),
    ]
    assert run("device_streaks")[:2] == [
        ("a", DATES[1], DATES[2], 2, None),
        ("a", DATES[4], DATES[4], 1, 1),
    ]


def test_cohort_uses_channel_of_earliest_record_on_first_active_day(run):
    later_rows = [
        make_dau_row("a", DATES[1], DATES[2], ch="copy"),
        make_dau_row("a", DATES[3], ch="web"),
    ]
    cohorts = run(
        "retention_cohorts", dau_store=make_visit_rows(a=[1], b=[1]) + later_rows
    )
    assert cohorts == [(DATES[1], None, 0, 2, 2, 1.0), (DATES[1], None, 2, 2, 1, 0.5)]


def test_version_history_spans_gaps_and_nulls_and_tracks_rollbacks(run):
    versions = {1: "v1", 2: None, 5: "v1", 6: "v2", 9: "v1"}
    dau_rows = [make_dau_row("a", DATES[day], vc=vc) for day, vc in versions.items()]
    columns = "valid_from", "valid_to", "active_days"
    assert run("device_version_history", *columns, dau_store=dau_rows) == [
        (DATES[1], DATES[6], 2),
        (DATES[6], DATES[9], 1),
        (DATES[9], None, 1),
    ]


def test_versions_compare_numerically(run):
    versions = ["v3.9.4", "v3.9.4", "v3.10.0", "v03.10.0", "V4.0.0", None]
    dau_rows = [make_dau_row(str(i), DATES[1], vc=vc) for i, vc in enumerate(versions)]
    assert run(
        "version_adoption", "vc", "share", "share_or_newer", dau_store=dau_rows
    ) == [
        ("v03.10.0", 0.25, 0.5),
        ("v3.10.0", 0.25, 0.5),
        ("v3.9.4", 0.5, 1.0),
    ]


def test_cube_distinguishes_data_nulls_from_rollup_nulls(run):
    devices = [("a", "1", "11"), ("b", "1", None), ("c", "", None)]
    dau_rows = [
        make_dau_row(mid, DATES[1], uid=uid, ar=area) for mid, uid, area in devices
    ]
    cells = run("dau_cube", "rolled_up", "ar", "dau", "accounts", dau_store=dau_rows)
    assert [cell for cell in cells if cell[0] in (3, 4)] == [
        (3, None, 2, 1),
        (3, "11", 1, 1),
        (4, None, 3, 1),
    ]


def test_hourly_anomaly_threshold_is_twice_median_plus_five(run):
    counts = {
        (day, hr): count for day in range(1, 5) for hr, count in [("03", 5), ("04", 6)]
    }
    counts |= {(day, "23"): 1 for day in (5, 6, 7)} | {(8, "01"): 5, (8, "02"): 6}
    devices = [(day, hr, i) for day, hr in counts for i in range(counts[day, hr])]
    dau_rows = [make_dau_row(f"{hr}.{i}", DATES[day], hr=hr) for day, hr, i in devices]
    hourly_rows = run(
        "dau_hourly_anomalies", "hr", "dau", "baseline", "flag", dau_store=dau_rows
    )
    assert len(hourly_rows) == 24 and hourly_rows[23] == ("23", 0, 0, "normal")
    assert hourly_rows[1:5] == [
        ("01", 5, 0, "normal"),
        ("02", 6, 0, "high"),
        ("03", 0, 5, "normal"),
        ("04", 0, 6, "low"),
    ]


def test_top_24_terms_break_ties_by_ascending_code_point(run):
    areas = ["z", "z", "", "a", "😀", "～", None, *(f"B{i:02d}" for i in range(20))]
    dau_rows = [make_dau_row(str(i), DATES[1], ar=area) for i, area in enumerate(areas)]
    terms = run("terms_top_n", "field_name", "term_no", "term", dau_store=dau_rows)
    assert [term for field, _, term in terms if field == "ar"] == [
        "z",
        "",
        *areas[7:],
        "a",
        "～",
    ]


def test_reconciliation_classifies_each_change_type(run):
    ts = to_epoch_ms(f"{DATES[2]} 08:00")
    dau_rows = make_visit_rows(same=[2], gone=[3], outside=[4], twice=[2]) + [
        make_dau_row("twice", DATES[2], DATES[3])
    ]
    dau_rows.append(make_dau_row("other", DATES[2], uid="1"))
    raw_logs = logs(
        *((ts, make_log_json(mid, ts)) for mid in ("same", "twice", "other", "new"))
    )
    assert run(
        "dau_reconcile", "mid", "change", dau_store=dau_rows, app_logs=raw_logs
    ) == [
        ("gone", "dropped"),
        ("new", "added"),
        ("other", "altered"),
        ("twice", "deduplicated"),
    ]


def test_offset_ranges_and_gaps_deduplicate_refetched_records(run):
    records = [
        make_record(offset, ts, "a")
        for offset, ts in [(3, 0), (6, 4999), (6, 4999), (7, 5000)]
    ]
    ranges = run("offset_ranges", topic_records=records)
    assert ranges == [("app_start", 0, 0, 3, 7, 2), ("app_start", 0, 5000, 7, 8, 1)]
    assert run("offset_gaps") == [("app_start", 0, 4, 6, 2)]


def test_committed_offset_is_valid_from_log_start_through_log_end_offset(run):
    records = [
        make_record(offset, offset, "a", partition=i)
        for i in range(5)
        for offset in (5, 7)
    ]
    commit_rows = commits((0, 8), (0, 4), (1, 5), (2, 8), (3, 9), (9, 1))
    columns = "partition_id", "pending", "oldest_pending_ms", "status"
    assert run(
        "consumer_lag", *columns, topic_records=records, offset_commits=commit_rows
    ) == [
        (0, 2, 5, "expired"),
        (1, 2, 5, "ok"),
        (2, 0, None, "ok"),
        (3, 0, None, "ahead"),
        (4, 2, 5, "no_position"),
        (9, 0, None, "no_records"),
    ]


def test_rewinds_are_relative_to_previous_commit_and_survive_compaction(run):
    commit_rows = commits(*((0, offset) for offset in (2, 7, 7, 3, 4, 4, 5)))
    records = [make_record(offset, 0, "a") for offset in (2, 3, 3, 6, 7)]
    rewinds = run("offset_rewinds", topic_records=records, offset_commits=commit_rows)
    assert rewinds == [(4, "app_start", "g", 0, 7, 3, 2)]
    compacted_commits = run(
        "offset_commits_compact", "commit_id", "in_force", "is_rewind"
    )
    assert compacted_commits == [(3, False, False), (4, False, True), (7, True, False)]


def test_saved_searches_break_ties_by_id_and_name(run):
    films = [
        (1, "Red red", math.nan, [{"name": "b"}, {"name": "b"}]),
        (2, "red sea", 5.0, [{"name": "a"}, {"name": "z"}, None]),
        (3, "RED-sea", 5.0, [{"name": "z"}]),
        (4, "tired red00", 9.0, [{"name": "a"}]),
        (5, "?", 9.0, None),
    ]
    searches = [
        (1, "red red", None, 1, 5),
        (2, "!", None, None, None),
        (3, None, "a", -1, 1),
    ]
    columns = "search_id", "hit_no", "film_id", "total_hits"
    hits = run("search_batch", *columns, films=films, search_requests=searches)
    assert hits == [(1, 2, 3, 3), (1, 3, 1, 3)]
    assert run("search_facets")[:3] == [(1, 1, "z", 2), (1, 2, "a", 1), (1, 3, "b", 1)]
    score_tf1, score_tf2 = (
        pytest.approx(math.log(1 + 1.5 / 3.5) * weight) for weight in (1, 4.4 / 3.2)
    )
    assert run("search_relevance") == [
        (1, 1, 1, score_tf2),
        (1, 2, 2, score_tf1),
        (1, 3, 3, score_tf1),
    ]


def test_delay_on_boundary_falls_into_next_band(run):
    delays = [-1, 0, MINUTE_MS - 1, MINUTE_MS, HOUR_MS, DAY_MS - 1, DAY_MS]
    raw_logs = logs(
        *((NOON_MS, make_log_json("a", NOON_MS - delay)) for delay in delays)
    )
    columns = "max_delay_ms", "band", "logs", "other_day"
    assert run("arrival_delay_profile", *columns, app_logs=raw_logs) == [
        (-1, "early", 1, 0),
        (MINUTE_MS - 1, "minute", 2, 0),
        (MINUTE_MS, "hour", 1, 0),
        (DAY_MS - 1, "day", 2, 1),
        (DAY_MS, "older", 1, 1),
    ]


def test_resent_logs_treat_earliest_arrival_as_original(run):
    raw_logs = logs((DAY_MS, ""), (5, ""), (5, ""), (5, " "), (5, None), (5, None))
    assert run("resent_logs", app_logs=raw_logs) == [(2, 3, 2, DAY_MS - 5)]


def test_burst_window_excludes_log_exactly_one_minute_earlier(run):
    arrival_times = [0, MINUTE_MS, MINUTE_MS, 3 * MINUTE_MS, 4 * MINUTE_MS - 1]
    raw_logs = logs(*((ts, make_log_json("a", 1, uid="")) for ts in arrival_times))
    assert run("device_burst_peaks", app_logs=raw_logs) == [("a", 5, 0, 2, MINUTE_MS)]


def test_event_is_attributed_to_latest_launch_at_or_before_event_time(run):
    events = [
        make_log_json(mid, ts, start=False, uid=7)
        for mid, ts in [("a", 9), ("a", 10), ("b", 99)]
    ]
    raw_logs = logs(
        *((0, body) for body in [launch("a", 10, entry="x"), launch("a", 10), *events])
    )
    assert run("event_launch_attribution", app_logs=raw_logs) == [
        (3, "a", 9, None, None, None),
        (4, "a", 10, 1, "x", 0),
        (5, "b", 99, None, None, None),
    ]
    assert run("dau_definitions_compared") == [("1970-01-01", 1, 2, 1, 0, 1)]


def test_launch_metrics_deduplicate_bodies_and_use_discrete_percentiles(run):
    bodies = [
        launch(
            "a", 1, loading_time=10, open_ad_id=7, open_ad_ms=100, open_ad_skip_ms=0
        ),
        launch(
            "a", 2, loading_time="20", open_ad_id="07", open_ad_ms=-5, open_ad_skip_ms=1
        ),
        *(launch("b", 3, loading_time=duration) for duration in (30, 40, 10**9)),
    ]
    raw_logs = logs(*((0, body) for body in [bodies[0], *bodies]))
    assert run("launch_time_percentiles", app_logs=raw_logs) == [
        (None, None, 4, 20, 40, 40, 40)
    ]
    assert run("open_ad_report") == [("1970-01-01", 7, 2, 1, 1, 0.5, 100.0)]


def test_funnel_step_must_occur_strictly_after_previous_step(run):
    views = [
        ("a", 10, "browse"),
        ("a", 12, "basket"),
        ("a", 14, "browse"),
        ("a", 19, "basket"),
    ]
    views += [
        ("a", 19, "checkout"),
        ("b", 11, "Browse"),
        ("b", 12, "basket"),
        ("c", 11, "browse"),
    ]
    events = [
        {"common": {"mid": mid}, "ts": ts, "screen": {"label": label}}
        for mid, ts, label in views
    ]
    raw_logs = logs(
        *(
            (0, body)
            for body in [launch("a", 10), launch("b", 10), *map(json.dumps, events)]
        )
    )
    assert run(
        "screen_funnel",
        "step_no",
        "devices",
        "share",
        "mean_after_ms",
        app_logs=raw_logs,
    ) == [
        (1, 2, 1.0, 0.0),
        (2, 1, 0.5, 4.0),
        (3, 1, 0.5, 9.0),
        (4, 0, 0.0, None),
    ]
