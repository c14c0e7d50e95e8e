"""Tests for streaming jobs across micro-batches, restarts and replays."""

import re
import time

import pytest

from firstlight.dau.rows import dau_table
from firstlight.dau.upkeep import upsert_writes, find_rewind_offsets
from firstlight.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from firstlight.logs.collector import Collector
from firstlight.sources.datasets import (
    COMMIT_SCHEMA,
    SCHEMAS,
    create_small_dataframe,
    stream_records,
)
from firstlight.sources.table import BatchOutput, Table
from firstlight.streaming import queries, sql
from firstlight.streaming.behavior import Sessions, StartupFollowups
from firstlight.streaming.chain import LogsToReports
from firstlight.streaming.dashboards import (
    ActiveWindows,
    ChannelEstimates,
    HourlyDashboard,
)
from firstlight.streaming.dau_job import DauJob, DauLocations
from firstlight.streaming.dedup import EventDayStore, StateDedup, TimelyDedup
from firstlight.streaming.events import EventTables
from firstlight.streaming.expiry import ExpiringDedup
from firstlight.streaming.health import (
    SlotMetrics,
    get_batch_metrics,
    crash_before_commit,
)
from firstlight.streaming.replay import (
    land_loads_incrementally,
    stream_backlog,
    split_records_into_loads,
    replay,
)
from firstlight.streaming.runner import await_all
from firstlight.topics.consumer import Consumer
from firstlight.topics.landing import TopicLanding
from firstlight.topics.store import PositionStore
from tests.helpers import (
    make_dau_row,
    make_dau_df,
    from_epoch_ms,
    make_log_json,
    to_epoch_ms,
    get_query_plan,
    make_record,
    make_records_df,
    requests,
    fetch_sql_rows,
    collect_sorted_rows,
)

DAY = "2024-03-04"
NOON_MS = to_epoch_ms(f"{DAY} 12:00")


@pytest.fixture
def build(spark, tmp_path):
    """Return a job factory that reuses the output and checkpoint directories to simulate a restart."""
    return lambda job_type: job_type(
        spark, str(tmp_path / "output"), str(tmp_path / "progress")
    )


def run_with_crashes(make_job, loads, target, method_name, after=False):
    """Run each load twice: first with an injected failure, then normally.

    The failure is raised before `target`'s `method_name` runs, or after it if `after` is true.
    """
    original_method = getattr(target, method_name)

    def inject_failure(*args):
        if after:
            original_method(*args)
        raise RuntimeError("crash on purpose")

    for stream in land_loads_incrementally(loads):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="on purpose"
        ):
            patch.setattr(target, method_name, inject_failure)
            await_all(make_job().start(stream, None))
        job = make_job()
        await_all(job.start(stream, None))
    return job


def read_state_keys(spark, checkpoint, column):
    return collect_sorted_rows(
        spark.read.format("statestore").load(str(checkpoint)), f"key.{column}"
    )


def seed_offset_store(spark, path, next_offset):
    store = PositionStore(spark, str(path))
    commit = (40, from_epoch_ms(NOON_MS), "app_start", "dau_group", 0, next_offset)
    store.seed(create_small_dataframe(spark, [commit], COMMIT_SCHEMA))
    return store


def test_dau_job_resumes_quarantines_and_recovers_from_crash(spark, tmp_path):
    locations = DauLocations.under(str(tmp_path))
    dau_table(spark, locations.table).append(
        make_dau_df(spark, make_dau_row("stored", DAY, "2024-03-01"))
    )
    store = seed_offset_store(spark, locations.positions, 1)
    first_load = [
        make_record(0, NOON_MS, "skipped"),
        make_record(1, NOON_MS, "a", uid="first"),
        make_record(2, NOON_MS, "a", NOON_MS - HOUR_MS, uid="earlier"),
        make_record(3, NOON_MS, "stored"),
        make_record(4, NOON_MS, ""),
    ]
    second_load = [
        first_load[1],
        make_record(5, NOON_MS + DAY_MS, "a", NOON_MS),
        make_record(0, NOON_MS + DAY_MS, "b", 5, 1),
    ]
    streams = land_loads_incrementally(
        [make_records_df(spark, *first_load), make_records_df(spark, *second_load)]
    )

    stream = next(streams)
    crash_before_commit(spark, locations, stream)
    job = DauJob(spark, locations)
    assert collect_sorted_rows(job.rows(), "mid") == [("a",), ("stored",)]
    assert collect_sorted_rows(store.positions(), "next_offset") == [(1,)]

    await_all(recovery_query := job.start(stream, None))
    await_all(next_query := job.start(next(streams), None))
    assert collect_sorted_rows(job.rows(), "doc_id", "index_day", "uid") == [
        ("1970-01-01_b", "2024-03-05", None),
        (f"{DAY}_a", DAY, "first"),
        (f"{DAY}_stored", "2024-03-01", None),
    ]
    assert collect_sorted_rows(
        job.writer.quarantine.read(), "record_offset", "reason"
    ) == [(4, "no_mid")]
    assert collect_sorted_rows(store.positions(), "partition_id", "next_offset") == [
        (0, 6),
        (1, 1),
    ]
    counts = collect_sorted_rows(
        job.batch_log(), "batch_no", "records_read", "rejected", "kept", "written"
    )
    assert counts == [(41, 4, 1, 1, 0), (42, 2, 0, 1, 1)]

    retained_df = make_records_df(
        spark, *first_load, *second_load, make_record(6, NOON_MS + 2 * DAY_MS, "unread")
    )
    progress = recovery_query.recentProgress + next_query.recentProgress
    metrics_df = get_batch_metrics(job, progress, retained_df).filter(
        "duration_ms > 0 AND memory_bytes > 0"
    )
    assert collect_sorted_rows(metrics_df, "batch_no", "backlog_records") == [
        (41, 3),
        (42, 1),
    ]


def test_dau_job_deduplicates_against_devices_upserted_between_runs(spark, tmp_path):
    job = DauJob(spark, DauLocations.under(str(tmp_path)))
    late_records = [
        make_record(n, NOON_MS + DAY_MS, mid, NOON_MS)
        for n, mid in enumerate("abc", start=1)
    ]
    streams = land_loads_incrementally(
        [
            make_records_df(spark, make_record(0, NOON_MS, "a")),
            make_records_df(spark, *late_records),
        ]
    )

    await_all(job.start(next(streams), None))
    writes_df = create_small_dataframe(
        spark, [(1, *make_dau_row("b", DAY))], SCHEMAS["dau_writes"]
    )
    upsert_writes(job.writer.table, writes_df)
    await_all(job.start(next(streams), None))
    assert collect_sorted_rows(job.rows(), "mid", "record_offset") == [
        ("a", 0),
        ("b", None),
        ("c", 3),
    ]


def test_dau_job_runs_with_processing_time_trigger(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = DauJob(spark, DauLocations.under(str(tmp_path)))
    query = job.start(stream_records(spark, input_dir), interval="100 milliseconds")
    try:
        for offset, mid in enumerate("aba"):
            writer = make_records_df(
                spark, make_record(offset, NOON_MS, mid)
            ).write.mode("append")
            writer.partitionBy("topic", "partition_id").parquet(input_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.rows(), "mid", "record_offset") == [
        ("a", 0),
        ("b", 1),
    ]


def test_landing_resumes_from_committed_offsets_without_checkpoint(spark, tmp_path):
    store = seed_offset_store(spark, tmp_path / "positions", 1)

    def make_landing(checkpoint_name="progress"):
        consumer = Consumer(
            store, "app_start", "dau_group", str(tmp_path / checkpoint_name)
        )
        return TopicLanding(spark, consumer, str(tmp_path / "table"))

    load_df = make_records_df(
        spark, *(make_record(offset, NOON_MS, "same text") for offset in (0, 1, 1, 4))
    )
    run_with_crashes(make_landing, [load_df], Consumer, "commit")
    replay([load_df], make_landing("new progress").start)

    assert collect_sorted_rows(make_landing().landed(), "record_offset") == [(1,), (4,)]
    commits = collect_sorted_rows(
        store.commits(), "commit_id", "next_offset", "consumed"
    )
    assert commits == [(40, 1, 0), (41, 5, 2)]


def test_collector_resumes_without_data_loss_or_duplicates(spark, build, tmp_path):
    input_dir = str(tmp_path / "inbox")
    bodies = [' {\n"start": 0 }', None, "{}"]
    for body in bodies:
        requests(spark, (NOON_MS, body)).write.mode("append").parquet(input_dir)
        await_all(build(Collector).watch(input_dir, interval=None))
    collector = build(Collector)
    assert collect_sorted_rows(collector.archived(), "body") == collect_sorted_rows(
        collector.routed(), "body"
    )
    routes = dict(zip(["app_start", "rejected", "app_event"], bodies))
    assert collect_sorted_rows(collector.routed(), "route", "body") == sorted(
        routes.items()
    )


def test_pipeline_stores_each_request_exactly_once_per_stage(spark, build):
    startup = make_log_json("a", NOON_MS)
    event = make_log_json("a", NOON_MS, start=False)
    bodies = [startup, None, event, make_log_json("", 1), startup]
    requests_df = requests(spark, *((NOON_MS, body) for body in bodies))
    loads = [
        requests_df.filter("request_id <= 2"),
        requests_df.filter("request_id > 2"),
    ]
    pipeline = run_with_crashes(
        lambda: build(LogsToReports), loads, LogsToReports, "_store", True
    )

    assert collect_sorted_rows(pipeline.collector.archived(), "request_id") == [
        (n,) for n in range(1, 6)
    ]
    assert collect_sorted_rows(
        pipeline.collector.routed(), "request_id", "route", "reason"
    ) == [
        (1, "app_start", None),
        (2, "rejected", "empty"),
        (3, "app_event", None),
        (4, "app_start", None),
        (5, "app_start", None),
    ]
    assert collect_sorted_rows(
        pipeline.writer.quarantine.read(), "request_id", "reason"
    ) == [(4, "no_mid")]
    assert collect_sorted_rows(pipeline.reports(), "hour_payload") == [
        ('{"yesterday":{},"today":{"12":1}}',)
    ]


@pytest.mark.parametrize(
    "job_type, crash, read, expected",
    [
        (
            StateDedup,
            (BatchOutput, "write", True),
            "read",
            [(DAY, "a", 0, 0, NOON_MS), (DAY, "b", 0, 2, NOON_MS)],
        ),
        (
            EventDayStore,
            (EventDayStore, "_store", True),
            "revisions",
            [(DAY, DAY, 0, 2, 2)],
        ),
        (
            HourlyDashboard,
            (HourlyDashboard, "_add", True),
            "read",
            [(DAY, "12", None, 2)],
        ),
        (ChannelEstimates, (Consumer, "commit"), "read", [(DAY, None, 3, 2)]),
        (SlotMetrics, (Consumer, "commit"), "read", [(NOON_MS, 3, 0, 1, 2)]),
    ],
    ids=["dedup", "event days", "hourly", "estimates", "metrics"],
)
def test_replayed_batches_and_refetched_records_count_once(
    spark, build, job_type, crash, read, expected
):
    refetched_record = make_record(0, NOON_MS, "a")
    second_load = [
        refetched_record,
        make_record(1, NOON_MS, "a", NOON_MS - HOUR_MS),
        make_record(2, NOON_MS, "b"),
    ]
    loads = [
        make_records_df(spark, refetched_record),
        make_records_df(spark, *second_load),
    ]
    job = run_with_crashes(lambda: build(job_type), loads, *crash)
    assert collect_sorted_rows(getattr(job, read)()) == expected


def test_daily_dedup_set_is_evicted_after_more_than_24_idle_hours(spark, build):
    arrivals_ms = [NOON_MS, NOON_MS + DAY_MS, NOON_MS + 2 * DAY_MS + 1]
    loads = [
        make_records_df(spark, make_record(n, arrival_ms, "a", NOON_MS))
        for n, arrival_ms in enumerate(arrivals_ms)
    ]
    job = run_with_crashes(lambda: build(ExpiringDedup), loads, Consumer, "commit")
    assert collect_sorted_rows(job.read(), "set_no", "record_offset") == [
        (1, 0),
        (2, 2),
    ]
    assert job.seen.periods() == {f"{DAY}_2"}


def test_expired_dedup_set_is_evicted_despite_crash_after_commit(spark, build):
    later_ms = NOON_MS + 2 * DAY_MS
    loads = [
        make_records_df(spark, make_record(n, arrival_ms, "a", NOON_MS))
        for n, arrival_ms in enumerate([NOON_MS, later_ms, later_ms])
    ]
    job = run_with_crashes(
        lambda: build(ExpiringDedup), loads, Consumer, "commit", after=True
    )
    assert collect_sorted_rows(job.read(), "set_no", "record_offset") == [
        (1, 0),
        (2, 1),
    ]
    assert job.seen.periods() == {f"{DAY}_2"}


def test_watermark_dedup_excludes_extreme_clock_skew_and_evicts_old_state(
    spark, build, tmp_path
):
    job = build(TimelyDedup)
    next_day_ms = NOON_MS + DAY_MS
    loads = [
        [
            make_record(0, NOON_MS, "ahead", next_day_ms),
            make_record(1, NOON_MS, "wild", NOON_MS + 400 * DAY_MS),
        ],
        [
            make_record(2, NOON_MS, "behind", NOON_MS - DAY_MS),
            make_record(3, next_day_ms + DAY_MS, "ahead", next_day_ms),
        ],
        [make_record(4, NOON_MS + 9 * DAY_MS, "recent")],
    ]
    replay([make_records_df(spark, *load) for load in loads], job.start)
    assert collect_sorted_rows(job.read(), "mid") == [
        ("ahead",),
        ("behind",),
        ("recent",),
    ]
    assert collect_sorted_rows(job.untimely(), "record_offset") == [(1,)]
    assert read_state_keys(spark, tmp_path / "progress/devices", "mid") == [("recent",)]


def test_active_windows_count_late_records_and_evict_closed_windows(
    spark, build, tmp_path
):
    job = build(ActiveWindows)
    first_record = make_record(0, NOON_MS, "a")
    late_record = make_record(0, NOON_MS + DAY_MS, "a", NOON_MS, topic="app_event")
    loads = [
        [first_record, make_record(1, NOON_MS + DAY_MS, "ahead", NOON_MS + 2 * DAY_MS)],
        [first_record, late_record, make_record(2, NOON_MS + 9 * DAY_MS, "z")],
    ]
    replay([make_records_df(spark, *load) for load in loads], job.start)
    noon_windows_df = job.read().filter(f"window_ms <= {NOON_MS}")
    assert collect_sorted_rows(noon_windows_df) == [
        (NOON_MS - 5 * MINUTE_MS, 1, 2, 1),
        (NOON_MS, 1, 2, 1),
    ]
    assert set(read_state_keys(spark, tmp_path / "progress", "subject")) == {
        ("0:2",),
        ("z",),
    }


def test_late_record_merges_sessions_and_closed_sessions_are_evicted(
    spark, build, tmp_path
):
    job = build(Sessions)
    gap_ms = 30 * MINUTE_MS
    later_ms = NOON_MS + 9 * DAY_MS
    initial_records = [
        make_record(n, NOON_MS + delta_ms, "a")
        for n, delta_ms in enumerate([0, 2 * gap_ms, 3 * gap_ms + 1])
    ]
    late_record = make_record(
        0, NOON_MS + 5 * HOUR_MS, "a", NOON_MS + gap_ms, topic="app_event"
    )
    loads = [
        make_records_df(spark, *initial_records),
        make_records_df(
            spark, initial_records[0], late_record, make_record(3, later_ms, "b")
        ),
    ]
    replay(loads, job.start)

    next_session_ms = NOON_MS + 3 * gap_ms + 1
    closed_sessions = [
        ("a", NOON_MS, NOON_MS + 2 * gap_ms, 3, 2),
        ("a", next_session_ms, next_session_ms, 1, 1),
    ]
    assert collect_sorted_rows(job.final.read()) == closed_sessions
    assert collect_sorted_rows(job.snapshot()) == [
        *closed_sessions,
        ("b", later_ms, later_ms, 1, 1),
    ]
    assert read_state_keys(spark, tmp_path / "progress", "mid") == [("b",)]


def test_followups_match_across_hours_and_out_of_order_batches(spark, build, tmp_path):
    job = build(StartupFollowups)
    startup_ms = NOON_MS - 10
    event_times_ms = [
        startup_ms + delta_ms for delta_ms in (-1, 20, MINUTE_MS, MINUTE_MS + 1)
    ]
    events = [
        make_record(n, NOON_MS, "a", ts, topic="app_event")
        for n, ts in enumerate(event_times_ms)
    ]
    startups = [
        make_record(0, NOON_MS + HOUR_MS, "a", startup_ms),
        make_record(1, NOON_MS + 9 * DAY_MS, "b"),
    ]
    replay(
        [make_records_df(spark, *events), make_records_df(spark, events[1], *startups)],
        job.start,
    )

    results = collect_sorted_rows(job.snapshot(), "mid", "followups", "first_after_ms")
    assert results == [("a", 2, 20), ("b", 0, None)]
    assert read_state_keys(spark, tmp_path / "progress", "mid") == [("b",)]


def test_finalized_followups_are_computed_once_and_not_broadcast(
    spark, build, monkeypatch
):
    job, plans = build(StartupFollowups), []
    original_write = job.final.write

    def capture_plan_and_write(rows, batch_no):
        plans.append(get_query_plan(rows))
        original_write(rows, batch_no)

    monkeypatch.setattr(job.final, "write", capture_plan_and_write)
    startups = [
        make_record(0, NOON_MS, "a"),
        make_record(1, NOON_MS, "a"),
        make_record(2, NOON_MS + 9 * DAY_MS, "b"),
    ]
    replay(
        [
            make_records_df(
                spark, *startups, make_record(0, NOON_MS + 5, "a", topic="app_event")
            )
        ],
        job.start,
    )

    results = collect_sorted_rows(
        job.final.read(), "record_offset", "followups", "first_after_ms"
    )
    assert results == [(0, 1, 5), (1, 1, 5)]
    (plan,) = plans
    assert "Broadcast" not in plan
    assert len(re.findall(r"^\(\d+\) InMemoryTableScan", plan, re.MULTILINE)) == 2


def test_replay_splits_by_timestamp_regardless_of_offset_order(spark):
    reverse_time_df = make_records_df(
        spark, *(make_record(n, NOON_MS - n, "a") for n in range(6))
    )
    assert [
        load.count() for load in split_records_into_loads(reverse_time_df, count=3)
    ] == [2, 2, 2]


@pytest.mark.parametrize("cuts", [[[5, 1, 6]], [[5], [1, 6, 5]], [[5], [1], [1, 6]]])
def test_out_of_order_offsets_count_once_regardless_of_batching(spark, tmp_path, cuts):
    job = DauJob(spark, DauLocations.under(str(tmp_path)))
    replay(
        [
            make_records_df(spark, *(make_record(n, NOON_MS, f"d{n}") for n in offsets))
            for offsets in cuts
        ],
        job.start,
    )
    assert collect_sorted_rows(job.rows(), "mid") == [("d1",), ("d5",), ("d6",)]
    assert collect_sorted_rows(
        job.consumer.store.positions(), "next_offset", "consumed"
    ) == [(7, 3)]


def test_consumed_offsets_survive_compaction_and_rewind_writes_no_duplicates(
    spark, tmp_path
):
    store = seed_offset_store(spark, tmp_path / "positions", 1)
    consumer = Consumer(store, "app_start", "dau_group", str(tmp_path / "progress"))
    landing = TopicLanding(spark, consumer, str(tmp_path / "table"))
    loads = [[63, 2**40], [0, 2, 63, 64]]
    load_dfs = [
        make_records_df(spark, *(make_record(n, NOON_MS, "a") for n in load))
        for load in loads
    ]
    for stream in land_loads_incrementally(load_dfs):
        await_all(landing.start(stream, None))
        store.compact()
    assert collect_sorted_rows(store.commits(), "next_offset", "consumed") == [
        (2**40 + 1, 4)
    ]

    store.seek("app_start", "dau_group", {0: 0})
    await_all(landing.start(stream, None))
    assert collect_sorted_rows(landing.landed(), "record_offset") == [
        (0,),
        (2,),
        (63,),
        (64,),
        (2**40,),
    ]


def test_rewind_restores_missing_rows_in_bounded_batches(spark, tmp_path):
    locations = DauLocations.under(str(tmp_path))
    existing_df = make_dau_df(spark, make_dau_row("d0", DAY), make_dau_row("d2", DAY))
    dau_table(spark, locations.table).append(existing_df)
    store = seed_offset_store(spark, locations.positions, 4)
    job = DauJob(spark, locations)
    limit = spark.sparkContext.defaultParallelism + 4
    retained_df = make_records_df(
        spark, *(make_record(n, NOON_MS + n, f"d{n}") for n in range(2 * limit))
    )
    stream = stream_backlog(retained_df, batches=1, max_records=limit)

    await_all(job.start(stream, None))
    assert find_rewind_offsets(retained_df, job.rows()) == {0: 1}
    store.seek("app_start", "dau_group", {0: 1})
    await_all(job.start(stream, None))
    job.tidy()
    assert sorted(collect_sorted_rows(job.rows(), "mid")) == sorted(
        (f"d{n}",) for n in range(2 * limit)
    )
    assert max(collect_sorted_rows(job.batch_log(), "records_read")) <= (limit,)
    assert job.consumer.positions("app_start") == {0: 2 * limit}


def test_recent_days_are_looked_up_in_state_and_others_in_index(
    spark, tmp_path, monkeypatch
):
    locations = DauLocations.under(str(tmp_path))
    day_5_ms = NOON_MS + 5 * DAY_MS
    day_40_ms = NOON_MS + 40 * DAY_MS
    existing_df = make_dau_df(
        spark, make_dau_row("stored", DAY), make_dau_row("ancient", "2023-01-01")
    )
    dau_table(spark, locations.table).append(existing_df)
    loads = [
        [(NOON_MS, "stored", NOON_MS), (NOON_MS, "a", NOON_MS)],
        [(NOON_MS, "early", day_5_ms), (NOON_MS, "ancient", to_epoch_ms("2023-01-01"))],
        [(day_5_ms, "early", day_5_ms), (day_40_ms, "now", day_40_ms)],
        [(day_40_ms, "now", day_40_ms)],
        [
            (day_40_ms, "a", NOON_MS),
            (day_40_ms, "stored", NOON_MS),
            (day_40_ms, "straggler", NOON_MS),
        ],
        [(day_40_ms, "straggler", NOON_MS)],
    ]
    partitions_read, original_read = [], Table.read

    def spy_on_read(table, partitions=None):
        if table.partition_by == "shelf":
            partitions_read.append(
                {
                    partition
                    for partition in partitions
                    if not partition.endswith("side")
                }
            )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_on_read)
    job = DauJob(spark, locations)
    offsets = iter(range(99))
    load_dfs = [
        make_records_df(spark, *(make_record(next(offsets), *row) for row in load))
        for load in loads
    ]
    replay(load_dfs, job.start)
    expected_mids = ["a", "ancient", "early", "now", "stored", "straggler"]
    assert collect_sorted_rows(job.rows(), "mid") == [(mid,) for mid in expected_mids]
    assert partitions_read == [set(), {"2024-03-09"}, set(), set(), {DAY}, {DAY}]
    assert read_state_keys(spark, job.consumer.checkpoint, "mid") == [("now",)]


def test_processing_time_runs_skip_state_scan_and_deduplicate_evicted_keys(
    spark, tmp_path
):
    job = DauJob(spark, DauLocations.under(str(tmp_path)))
    day_40_ms = NOON_MS + 40 * DAY_MS
    runs = [
        ("1 second", [(NOON_MS, "a", NOON_MS)]),
        (None, [(day_40_ms, "b", day_40_ms)]),
        (None, [(day_40_ms, "b", day_40_ms)]),
        (
            "1 second",
            [
                (day_40_ms, "a", NOON_MS),
                (day_40_ms, "b", day_40_ms),
                (day_40_ms, "c", NOON_MS),
            ],
        ),
        ("1 second", [(day_40_ms, "a", NOON_MS), (day_40_ms, "d", day_40_ms)]),
        (
            None,
            [
                (day_40_ms, "a", NOON_MS),
                (day_40_ms, "c", NOON_MS),
                (day_40_ms, "d", day_40_ms),
            ],
        ),
    ]
    offsets = iter(range(99))
    loads = [
        make_records_df(spark, *(make_record(next(offsets), *row) for row in rows))
        for _, rows in runs
    ]
    for (interval, _), stream in zip(runs, land_loads_incrementally(loads)):
        query = job.start(stream, interval)
        query.processAllAvailable()
        query.stop()
        assert ("watermark" in query.recentProgress[0].eventTime) == (interval is None)
    assert collect_sorted_rows(job.rows(), "mid") == [(mid,) for mid in "abcd"]
    assert read_state_keys(spark, job.consumer.checkpoint, "mid") == [("b",), ("d",)]


def test_slow_batch_is_reported_as_lagging(spark, tmp_path):
    job = DauJob(
        spark, DauLocations.under(str(tmp_path)), before_commit=lambda _: time.sleep(5)
    )
    retained_df = make_records_df(
        spark, make_record(0, NOON_MS, "a"), make_record(1, NOON_MS + 9 * DAY_MS, "b")
    )
    await_all(query := job.start(next(land_loads_incrementally([retained_df])), None))
    assert collect_sorted_rows(
        get_batch_metrics(job, query.recentProgress, retained_df), "keeps_up"
    ) == [(False,)]


def test_event_items_are_stored_once_in_each_table(spark, build):
    # The logs are synthetic test data.
    items = (
        '"screen":{"label":"a\\u0062","stay_ms":"-7"},"fault":{"code":1.0,"trace":2.50},'
        '"taps":[3,{"slot":"04","ts":9},null,{},"{}"]'
    )
    multi_item_record = (
        "app_event",
        0,
        0,
        from_epoch_ms(NOON_MS),
        f'{{"common":{{"mid":"a"}},"ts":5,{items}}}',
    )
    invalid_record = ("app_start", 0, 0, from_epoch_ms(NOON_MS), f"{{{items}}}")
    no_items_payload = '{"common":{"mid":"a"},"ts":5,"screen":[],"taps":{}}'
    no_items_record = ("app_start", 0, 1, from_epoch_ms(NOON_MS), no_items_payload)
    loads = [
        make_records_df(spark, multi_item_record, multi_item_record, invalid_record),
        make_records_df(spark, multi_item_record, no_items_record),
    ]
    job = run_with_crashes(lambda: build(EventTables), loads, Consumer, "commit")
    assert collect_sorted_rows(
        job.read(), "kind", "item_no", "label", "stay_ms", "slot", "code", "trace"
    ) == [
        ("fault", 1, None, None, None, None, "2.50"),
        ("screen", 1, "ab", -7, None, None, None),
        ("tap", 2, None, None, 4, None, None),
        ("tap", 4, None, None, None, None, None),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "topic", "reason") == [
        ("app_start", "no_mid")
    ]


def test_dedup_keeps_min_offset_within_selected_partition(spark, data_dir):
    emitted = collect_sorted_rows(queries.stream_dedup(spark, data_dir))
    allowed = set(fetch_sql_rows(sql.MIN_OFFSET_RECORDS, data_dir))
    assert sorted(row[:2] for row in emitted) == sorted({row[:2] for row in allowed})
    assert set(emitted) <= allowed


def test_watermark_dedup_emits_each_on_time_device_day_once(spark, data_dir):
    emitted = collect_sorted_rows(queries.stream_dedup_timely(spark, data_dir))
    allowed = {
        (dt, mid): times
        for dt, mid, times in fetch_sql_rows(sql.TIMELY_STARTUP_TIMESTAMPS, data_dir)
    }
    assert sorted(row[:2] for row in emitted) == sorted(allowed)
    assert all(ts in allowed[dt, mid] for dt, mid, ts in emitted)


def test_batch_latency_metrics_cover_all_topic_records(spark, sample_dir):
    batches = (
        queries.stream_batch_latency(spark, sample_dir).orderBy("batch_no").collect()
    )
    [(total,)] = fetch_sql_rows(f"SELECT count(*) FROM {sql.START_RECORDS}", sample_dir)
    assert len(batches) >= 8
    assert batches[0].records_read + batches[0].backlog_records == total
    assert batches[-1].backlog_records == 0
