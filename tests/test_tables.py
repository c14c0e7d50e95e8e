"""Tests for table writes: which partitions they rewrite and how they recover from crashes."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from firstlight.dau import queries, sql
from firstlight.dau.erasure import erase_devices
from firstlight.dau.profiles import DeviceProfiles
from firstlight.dau.repairs import replay_repairs
from firstlight.dau.rows import LINEAGE_COLUMNS, dau_table, deduplicate_by_arrival
from firstlight.dau.upkeep import upsert_writes, backfill
from firstlight.documents.store import DocumentStore
from firstlight.logs.archive import (
    archive_table,
    quarantine_table,
    read_text_archive,
    write_text_archive,
)
from firstlight.logs.parse import get_bad_logs, startups, with_ingest_date
from firstlight.operators.merge import UpsertReport, compact
from firstlight.reports.answers import read_total_report
from firstlight.reports.drill import snapshot_reports_around_crash
from firstlight.sources.datasets import SCHEMAS, create_small_dataframe
from firstlight.sources.table import Table, unshuffled
from firstlight.topics.store import PositionStore
from tests.helpers import (
    assert_matches_sql,
    list_data_files,
    make_dau_row,
    make_dau_df,
    from_epoch_ms,
    make_log_json,
    to_epoch_ms,
    requests,
    collect_sorted_rows,
)

MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
STORED_ROWS = [
    make_dau_row("a", MONDAY, uid="1"),
    make_dau_row("a", TUESDAY, uid="1"),
    make_dau_row("b", TUESDAY, uid="2"),
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    table = dau_table(spark, str(tmp_path))
    table.append(make_dau_df(spark, *STORED_ROWS))
    return table


def stored_rows(table):
    return collect_sorted_rows(table.read().drop(*LINEAGE_COLUMNS))


def writes(spark, *rows):
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], SCHEMAS["dau_writes"]
    )


def crash_during_overwrite(table, day, operation):
    """Run `operation`, crashing after partition `day` is cleared but before new files are moved in."""
    original_publish = Table._publish

    def clear_partition_and_crash(*_):
        original_publish(table, table._placeholders([day]))
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_publish", clear_partition_and_crash)
        operation()
    assert table._read_folders({day}).isEmpty()


def test_missing_partition_reads_as_empty_with_same_schema(table):
    assert table.read([WEDNESDAY]).isEmpty()
    assert table.read([WEDNESDAY]).dtypes == table.read().dtypes


def test_upsert_replaces_whole_rows_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    original_files = list_data_files(tmp_path / f"index_day={MONDAY}")
    updated_row = make_dau_row("b", TUESDAY, hr="01")
    inserted_row = make_dau_row("c", WEDNESDAY)
    writes_df = writes(
        spark, make_dau_row("b", TUESDAY, uid="9"), inserted_row, updated_row
    )
    expected = [*STORED_ROWS[:2], updated_row, inserted_row]

    assert upsert_writes(table, writes_df) == UpsertReport(
        writes_applied=3, partitions_rewritten=2
    )
    assert stored_rows(table) == expected
    upsert_writes(table, writes_df)
    assert upsert_writes(table, writes(spark)) == UpsertReport(0, 0)
    assert stored_rows(table) == expected
    assert list_data_files(tmp_path / f"index_day={MONDAY}") == original_files


def test_interrupted_upsert_recovers_exactly_once_without_data_loss(spark, table):
    first = make_dau_row("c", TUESDAY, uid="first")
    second = make_dau_row("c", TUESDAY, uid="second")
    crash_during_overwrite(
        table, TUESDAY, lambda: upsert_writes(table, writes(spark, first))
    )
    upsert_writes(table, writes(spark, second))
    table.recover()
    assert stored_rows(table) == [*STORED_ROWS, second]


def test_reports_are_correct_and_read_only_after_crash(spark, table, tmp_path):
    crash_during_overwrite(
        table,
        TUESDAY,
        lambda: upsert_writes(table, writes(spark, make_dau_row("c", TUESDAY))),
    )
    original_files = set(tmp_path.rglob("*"))
    report_df = read_total_report(spark, table.path, [MONDAY, TUESDAY])
    assert collect_sorted_rows(report_df, "report_id", "dau") == [(1, 1), (2, 3)]
    assert stored_rows(table) == [*STORED_ROWS, make_dau_row("c", TUESDAY)]
    assert set(tmp_path.rglob("*")) == original_files


def test_report_snapshots_around_crash_read_complete_partitions(spark, table):
    writes_df = writes(
        spark, make_dau_row("b", TUESDAY, hr="07"), make_dau_row("c", WEDNESDAY)
    )
    one_hour_json = '{"08":1}'
    two_hours_json = '{"07":1,"08":1}'
    assert collect_sorted_rows(snapshot_reports_around_crash(table, writes_df)) == [
        (MONDAY, 1, 1, 1, one_hour_json, one_hour_json, one_hour_json),
        (TUESDAY, 2, 2, 2, '{"08":2}', two_hours_json, two_hours_json),
        (WEDNESDAY, 0, 1, 1, "{}", one_hour_json, one_hour_json),
    ]


def test_upsert_does_not_shuffle_existing_rows(spark, table, monkeypatch):
    plans, original_writer = [], Table._writer

    def spy_writer(table, df, layout):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert layout is unshuffled
        return original_writer(table, df, layout)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    upsert_writes(table, writes(spark, make_dau_row("b", TUESDAY)))
    above_first_scan = [plan[: plan.index("FileScan")] for plan in plans]
    assert "BroadcastHashJoin" in above_first_scan[0]
    assert not any("Exchange" in plan for plan in above_first_scan)


@pytest.mark.parametrize("failing_step", ["append", "_publish"])
def test_interrupted_repair_replay_creates_no_duplicates(
    spark, table, tmp_path, failing_step
):
    ts = to_epoch_ms(f"{TUESDAY} 08:00")
    quarantine = quarantine_table(spark, str(tmp_path / "_quarantine"))
    # The malformed payloads are synthetic test data.
    quarantine.append(get_bad_logs(requests(spark, *((ts - i, "{") for i in range(6)))))
    repair_specs = [(1, "c"), (2, "c"), (3, "b"), (4, "d"), (4, ""), (99, "e")]
    submitted_at = from_epoch_ms(to_epoch_ms(WEDNESDAY))
    rows = [
        (i, request_id, submitted_at, make_log_json(mid, ts))
        for i, (request_id, mid) in enumerate(repair_specs)
    ]
    repairs_df = create_small_dataframe(
        spark, [*rows, (9, 5, from_epoch_ms(ts), "{}")], SCHEMAS["log_repairs"]
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, failing_step, Mock(side_effect=SimulatedCrash))
        replay_repairs(quarantine, repairs_df, table)
    for _ in range(2):
        replay_repairs(quarantine, repairs_df, table)
        assert stored_rows(table) == [
            *STORED_ROWS,
            make_dau_row("c", TUESDAY, WEDNESDAY),
        ]
    assert collect_sorted_rows(table.read([WEDNESDAY]), "request_id", "repair_id") == [
        (2, 1)
    ]
    quarantined_rows = collect_sorted_rows(quarantine.read(), "request_id", "reason")
    assert quarantined_rows == [(4, "not_object"), (6, "not_object")]


def test_retrying_interrupted_erasure_removes_device_from_all_files(
    spark, table, tmp_path
):
    # The malformed payloads are synthetic test data.
    erased_bodies = [
        make_log_json("b", None),
        '{"common":{"mid":"\\u0062"}}',
        '{"mid":"b"',
    ]
    retained_bodies = [None, make_log_json("B", 1, uid="b"), "{b}"]
    archive = archive_table(spark, str(tmp_path / "_archive"))
    requests_df = requests(
        spark,
        *((to_epoch_ms(MONDAY), body) for body in erased_bodies + retained_bodies),
    )
    archive.append(with_ingest_date(requests_df))
    original_files = list_data_files(tmp_path / f"index_day={MONDAY}")
    crash_during_overwrite(
        table, TUESDAY, lambda: upsert_writes(table, writes(spark, STORED_ROWS[1]))
    )
    crash_during_overwrite(
        archive, MONDAY, lambda: erase_devices(["b"], archive, table)
    )

    erasure_report = collect_sorted_rows(erase_devices(["b"], archive, table))
    assert erasure_report == [
        ("archive", MONDAY, 3, 0, 3),
        ("dau", MONDAY, 1, 0, 1),
        ("dau", TUESDAY, 2, 1, 1),
    ]
    assert {body for (body,) in collect_sorted_rows(archive.read(), "body")} == set(
        retained_bodies
    )
    rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert not [
        row for row in rows if row.get("mid") == "b" or row.get("body") in erased_bodies
    ]
    assert list_data_files(tmp_path / f"index_day={MONDAY}") == original_files


def test_backfill_clears_partition_containing_only_in_range_rows(
    spark, table, tmp_path
):
    original_files = list_data_files(tmp_path / f"index_day={MONDAY}")
    late_logs_df = requests(
        spark,
        (to_epoch_ms(WEDNESDAY), make_log_json("c", to_epoch_ms(f"{TUESDAY} 08:00"))),
    )
    crash_during_overwrite(
        table, TUESDAY, lambda: backfill(table, late_logs_df, TUESDAY, TUESDAY)
    )
    for _ in range(2):
        backfill(table, late_logs_df, TUESDAY, TUESDAY)
        assert stored_rows(table) == [
            STORED_ROWS[0],
            make_dau_row("c", TUESDAY, WEDNESDAY),
        ]
    assert list_data_files(tmp_path / f"index_day={MONDAY}") == original_files


def test_backfill_without_logs_deletes_rows_in_range(spark, table):
    backfill(table, requests(spark), TUESDAY, WEDNESDAY)
    assert stored_rows(table) == STORED_ROWS[:1]


@pytest.mark.parametrize("first, last", [(TUESDAY, MONDAY), ("2024-3-4", TUESDAY)])
def test_backfill_rejects_invalid_date_range(spark, table, first, last):
    with pytest.raises(ValueError):
        backfill(table, requests(spark), first, last)


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(
    spark, table, tmp_path
):
    original_files = list_data_files(tmp_path / f"index_day={MONDAY}")
    extra_row = make_dau_row("c", TUESDAY)
    table.append(make_dau_df(spark, extra_row))
    crash_during_overwrite(table, TUESDAY, lambda: compact(table))

    assert collect_sorted_rows(compact(table), "index_day", "files_after") == [
        (MONDAY, 1),
        (TUESDAY, 1),
    ]
    assert stored_rows(table) == [*STORED_ROWS, extra_row]
    assert list_data_files(tmp_path / f"index_day={MONDAY}") == original_files


def test_interrupted_commit_compaction_preserves_offsets(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path))
    for offset in (2, 7, 3, 4):
        store.seek("t", "g", {0: offset})
    crash_during_overwrite(store.table, max(store.table.partitions()), store.compact)
    assert collect_sorted_rows(store.positions(), "next_offset") == [(4,)]

    store.seek("t", "g", {0: 9})
    for _ in range(2):
        store.compact()
        assert collect_sorted_rows(store.commits(), "commit_id", "next_offset") == [
            (2, 7),
            (3, 3),
            (5, 9),
        ]


def test_compaction_preserves_lineage(spark, table):
    table.append(
        make_dau_df(spark, make_dau_row("c", MONDAY)).withColumn(
            "record_offset", lit(2**40)
        )
    )
    compact(table)
    assert collect_sorted_rows(table.read([MONDAY]), "mid", "record_offset") == [
        ("a", None),
        ("c", 2**40),
    ]


def test_compaction_writes_multiple_files_for_large_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day STRING, id BIGINT", "day")
    df = spark.range(0, 40_000, numPartitions=20).withColumn("day", lit(MONDAY))
    table.append(df, unshuffled)
    total_bytes = sum(file.stat().st_size for file in list_data_files(tmp_path))

    [(_, files_before, files_after)] = collect_sorted_rows(
        compact(table, target_file_bytes=total_bytes // 5)
    )
    assert files_before == 20 and 1 < files_after <= 6
    assert table.read().distinct().count() == table.read().count() == 40_000


def test_compaction_preserves_all_sample_rows(spark, sample_dir):
    daily_stats_df = queries.dau_table_compact(spark, sample_dir)
    assert_matches_sql(
        daily_stats_df.drop("files_before", "files_after"),
        sql.DAY_STATISTICS,
        sample_dir,
    )
    assert set(collect_sorted_rows(daily_stats_df, "files_before", "files_after")) == {
        (3, 1)
    }


def test_table_rebuild_is_idempotent(spark, tmp_path):
    table = dau_table(spark, str(tmp_path))
    ts = to_epoch_ms(f"{MONDAY} 08:00")
    logs_df = requests(
        spark, (ts, make_log_json("a", ts)), (ts + 1, make_log_json("a", ts - 5))
    )
    for _ in range(2):
        table.overwrite(deduplicate_by_arrival(startups(logs_df)))
    assert stored_rows(table) == [make_dau_row("a", MONDAY)]


def test_text_archive_write_is_idempotent(spark, tmp_path):
    assert read_text_archive(spark, str(tmp_path)).isEmpty()
    monday_df = requests(
        spark, *((to_epoch_ms(MONDAY), body) for body in ["a\r\nb", "", "", None])
    )
    for day_df in (monday_df, requests(spark, (to_epoch_ms(TUESDAY), "c")), monday_df):
        write_text_archive(day_df, str(tmp_path))
    lines = collect_sorted_rows(read_text_archive(spark, str(tmp_path)))
    assert lines == [(MONDAY, ""), (MONDAY, ""), (MONDAY, "a  b"), (TUESDAY, "c")]


def test_text_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [
        (day, body) for day in (MONDAY, TUESDAY) for body in ["\ufeff{}", "\ufeff"] * 6
    ]
    lines.append((TUESDAY, "plain"))
    requests_df = requests(spark, *((to_epoch_ms(day), body) for day, body in lines))
    write_text_archive(requests_df, str(tmp_path))
    assert collect_sorted_rows(read_text_archive(spark, str(tmp_path))) == sorted(lines)


def test_full_buckets_split_and_small_put_rewrites_one_bucket(
    spark, tmp_path, monkeypatch
):
    def make_puts_df(start, end):
        columns = (
            "id AS put_id",
            "'c' AS index_name",
            "string(id % 5000) AS doc_id",
            "id AS n",
        )
        return spark.range(start, end).selectExpr(*columns)

    store = DocumentStore(spark, str(tmp_path), fields="n BIGINT")
    with monkeypatch.context() as patch:
        patch.setattr("firstlight.sources.buckets.MAX_BUCKET_BYTES", 3000)
        store.put(make_puts_df(0, 5000))
    original_files = list_data_files(tmp_path / "documents")
    store.put(make_puts_df(5000, 5001))
    assert (
        len(original_files) > 32
        and len(original_files - list_data_files(tmp_path / "documents")) == 1
    )
    assert collect_sorted_rows(
        store.documents().selectExpr("count(*)", "min(n)", "max(n)")
    ) == [(5000, 1, 5000)]


def test_profiles_ignore_replays_and_duplicates_but_merge_late_data(spark, tmp_path):
    profiles = DeviceProfiles(spark, str(tmp_path))
    late_df = make_dau_df(
        spark,
        make_dau_row("a", TUESDAY, WEDNESDAY, uid="copy", ch="copy", vc="copy"),
        make_dau_row("a", MONDAY, WEDNESDAY, uid="old", vc="v1"),
    )
    for batch_df in (
        make_dau_df(spark, make_dau_row("a", TUESDAY, uid="", ch="web", vc="v2")),
        late_df,
        late_df,
    ):
        profiles.merge(batch_df)
    assert collect_sorted_rows(profiles.read()) == [
        ("a", MONDAY, TUESDAY, 2, None, "v2", "old")
    ]


def test_document_store_ignores_stale_writes_and_reports_missing_ids_once(
    spark, tmp_path
):
    store = DocumentStore(spark, str(tmp_path), fields="title STRING")
    schema = "put_id BIGINT, index_name STRING, doc_id STRING, title STRING"
    older_df = create_small_dataframe(
        spark, [(1, "c", "01", "old"), (2, "c", "", "lost")], schema
    )
    for puts_df in (
        older_df,
        create_small_dataframe(spark, [(3, "c", "01", None)], schema),
        older_df,
    ):
        store.put(puts_df)
    assert collect_sorted_rows(store.documents()) == [("c", "01", None, 3)]
    assert collect_sorted_rows(store.rejects()) == [("c", "", "lost", 2)]
