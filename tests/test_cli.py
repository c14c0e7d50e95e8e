import json

import pytest

from firstlight.cli import main
from firstlight.plans.settings import fallback_settings
from firstlight.sources.datasets import SCHEMAS, create_small_dataframe
from tests.helpers import (
    from_epoch_ms,
    make_log_json,
    to_epoch_ms,
    make_record,
    make_records_df,
    requests,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run(command: str) -> list[str]:
        main(command.split())
        return capsys.readouterr().out.splitlines()

    return run


def test_ingestion_backfill_compaction_and_reports_end_to_end(spark, tmp_path, run):
    table_arg = f"--table {tmp_path}/out/dau"
    for mid, time in zip(
        "aab", ["2024-02-29 07:00", "2024-03-01 09:00", "2024-03-01 09:30"]
    ):
        requests_df = requests(
            spark, (to_epoch_ms(time), make_log_json(mid, to_epoch_ms(time)))
        )
        requests_df.write.mode("append").parquet(f"{tmp_path}/in")
    run(
        f"chain --inbox {tmp_path}/in --output {tmp_path}/out --progress {tmp_path}/state --once"
    )
    date_args = "--first-day 2024-03-01 --last-day 2024-03-01"
    run(f"backfill {table_arg} --requests {tmp_path}/out/archive {date_args}")

    assert run(f"compact {table_arg}") == ["2 files before, 2 after"]
    assert run(
        f"total {table_arg} --name devices 2024-03-01 2024-02-30 2031-01-01"
    ) == [
        '[{"id":"dau","name":"devices","value":2}]',
        "bad_date",
        '[{"id":"dau","name":"devices","value":0}]',
    ]
    assert run(f"hourly {table_arg} 2024-03-01") == [
        '{"yesterday":{"07":1},"today":{"09":2}}'
    ]


def test_dau_job_uses_configured_time_zone(spark, tmp_path, run):
    make_records_df(
        spark, make_record(0, to_epoch_ms("2024-02-29 17:00"), "a")
    ).write.parquet(f"{tmp_path}/in")
    run(f"--zone Asia/Shanghai dau --inbox {tmp_path}/in --folder {tmp_path} --once")
    output = run(f"hourly --table {tmp_path}/table 2024-03-02")
    assert output == ['{"yesterday":{"01":1},"today":{}}']


def test_log_lines_are_collected_published_and_consumed(spark, tmp_path, run):
    (tmp_path / "in").mkdir()
    lines = [
        make_log_json("a", 5),
        "not a log",
        make_log_json("a", 5),
        make_log_json("b", 5, start=False),
    ]
    (tmp_path / "in/app.log").write_text("\n".join(lines))
    path_args = f"--output {tmp_path}/out --progress {tmp_path}/collecting"
    run(f"collect --lines --inbox {tmp_path}/in {path_args} --once")
    for _ in range(2):
        run(f"publish --requests {tmp_path}/out/archive --output {tmp_path}/topics")
    path_args = f"--output {tmp_path}/days --progress {tmp_path}/storing"
    run(f"stream event-days --inbox {tmp_path}/topics {path_args} --once")

    assert spark.read.parquet(f"{tmp_path}/out/archive").count() == 4
    assert spark.read.parquet(f"{tmp_path}/topics").count() == 3
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/days"), "doc_id") == [
        ("1970-01-01_a",)
    ]


def test_split_file_uses_first_line_for_dau_and_gives_duplicates_distinct_ids(
    spark, tmp_path, run
):
    (tmp_path / "in").mkdir()
    lines = [
        make_log_json("a", to_epoch_ms(f"2024-03-01 {hour:02d}:00"))
        for hour in [*range(1, 20), 19]
    ]
    (tmp_path / "in/app.log").write_text("\n".join(lines))
    path_args = (
        f"--inbox {tmp_path}/in --output {tmp_path}/out --progress {tmp_path}/state"
    )
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        run(f"chain --lines {path_args} --once")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/dau"), "hr") == [
        ("01",)
    ]
    archived = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/archive"), "request_id", "body"
        )
    )
    assert list(archived.values()) == lines


def test_quarantine_replay_and_device_erasure(spark, tmp_path, run):
    ts = to_epoch_ms("2024-03-01 09:00")
    requests(
        spark, (ts, make_log_json("a", ts)), (ts, make_log_json("", ts))
    ).write.parquet(f"{tmp_path}/in")
    repairs_df = create_small_dataframe(
        spark,
        [(1, 2, from_epoch_ms(ts), make_log_json("b", ts))],
        SCHEMAS["log_repairs"],
    )
    repairs_df.write.parquet(f"{tmp_path}/repairs")
    archive_path = f"{tmp_path}/out/archive"
    table_arg = f"--table {tmp_path}/out/dau"

    run(
        f"chain --inbox {tmp_path}/in --output {tmp_path}/out --progress {tmp_path}/state --once"
    )
    run(f"validate --requests {archive_path} --quarantine {tmp_path}/bad")
    output = run(
        f"replay --quarantine {tmp_path}/bad --repairs {tmp_path}/repairs {table_arg}"
    )
    assert output == ["released 1 requests and added 1 rows"]
    assert run(f"erase --archive {archive_path} {table_arg} a") == [
        "archive 2024-03-01: erased 1 of 2 rows",
        "dau 2024-03-01: erased 1 of 2 rows",
    ]


def test_rewind_reprocesses_skipped_records(spark, tmp_path, run):
    ts = to_epoch_ms("2024-03-01 09:00")
    make_records_df(
        spark, *(make_record(n, ts, f"d{n}") for n in range(3))
    ).write.parquet(f"{tmp_path}/in")
    folder_arg = f"--folder {tmp_path}/job"
    for target_arg, expected_count in [
        ("--to 0 2", 1),
        (f"--to-lost-writes {tmp_path}/in", 3),
    ]:
        run(f"rewind {folder_arg} {target_arg}")
        run(f"dau {folder_arg} --inbox {tmp_path}/in --max-files 2 --once")
        assert spark.read.parquet(f"{tmp_path}/job/table").count() == expected_count


def test_single_run_writes_open_sessions(spark, tmp_path, run):
    make_records_df(
        spark, make_record(0, to_epoch_ms("2024-03-01"), "a")
    ).write.parquet(f"{tmp_path}/in")
    path_args = (
        f"--inbox {tmp_path}/in --output {tmp_path}/out --progress {tmp_path}/state"
    )
    run(f"stream sessions {path_args} --once")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/open"), "mid") == [
        ("a",)
    ]


def test_search_prints_requested_page(sample_dir, run):
    lines = run(
        f"search --films {sample_dir}/films.parquet --text red --page-from 5 --page-size 2"
    )
    assert [json.loads(line)["hit_no"] for line in lines] == [6, 7]


def test_named_query_writes_result(spark, sample_dir, tmp_path, run):
    run(f"query dau_total --data-dir {sample_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").columns == ["index_day", "dau"]
