"""Helpers for building small test inputs and comparing results."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from firstlight.sources.datasets import (
    DAU_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SCHEMAS,
    create_small_dataframe,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_ms(text: str) -> int:
    """Convert a UTC timestamp string such as `2024-03-01 07:30` to epoch milliseconds."""
    timestamp = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def from_epoch_ms(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def make_log_json(mid, ts, start=True, **common) -> str:
    log = {"common": {"mid": mid, **common}, "ts": ts}
    return json.dumps({**log, "start": {"entry": "icon"}} if start else log)


def requests(spark, *arrivals):
    """Build a requests DataFrame from `(arrival_ms, body)` pairs, with IDs starting at 1."""
    rows = [
        (n, from_epoch_ms(arrival_ms), None, body)
        for n, (arrival_ms, body) in enumerate(arrivals, start=1)
    ]
    return create_small_dataframe(spark, rows, REQUEST_SCHEMA)


def make_record(
    offset, arrival_ms, mid, ts=None, partition=0, topic="app_start", **common
) -> tuple:
    """Build a topic record. The event time `ts` defaults to `arrival_ms`."""
    payload = make_log_json(
        mid, arrival_ms if ts is None else ts, topic == "app_start", **common
    )
    return topic, partition, offset, from_epoch_ms(arrival_ms), payload


def make_records_df(spark, *rows):
    return create_small_dataframe(spark, rows, RECORD_SCHEMA)


def make_dau_row(
    mid, dt, index_day=None, hr="08", uid=None, ar=None, ch=None, vc=None
) -> tuple:
    return (
        f"{dt}_{mid}",
        index_day or dt,
        mid,
        uid,
        ar,
        ch,
        vc,
        dt,
        hr,
        to_epoch_ms(f"{dt} {hr}:00"),
    )


def make_dau_df(spark, *rows):
    return create_small_dataframe(spark, rows, DAU_SCHEMA)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(directory) -> set[Path]:
    """List Parquet files recursively, skipping top-level entries that start with `_`."""
    files = Path(directory).rglob("*.parquet")
    return {
        file for file in files if not str(file.relative_to(directory)).startswith("_")
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that `df` and the SQL result have the same column names, types and row multiset."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            f"{value:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
