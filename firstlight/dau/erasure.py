"""Erase devices from the raw archive and the DAU table to fulfill deletion requests."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, exists, lit, when

from firstlight.dau.rows import increment_revision
from firstlight.logs.parse import is_object, parse_logs
from firstlight.operators.merge import delete
from firstlight.sources.datasets import create_small_dataframe
from firstlight.sources.table import Table

ERASURE_REPORT_SCHEMA = "dataset STRING, stored_day STRING, rows_before BIGINT, erased BIGINT, rows_after BIGINT"


def erase_devices(devices: Sequence[str], archive: Table, dau: Table) -> DataFrame:
    """Delete `devices` by rewriting the affected partitions, and return row counts for every day.

    Requests are matched on the device ID in the parsed log. A body that is not a JSON object
    matches any device ID it contains in double quotes. Safe to rerun after an interruption.
    """
    increment_revision(dau)
    report_rows = [
        *_erase_marked_rows(
            "archive", archive, partial(_mark_requests_for_erasure, devices)
        ),
        *_erase_marked_rows(
            "dau", dau, lambda df: df.withColumn("is_deleted", df.mid.isin(*devices))
        ),
    ]
    return create_small_dataframe(dau.spark, report_rows, ERASURE_REPORT_SCHEMA)


def _erase_marked_rows(
    dataset: str, table: Table, mark_deleted: Callable[[DataFrame], DataFrame]
) -> list[tuple]:
    before = table.partitions_of(table.read())
    delete(table, mark_deleted)
    # An interrupted rewrite leaves staged partition copies in the table, so delete from those too.
    for staged_copy in table.staged_copies():
        delete(staged_copy, mark_deleted)
    after = table.partitions_of(table.read())
    remaining = {day: after.get(day, 0) for day in before}
    return [
        (dataset, day, before[day], before[day] - remaining[day], remaining[day])
        for day in before
    ]


def _mark_requests_for_erasure(
    devices: Sequence[str], requests: DataFrame
) -> DataFrame:
    body = col("body")
    device_ids = lit(list(devices)).cast("array<string>")

    def contains_device_id(quote: str) -> Column:
        quote_col = lit(quote)
        return exists(
            device_ids,
            lambda device: body.contains(concat(quote_col, device, quote_col)),
        )

    # An ID appears either verbatim or with escape sequences, so other bodies can skip parsing.
    candidates = requests.withColumn(
        "suspect", when(contains_device_id("") | body.contains("\\"), body)
    )
    is_deleted = when(is_object(), col("mid").isin(*devices)).otherwise(
        contains_device_id('"')
    )
    return parse_logs(candidates, "suspect").withColumn("is_deleted", is_deleted)
