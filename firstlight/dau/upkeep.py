"""Maintenance of the stored DAU table: bulk upserts, backfills, repairs and audits."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from firstlight.dau.rows import (
    DETAIL_COLUMNS,
    DEVICE_DAY_KEY,
    deduplicate_device_days,
    deduplicate_by_arrival,
    increment_revision,
    filter_new_device_days,
)
from firstlight.functions.times import UTC, parse_day
from firstlight.logs.parse import is_usable, parse_logs, startups
from firstlight.operators.merge import UpsertReport, upsert
from firstlight.operators.picks import first_per_key
from firstlight.plans.shaping import stage
from firstlight.sources.table import Table
from firstlight.topics.records import RECORD_ORDER

log = logging.getLogger(__name__)

REPARTITIONED_SCHEMA = (
    "doc_id STRING, mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING,"
    " ts BIGINT, first_index_day STRING, copies BIGINT"
)


def upsert_writes(table: Table, writes_df: DataFrame) -> UpsertReport:
    """Upsert a batch of rows into the table, keeping the highest `write_id` for each key."""
    if not writes_df.isEmpty():
        increment_revision(table)
    report = upsert(table, writes_df, ["index_day", "doc_id"], "write_id")
    log.info(
        "applied %d writes to %d days",
        report.writes_applied,
        report.partitions_rewritten,
    )
    return report


def backfill(
    table: Table, requests_df: DataFrame, first_day: str, last_day: str, zone: str = UTC
) -> None:
    """Replace the event days from `first_day` to `last_day` with rows rebuilt from raw logs.

    Late-arriving rows for those days are stored in other `index_day` partitions. Only partitions
    with rows to delete or insert are rewritten.
    """
    in_range = _in_event_day_range(first_day, last_day)
    table.recover()
    rebuilt_df = stage(
        deduplicate_by_arrival(startups(requests_df, zone).filter(in_range), zone=zone)
    )
    old_partitions = table.partitions_of(table.read().filter(in_range))
    new_partitions = table.partitions_of(rebuilt_df)
    if not old_partitions and not new_partitions:
        return
    out_of_range_df = table.read({*old_partitions, *new_partitions}).filter(~in_range)
    increment_revision(table)
    table.rewrite(
        out_of_range_df.unionByName(rebuilt_df, allowMissingColumns=True),
        old_partitions,
    )


def preview_backfill(
    dau_df: DataFrame,
    requests_df: DataFrame,
    first_day: str,
    last_day: str,
    zone: str = UTC,
) -> DataFrame:
    """Dry-run a backfill of the range and return the change to each affected device-day.

    `change` is `added`, `dropped`, `deduplicated` or `altered`. Many dropped rows mean that the raw
    logs do not cover the range, and that the backfill should not run.
    """
    in_range = _in_event_day_range(first_day, last_day)
    content = struct("index_day", *DETAIL_COLUMNS, "ts")
    before_df = (
        dau_df.filter(in_range)
        .groupBy(*DEVICE_DAY_KEY)
        .agg(F.min(content).alias("old"), count("*").alias("copies"))
    )
    rebuilt_df = deduplicate_by_arrival(
        startups(requests_df, zone).filter(in_range), zone=zone
    )
    after_df = rebuilt_df.select(*DEVICE_DAY_KEY, content.alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .when(col("copies") > 1, "deduplicated")
        .when(col("old") != col("new"), "altered")
    )
    diff_df = before_df.join(after_df, DEVICE_DAY_KEY, "full").select(
        *DEVICE_DAY_KEY,
        change_type.alias("change"),
        col("old.index_day").alias("old_index_day"),
        col("new.index_day").alias("new_index_day"),
    )
    return diff_df.dropna(subset="change")


def repartition_by_event_day(
    spark: SparkSession, dau_df: DataFrame, path: str
) -> Table:
    """Write a copy of the table, partitioned by event day and deduplicated by device-day."""
    table = Table(spark, path, REPARTITIONED_SCHEMA, "dt", ("mid",))
    deduped_df = deduplicate_device_days(
        dau_df, "doc_id", *DETAIL_COLUMNS, "hr", "ts", copies=count("*")
    )
    table.overwrite(deduped_df.withColumnRenamed("index_day", "first_index_day"))
    return table


def find_missing_writes(consumed_df: DataFrame, dau_df: DataFrame) -> DataFrame:
    """Return the device-days in the consumed topic records that are missing from the table.

    Each row has its record count and the partition and offset of its first record, for replay.
    """
    usable_df = parse_logs(consumed_df, "payload").filter(is_usable())
    records_df = usable_df.select(*DEVICE_DAY_KEY, *RECORD_ORDER).distinct()
    earliest_df = first_per_key(
        records_df, DEVICE_DAY_KEY, RECORD_ORDER, record_count=count("*")
    )
    device_days_df = stage(
        earliest_df.select(
            *DEVICE_DAY_KEY, "record_count", "partition_id", "record_offset"
        )
    )
    return filter_new_device_days(device_days_df, dau_df)


def find_rewind_offsets(records_df: DataFrame, dau_df: DataFrame) -> dict[int, int]:
    """Return the earliest offset of a missing device-day for each topic partition that has one."""
    usable_df = parse_logs(records_df, "payload").filter(is_usable())
    first_offset = F.min("record_offset").alias("at")
    offsets_df = stage(
        usable_df.groupBy(*DEVICE_DAY_KEY, "partition_id").agg(first_offset)
    )
    return dict(
        filter_new_device_days(offsets_df, dau_df)
        .groupBy("partition_id")
        .agg(F.min("at"))
        .collect()
    )


def _in_event_day_range(first_day: str, last_day: str) -> Column:
    if parse_day(first_day) > parse_day(last_day):
        raise ValueError(f"the range {first_day} to {last_day} ends before it begins")
    return col("dt").between(first_day, last_day)
