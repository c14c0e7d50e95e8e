"""DAU rows: one per device (`mid`) and event day (`dt`).

`index_day` is the row's arrival date. The table is partitioned and reported by that column, so a
late startup counts toward the day it arrived and the report for a closed day never changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct

from firstlight.functions.times import UTC, day_of, day_of_millis, hour_of_millis
from firstlight.logs.parse import REQUEST_ORDER
from firstlight.operators.picks import first_per_key, nulls_last
from firstlight.sources import folders
from firstlight.sources.datasets import DAU_SCHEMA
from firstlight.sources.table import Table

DEVICE_DAY_KEY = ["dt", "mid"]
DETAIL_COLUMNS = ("uid", "ar", "ch", "vc")
DAU_FIELDS = ("mid", *DETAIL_COLUMNS, "dt", "hr", "ts")
LINEAGE_COLUMNS = ("request_id", "partition_id", "record_offset", "repair_id")


def dau_table(spark: SparkSession, path: str) -> Table:
    """Return the DAU table, with optional lineage columns for the source request, record or repair."""
    lineage_schema = ", ".join(f"{name} BIGINT" for name in LINEAGE_COLUMNS)
    return Table(
        spark,
        path,
        f"{DAU_SCHEMA}, {lineage_schema}",
        "index_day",
        tuple(DEVICE_DAY_KEY),
        LINEAGE_COLUMNS,
    )


def increment_revision(table: Table) -> None:
    """Record that a writer other than the streaming job is changing the table's set of devices."""
    folders.write_marker(
        table.spark, f"{table.path}/_revisions/{get_revision(table) + 1}"
    )


def get_revision(table: Table) -> int:
    """Return the table's revision number. A device index is valid for only one revision."""
    return len(folders.list_children(table.spark, f"{table.path}/_revisions"))


def doc_id() -> Column:
    """Build a deterministic row ID from the event day and device ID."""
    return concat("dt", lit("_"), "mid").alias("doc_id")


def deduplicate_by_arrival(
    startups: DataFrame, order_by: Sequence[str] = REQUEST_ORDER, zone: str = UTC
) -> DataFrame:
    """Return one DAU row per device-day, built from the first startup to arrive.

    `order_by` lists the arrival time column, then its tie-breakers. The output keeps these columns.
    """
    first_startups = first_per_key(
        startups.select(*DAU_FIELDS, *order_by), DEVICE_DAY_KEY, order_by
    )
    return first_startups.select(
        doc_id(), day_of(order_by[0], zone).alias("index_day"), *DAU_FIELDS, *order_by
    )


def deduplicate_by_event_time(startups: DataFrame) -> DataFrame:
    """Return the earliest startup by event time for each device-day, regardless of arrival order."""
    order_by = ["ts", *nulls_last(*DETAIL_COLUMNS)]
    earliest_startups = first_per_key(
        startups.select(*DAU_FIELDS), DEVICE_DAY_KEY, order_by
    )
    return earliest_startups.select(doc_id(), *DAU_FIELDS)


def filter_new_device_days(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows whose device-day is not in `existing`.

    `incoming` is read twice, so it should be staged. Its dates are pushed down as a filter on
    `existing`, which keeps the rest of the history out of the join.
    """
    days = [row.dt for row in incoming.select("dt").distinct().collect()]
    return incoming.join(
        existing.filter(col("dt").isin(days)), DEVICE_DAY_KEY, "left_anti"
    )


def deduplicate_device_days(
    dau_rows: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return one row per device-day, with the earliest `index_day` and that row's `columns`."""
    projected = dau_rows.select(*DEVICE_DAY_KEY, "index_day", *columns)
    return first_per_key(projected, DEVICE_DAY_KEY, ["index_day"], **aggregates)


def count_hourly_devices_by_zone(
    startups: DataFrame, zones: Sequence[str]
) -> DataFrame:
    """Count devices by local day and first-seen hour in each time zone, in one pass over the logs."""

    def build_local_time(zone: str) -> Column:
        day = day_of_millis(col("ts"), zone)
        hour = hour_of_millis(col("ts"), zone)
        return struct(lit(zone).alias("tz"), day.alias("dt"), hour.alias("hr"))

    localized = startups.select(
        "mid", *REQUEST_ORDER, inline(array(*map(build_local_time, zones)))
    )
    first_startups = first_per_key(localized, ["tz", *DEVICE_DAY_KEY], REQUEST_ORDER)
    return first_startups.groupBy("tz", "dt", "hr").agg(count("*").alias("dau"))
