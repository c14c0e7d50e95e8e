"""Queries that build and maintain the DAU table from the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from firstlight.dau import erasure, repairs, rows, upkeep
from firstlight.dau.profiles import DeviceProfiles
from firstlight.logs.archive import archive_table, quarantine_table
from firstlight.logs.parse import START_TOPIC, get_bad_logs, startups, with_ingest_date
from firstlight.operators.merge import compact
from firstlight.plans.shaping import stage
from firstlight.sources.datasets import read_requests, read_dau_store, read_table
from firstlight.sources.folders import create_scratch_folder
from firstlight.sources.table import Table, unshuffled
from firstlight.topics.positions import DAU_GROUP, get_consumed_records

ZONES = ("UTC", "Asia/Shanghai", "America/New_York")
DEVICES_TO_ERASE = ("dv01f3d5b79b", "dv0123456789", "dvffffffffff")


def dau_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid startup to the DAU fields, without deduplicating."""
    return _read_startups(spark, data_dir).select("request_id", *rows.DAU_FIELDS)


def dau_doc_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the startups that map to each `doc_id`."""
    return (
        _read_startups(spark, data_dir)
        .groupBy(rows.doc_id())
        .agg(count("*").alias("startups"))
    )


def dau_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DAU table in one batch and read it back."""
    table = _create_scratch_table(spark)
    table.overwrite(rows.deduplicate_by_arrival(_read_startups(spark, data_dir)))
    return table.read().drop(*rows.LINEAGE_COLUMNS)


def daily_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, late and early rows that the batch build writes to each day partition."""
    return (
        dau_first_seen(spark, data_dir)
        .groupBy("index_day")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("dt") < col("index_day")).alias("late_rows"),
            count_if(col("dt") > col("index_day")).alias("early_rows"),
        )
    )


def dau_earliest_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest startup by event time for each device-day."""
    return rows.deduplicate_by_event_time(_read_startups(spark, data_dir))


def dau_new_vs_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device-days in the raw logs that are not yet in the DAU table."""
    first_startups = rows.deduplicate_by_arrival(_read_startups(spark, data_dir))
    batch = stage(
        first_startups.select(
            *rows.DEVICE_DAY_KEY, *rows.DETAIL_COLUMNS, "hr", "ts", "request_id"
        )
    )
    return rows.filter_new_device_days(batch, read_dau_store(spark, data_dir))


def dau_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by first-seen hour in the UTC, Shanghai and New York time zones."""
    return rows.count_hourly_devices_by_zone(_read_startups(spark, data_dir), ZONES)


def day_scan(spark: SparkSession, data_dir: str, day: str = "2024-02-29") -> DataFrame:
    """Partition all rows by index day, then read one partition without scanning the others."""
    return _create_working_copy(spark, data_dir).read([day]).drop(*rows.LINEAGE_COLUMNS)


def keyed_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DAU table after upserting the pending bulk writes."""
    table = _create_working_copy(spark, data_dir)
    upkeep.upsert_writes(table, read_table(spark, data_dir, "dau_writes"))
    return table.read().drop(*rows.LINEAGE_COLUMNS)


def dau_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-01",
    last_day: str = "2024-03-03",
) -> DataFrame:
    """Return the DAU table after backfilling a range of event days from the raw logs."""
    table = _create_working_copy(spark, data_dir)
    upkeep.backfill(table, read_requests(spark, data_dir), first_day, last_day)
    return table.read().drop(*rows.LINEAGE_COLUMNS)


def dau_reconcile(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-01",
    last_day: str = "2024-03-03",
) -> DataFrame:
    """Return the device-days that a backfill of the date range would add, drop or alter."""
    existing = read_dau_store(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return upkeep.preview_backfill(existing, requests, first_day, last_day)


def dau_refile_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DAU table repartitioned by event day, with duplicate device-days removed."""
    path = create_scratch_folder(spark, "refiled")
    return upkeep.repartition_by_event_day(
        spark, read_dau_store(spark, data_dir), path
    ).read()


def dau_lost_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device-days that the DAU consumer group consumed but never wrote."""
    records = read_table(spark, data_dir, "topic_records")
    commits = read_table(spark, data_dir, "offset_commits")
    consumed = get_consumed_records(records, commits, START_TOPIC, DAU_GROUP)
    return upkeep.find_missing_writes(consumed, read_dau_store(spark, data_dir))


def dau_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows in three 8-hour batches, compact the table, and return per-day statistics."""
    table = _create_scratch_table(spark)
    dau_rows = read_dau_store(spark, data_dir)
    hour = col("hr")
    for hour_filter in (hour < "08", (hour >= "08") & (hour < "16"), hour >= "16"):
        table.append(dau_rows.filter(hour_filter))
    file_counts = compact(table)
    daily_stats = (
        table.read()
        .groupBy("index_day")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("mid").alias("devices"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )
    return daily_stats.join(file_counts, "index_day")


def device_profile_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Return the device profiles after merging the DAU rows in batches ordered by index day."""
    profiles = DeviceProfiles(spark, create_scratch_folder(spark, "profiles"))
    dau_rows = read_dau_store(spark, data_dir)
    days = sorted(
        row.index_day for row in dau_rows.select("index_day").distinct().collect()
    )
    for i in range(num_batches):
        if batch_days := days[
            i * len(days) // num_batches : (i + 1) * len(days) // num_batches
        ]:
            profiles.merge(
                dau_rows.filter(col("index_day").between(batch_days[0], batch_days[-1]))
            )
    return profiles.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DAU table after appending the valid logs and then replaying the repaired ones."""
    table = _create_working_copy(spark, data_dir)
    requests = read_requests(spark, data_dir)
    repairs.append_missing_rows(table, rows.deduplicate_by_arrival(startups(requests)))
    quarantine = quarantine_table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append(get_bad_logs(requests))
    repairs.replay_repairs(
        quarantine, read_table(spark, data_dir, "log_repairs"), table
    )
    return table.read().drop("request_id", "partition_id", "record_offset")


def device_erasure(
    spark: SparkSession, data_dir: str, devices: Sequence[str] = DEVICES_TO_ERASE
) -> DataFrame:
    """Return per-day row counts for the archive and DAU table before and after erasing devices."""
    archive = archive_table(spark, create_scratch_folder(spark, "archive"))
    archive.append(
        with_ingest_date(read_table(spark, data_dir, "app_logs")), unshuffled
    )
    return erasure.erase_devices(
        devices, archive, _create_working_copy(spark, data_dir)
    )


def _read_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return startups(read_requests(spark, data_dir))


def _create_scratch_table(spark: SparkSession) -> Table:
    return rows.dau_table(spark, create_scratch_folder(spark, "dau"))


def _create_working_copy(spark: SparkSession, data_dir: str) -> Table:
    """Copy the DAU rows into a scratch table, partitioned by index day, that a job can modify."""
    table = _create_scratch_table(spark)
    table.append(read_dau_store(spark, data_dir))
    return table
