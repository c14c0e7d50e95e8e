"""Run the streaming jobs on the tables in a data directory.

Most queries replay their input in several loads, restarting the job from its checkpoint for each.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstlight.dau.rows import DEVICE_DAY_KEY, dau_table
from firstlight.dau.upkeep import find_rewind_offsets
from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC
from firstlight.plans.concurrency import run_concurrently
from firstlight.plans.shaping import stage
from firstlight.sources.datasets import (
    read_dau_store,
    read_table,
    create_small_dataframe,
)
from firstlight.sources.folders import create_scratch_folder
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
    split_requests_into_loads,
)
from firstlight.streaming.runner import await_all
from firstlight.topics.positions import DAU_GROUP
from firstlight.topics.records import read_topic
from firstlight.topics.store import PositionStore

Job = TypeVar("Job")


def stream_dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the DAU job from its committed offsets and return the resulting table."""
    job = _create_dau_job(spark, data_dir)
    replay(
        split_records_into_loads(read_topic(spark, data_dir, START_TOPIC)), job.start
    )
    return job.rows().drop("partition_id", "record_offset")


def stream_dau_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the DAU job adds on resuming and after rewinding to recover missing rows."""
    job = _create_dau_job(spark, data_dir)
    records = read_topic(spark, data_dir, START_TOPIC)
    stream = stream_backlog(records, batches=3)
    resumed_df = _run_and_get_added_rows(job, stream, run_no=1)
    job.consumer.store.seek(
        START_TOPIC, DAU_GROUP, find_rewind_offsets(records, job.rows())
    )
    return resumed_df.union(_run_and_get_added_rows(job, stream, run_no=2))


def stream_dau_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DAU table from scratch, simulating a crash midway through."""
    locations = DauLocations.under(create_scratch_folder(spark, "dau-job"))
    loads = split_records_into_loads(read_topic(spark, data_dir, START_TOPIC), count=3)
    for load_index, records in enumerate(land_loads_incrementally(loads)):
        if load_index == len(loads) // 2:
            crash_before_commit(spark, locations, records)
        job = DauJob(spark, locations)
        await_all(job.start(records, interval=None))
    return job.rows()


def stream_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch duration, rates, backlog and memory usage while the DAU job catches up."""
    records = read_topic(spark, data_dir, START_TOPIC)
    job = DauJob(spark, DauLocations.under(create_scratch_folder(spark, "dau-job")))
    query = job.start(stream_backlog(records, batches=8), interval=None)
    await_all(query)
    return get_batch_metrics(job, query.recentProgress, records)


def logs_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw logs through the full pipeline and return both reports for each day."""
    pipeline = _create_scratch_job(spark, LogsToReports)
    replay(
        split_requests_into_loads(read_table(spark, data_dir, "app_logs")),
        pipeline.start,
    )
    return pipeline.reports()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by device and event day, and return the retained records."""
    return _run_job(spark, data_dir, StateDedup, START_TOPIC).read()


def stream_dedup_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by device and event day, expiring a day's state after 24 hours of inactivity."""
    return _run_job(spark, data_dir, ExpiringDedup, START_TOPIC).read()


def stream_dedup_timely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time startups by device and event day."""
    return _run_job(spark, data_dir, TimelyDedup, START_TOPIC).read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that late-arriving startups made to each event day's total."""
    return _run_job(spark, data_dir, EventDayStore, START_TOPIC).revisions()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, rejected, duplicate and retained record counts per five-second window."""
    return _run_job(spark, data_dir, SlotMetrics, START_TOPIC).read()


def stream_hourly_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live counts of first-seen devices per day, hour and channel."""
    return _run_job(spark, data_dir, HourlyDashboard, START_TOPIC).read()


def approx_stream_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live approximate device counts per day and channel."""
    return _run_job(spark, data_dir, ChannelEstimates, START_TOPIC).read()


def stream_active_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live device counts per ten-minute sliding window."""
    return _run_job(spark, data_dir, ActiveWindows, START_TOPIC, EVENT_TOPIC).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's usage sessions, including those that are still open."""
    return _run_job(spark, data_dir, Sessions, START_TOPIC, EVENT_TOPIC).snapshot()


def stream_startup_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each on-time startup with a summary of the events that followed within a minute."""
    return _run_job(
        spark, data_dir, StartupFollowups, START_TOPIC, EVENT_TOPIC
    ).snapshot()


def stream_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screen views, taps and faults in both topics from the event job's three tables."""
    return _run_job(spark, data_dir, EventTables, START_TOPIC, EVENT_TOPIC).read()


def _create_dau_job(spark: SparkSession, data_dir: str) -> DauJob:
    """Create a DAU job that uses copies of the stored table and committed offsets."""
    locations = DauLocations.under(create_scratch_folder(spark, "dau-job"))
    commits = read_table(spark, data_dir, "offset_commits")
    run_concurrently(
        spark,
        lambda: dau_table(spark, locations.table).append(
            read_dau_store(spark, data_dir)
        ),
        lambda: PositionStore(spark, locations.positions).seed(commits),
    )
    return DauJob(spark, locations)


def _run_and_get_added_rows(job: DauJob, records: DataFrame, run_no: int) -> DataFrame:
    """Process all available records and return the added rows with the run's starting offsets."""
    start_offsets = job.consumer.positions(START_TOPIC).items()
    start_offsets = create_small_dataframe(
        job.spark, start_offsets, "partition_id BIGINT, start_offset BIGINT"
    )
    is_streamed = col("record_offset").isNotNull()
    existing_keys = stage(job.rows().filter(is_streamed).select(*DEVICE_DAY_KEY))
    await_all(job.start(records, interval=None))
    added_df = (
        job.rows().filter(is_streamed).join(existing_keys, DEVICE_DAY_KEY, "left_anti")
    )
    lineage_cols = (
        lit(run_no).alias("run_no"),
        "partition_id",
        "record_offset",
        "start_offset",
    )
    enriched_df = added_df.join(start_offsets, "partition_id", "left")
    return stage(
        enriched_df.select(*DEVICE_DAY_KEY, "index_day", "hr", "ts", *lineage_cols)
    )


def _create_scratch_job(spark: SparkSession, job_type: Callable[..., Job]) -> Job:
    scratch_dir = create_scratch_folder(spark, "stream")
    return job_type(spark, f"{scratch_dir}/output", f"{scratch_dir}/progress")


def _run_job(
    spark: SparkSession, data_dir: str, job_type: Callable[..., Job], *topics: str
) -> Job:
    job = _create_scratch_job(spark, job_type)
    replay(split_records_into_loads(read_topic(spark, data_dir, *topics)), job.start)
    return job
