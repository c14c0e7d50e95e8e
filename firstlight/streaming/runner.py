"""Helpers for starting and running streaming queries.

Every job takes a trigger `interval`. If it is set, the job runs until stopped. With `None`, the job
processes all available data and terminates, which suits scheduled runs and backfills. In both
cases it resumes from its checkpoint on restart.
"""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstlight.plans.settings import fallback_settings
from firstlight.sources import folders

DEFAULT_INTERVAL_MS = 5_000
DEFAULT_INTERVAL = f"{DEFAULT_INTERVAL_MS // 1000} seconds"
MAINTENANCE_INTERVAL_SECONDS = 6 * 3600

Queries = StreamingQuery | Sequence[StreamingQuery]

# Defaults copied by each query at startup. Explicit session settings take precedence.
STATE_SETTINGS = {
    # Keep state for billions of devices on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge records into sessions before the shuffle to reduce skew from hot devices.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `process_batch`, which must tolerate a replay of the last batch."""
    spark = stream.sparkSession

    def process_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables adaptive execution, including skew handling. A union
        # uses the session of its first input, even an empty one, so this restores the original.
        empty_df = spark.range(0).limit(0).select()
        process_batch(
            empty_df.unionByName(batch_df, allowMissingColumns=True), batch_id
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_in_original_session
    )
    return start_writer(spark, writer, checkpoint, interval)


def start_update_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `start_foreach_batch` in update mode, deferring state eviction until data arrives."""
    no_empty_batches = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with fallback_settings(stream.sparkSession, no_empty_batches):
        return start_foreach_batch(
            stream, process_batch, checkpoint, interval, "update"
        )


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    partition_by: Sequence[str],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Append a stream to Parquet files. Readers of `path` see each row exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start_writer(stream.sparkSession, writer, checkpoint, interval)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # In local mode, opening Spark's default of 200 state stores takes longer than a batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with fallback_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    return _last_logged_batch_id(spark, f"{checkpoint}/commits")


def has_uncommitted_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the next run will begin by replaying an uncommitted batch."""
    return _last_logged_batch_id(
        spark, f"{checkpoint}/offsets"
    ) != last_committed_batch(spark, checkpoint)


def saved_watermark_ms(spark: SparkSession, checkpoint: str) -> int:
    """Return the watermark the next run resumes from. Runs without a watermark preserve it."""
    last_batch_id = last_committed_batch(spark, checkpoint)
    if last_batch_id is None:
        return 0
    commit_df = spark.read.schema("nextBatchWatermarkMs BIGINT").json(
        f"{checkpoint}/commits/{last_batch_id}"
    )
    return commit_df.dropna().first()[0]


def await_all(queries: Queries, timeout_seconds: float = math.inf) -> None:
    """Wait for a job's queries to terminate, stopping them after `timeout_seconds`.

    If one fails, stop the others and raise its error.
    """
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    deadline = time.monotonic() + timeout_seconds
    try:
        while active_queries and time.monotonic() < deadline:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def keep_running(
    start_job: Callable[[str | None], Queries], interval: str | None
) -> None:
    """Process the backlog. With an `interval`, keep running with a catch-up run every few hours.

    Jobs defer state maintenance to the catch-up runs, which keeps regular batches fast.
    """
    await_all(start_job(None))
    while interval:
        await_all(start_job(interval), MAINTENANCE_INTERVAL_SECONDS)
        await_all(start_job(None))


def _last_logged_batch_id(spark: SparkSession, log_dir: str) -> int | None:
    return max(
        (int(name) for name in folders.list_children(spark, log_dir) if name.isdigit()),
        default=None,
    )
