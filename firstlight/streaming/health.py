"""DAU job monitoring: per-interval counts, throughput and backlog metrics, and crash simulation."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from firstlight.dau.rows import DEVICE_DAY_KEY
from firstlight.functions.times import DAY_MS, SECOND_MS, floor_to
from firstlight.logs.parse import START_TOPIC
from firstlight.operators.ordered import compute_running_aggregates
from firstlight.operators.picks import first_per_key
from firstlight.sources.datasets import create_small_dataframe
from firstlight.sources.table import BatchOutput
from firstlight.streaming.dau_job import DauJob, DauLocations
from firstlight.streaming.feeds import make_record_parser
from firstlight.streaming.runner import DEFAULT_INTERVAL, DEFAULT_INTERVAL_MS, await_all
from firstlight.streaming.seen import SeenDevices
from firstlight.topics.consumer import Batch, Consumer
from firstlight.topics.positions import get_unread_records
from firstlight.topics.records import RECORD_ID, RECORD_ORDER, batch_slot

SLOT_COUNT_COLUMNS = ("records_in", "rejected", "duplicates", "kept")
BATCHES_PER_BLOCK = DAY_MS // DEFAULT_INTERVAL_MS


class SlotMetrics:
    """Computes deduplication metrics for each five-second slot of the startup topic.

    Slots are based on broker append time, so counts do not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, output: str, progress: str):
        count_fields = ", ".join(f"{name} BIGINT" for name in SLOT_COUNT_COLUMNS)
        self._output = BatchOutput(spark, output, f"batch_ms BIGINT, {count_fields}")
        self._consumer = Consumer.alone(spark, START_TOPIC, progress)
        self._seen: SeenDevices | None = None

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        return self._consumer.start(
            records, self._count, interval, partial(self._open, interval)
        )

    def read(self) -> DataFrame:
        """Return one row per slot, summing the partial counts of slots that span batches."""
        by_slot = self._output.read().groupBy("batch_ms")
        return by_slot.agg(*(F.sum(name).alias(name) for name in SLOT_COUNT_COLUMNS))

    def _open(self, interval: str | None, records: DataFrame) -> DataFrame:
        consumer = self._consumer
        parsed = make_record_parser(*DEVICE_DAY_KEY)(records)
        seen_path = f"{consumer.progress}/seen"
        self._seen = SeenDevices(
            records.sparkSession, seen_path, consumer.checkpoint, interval
        )
        return self._seen.with_verdicts(parsed, col("usable"), "appended_at")

    def _count(self, batch: Batch) -> None:
        records = batch.rows.select(*DEVICE_DAY_KEY, *RECORD_ORDER, "usable")
        first_startups = first_per_key(
            records.filter("usable"), DEVICE_DAY_KEY, RECORD_ORDER
        )
        with self._seen.new_among(
            first_startups, batch.notes, batch.number
        ) as new_devices:
            flagged = records.withColumn("kept", lit(False))
            flagged = flagged.union(new_devices.select(*records.columns, lit(True)))
            records_in = count_if(~col("kept"))
            kept = count_if("kept")
            rejected = count_if(~col("usable"))
            slot_counts = flagged.groupBy(batch_slot()).agg(
                records_in.alias("records_in"),
                rejected.alias("rejected"),
                (records_in - rejected - kept).alias("duplicates"),
                kept.alias("kept"),
            )
            self._output.write(slot_counts, batch.number)
            self._seen.remember(new_devices, batch.number)


def get_batch_metrics(
    job: DauJob,
    progress: Sequence[StreamingQueryProgress],
    retained_records: DataFrame,
    interval_ms: int = DEFAULT_INTERVAL_MS,
) -> DataFrame:
    """Return duration, rates, backlog and memory for each batch in a query's recent `progress`.

    Duration and memory are Spark's trigger execution time and state memory usage. `keeps_up` is
    true if the batch finished within the trigger interval. The backlog is the number of the
    topic's `retained_records` still unread after the batch.
    """
    progress_rows = [
        (
            batch.batchId,
            batch.durationMs["triggerExecution"],
            sum(state.memoryUsedBytes for state in batch.stateOperators),
            sum(state.numRowsTotal for state in batch.stateOperators),
        )
        for batch in progress
        if "addBatch" in batch.durationMs
    ]
    schema = "spark_id BIGINT, duration_ms BIGINT, memory_bytes BIGINT, devices_in_state BIGINT"
    spark_metrics = create_small_dataframe(job.spark, progress_rows, schema)

    consumer = job.consumer
    record_ids = retained_records.select(*RECORD_ID)
    commits = consumer.store.commits()
    unread_count = get_unread_records(
        record_ids, commits, *consumer.topics, consumer.group
    ).count()
    newest_first = -col("batch_no")
    batch_log = job.batch_log().filter(col("batch_no") > consumer.start_commit)
    batches = compute_running_aggregates(
        batch_log.withColumn("read_since", col("records_read")),
        keys=[],
        position=newest_first,
        block=floor_to(newest_first, BATCHES_PER_BLOCK),
        totals={"read_since": F.sum},
    )
    records_read = col("records_read")
    duration_ms = col("duration_ms")
    arrival_span_ms = greatest(col("newest_ms") - col("oldest_ms"), lit(interval_ms))
    return batches.join(spark_metrics, "spark_id").select(
        "batch_no",
        "records_read",
        "kept",
        "duration_ms",
        (records_read * SECOND_MS / arrival_span_ms).alias("input_per_second"),
        try_divide(records_read * SECOND_MS, duration_ms).alias("processed_per_second"),
        (col("read_since") - records_read + unread_count).alias("backlog_records"),
        "memory_bytes",
        "devices_in_state",
        (duration_ms <= interval_ms).alias("keeps_up"),
    )


class DrillCrash(RuntimeError):
    """Injected failure used to test crash recovery."""


def crash_before_commit(
    spark: SparkSession, locations: DauLocations, records: DataFrame
) -> None:
    """Simulate the worst-case crash: after a batch writes its rows but before it commits offsets.

    The job is left stopped and recovers on a normal restart.
    """

    def crash(batch: Batch) -> None:
        raise DrillCrash(f"stopped on purpose before saving batch {batch.number}")

    try:
        await_all(
            DauJob(spark, locations, before_commit=crash).start(records, interval=None)
        )
    except StreamingQueryException as exc:
        if DrillCrash.__name__ not in str(exc):
            raise
