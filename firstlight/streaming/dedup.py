"""Deduplication by device and event day, with three strategies for late data.

- `StateDedup`: accepts all late records, at the cost of unbounded state.
- `TimelyDedup`: sends records over a day late to a side output, keeping state bounded.
- `EventDayStore`: accepts all late records and bounds state with an index table for older days.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from firstlight.dau.rows import DAU_FIELDS, DEVICE_DAY_KEY, deduplicate_by_arrival
from firstlight.functions.times import DAY_MS, day_number, day_of, floor_to
from firstlight.logs.parse import START_TOPIC
from firstlight.sources.datasets import DAU_SCHEMA, RECORD_SCHEMA
from firstlight.sources.table import BatchOutput, Table
from firstlight.streaming.feeds import (
    MAX_TIME_SKEW_MS,
    deduplicate_stream,
    is_timely,
    parse_usable_records,
    with_event_time,
)
from firstlight.streaming.runner import (
    DEFAULT_INTERVAL,
    start_foreach_batch,
    start_parquet_sink,
    start_update_stream,
)
from firstlight.streaming.seen import SeenDevices, rows_and_verdicts
from firstlight.topics.records import RECORD_ORDER


class StateDedup:
    """Appends each device-day once, using the record with the lowest offset in its partition."""

    def __init__(self, spark: SparkSession, output: str, progress: str):
        schema = "dt STRING, mid STRING, partition_id BIGINT, record_offset BIGINT, ts BIGINT"
        self._output = BatchOutput(spark, output, schema)
        self._checkpoint = progress

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        order_by = ["record_offset", "partition_id"]
        startups = parse_usable_records(records, START_TOPIC).select(
            *DEVICE_DAY_KEY, *order_by, "ts"
        )
        deduped = deduplicate_stream(startups, DEVICE_DAY_KEY, order_by)
        return start_foreach_batch(
            deduped, self._output.write, self._checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        return self._output.read()


class TimelyDedup:
    """Deduplicates on-time records by device-day and evicts state behind the watermark."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        max_skew_ms: int = MAX_TIME_SKEW_MS,
    ):
        self._spark = spark
        self._output = BatchOutput(
            spark, f"{output}/devices", "dt STRING, mid STRING, ts BIGINT"
        )
        self._untimely = f"{output}/untimely"
        self._progress = progress
        self._limit_ms = max_skew_ms

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        startups = parse_usable_records(records, START_TOPIC)
        is_on_time = is_timely(self._limit_ms)
        day_start = floor_to(col("ts"), DAY_MS)
        on_time = startups.filter(is_on_time).select(*DEVICE_DAY_KEY, "ts")
        watermarked = with_event_time(
            on_time, day_start, self._limit_ms, reach_ms=DAY_MS
        )
        deduped = deduplicate_stream(watermarked, ["event_time", "mid"], ["ts"])
        ingest_date = day_of("appended_at").alias("ingest_date")
        late_or_early = startups.filter(~is_on_time).select(
            *records.columns, ingest_date
        )
        main_checkpoint = f"{self._progress}/devices"
        side_checkpoint = f"{self._progress}/untimely"
        return [
            start_foreach_batch(
                deduped, self._output.write, main_checkpoint, interval, "update"
            ),
            start_parquet_sink(
                late_or_early,
                self._untimely,
                ["ingest_date"],
                side_checkpoint,
                interval,
            ),
        ]

    def read(self) -> DataFrame:
        return self._output.read()

    def untimely(self) -> DataFrame:
        """Read the raw records that were valid but too late or early, partitioned by ingest date."""
        return self._spark.read.schema(f"{RECORD_SCHEMA}, ingest_date STRING").parquet(
            self._untimely
        )


class EventDayStore:
    """Stores first startups partitioned by event day, so late records update their own day."""

    def __init__(self, spark: SparkSession, output: str, progress: str):
        self.table = Table(spark, output, DAU_SCHEMA, "dt", ("mid",))
        self._progress = progress

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        checkpoint = f"{self._progress}/checkpoint"
        seen = SeenDevices(
            self.table.spark, f"{self._progress}/seen", checkpoint, interval
        )
        seen.seed_once(self.table)
        startups = parse_usable_records(records, START_TOPIC).select(
            *RECORD_ORDER, *DAU_FIELDS
        )
        stream = seen.with_verdicts(startups, lit(True), "appended_at")
        return start_update_stream(
            stream, partial(self._store, seen), checkpoint, interval
        )

    def revisions(self) -> DataFrame:
        """Count the devices `added` to each event day per ingest date, with a running total."""
        arrival_counts = (
            self.table.read()
            .groupBy("dt", col("index_day").alias("ingest_date"))
            .count()
        )
        running_total = F.sum("count").over(
            Window.partitionBy("dt").orderBy("ingest_date")
        )
        return arrival_counts.select(
            "dt",
            "ingest_date",
            (day_number("ingest_date") - day_number("dt")).alias("days_late"),
            col("count").alias("added"),
            running_total.alias("dau_so_far"),
        )

    def _store(self, seen: SeenDevices, batch_df: DataFrame, batch_id: int) -> None:
        with (
            rows_and_verdicts(batch_df) as (startups, dedup_results),
            seen.new_among(
                deduplicate_by_arrival(startups, RECORD_ORDER), dedup_results, batch_id
            ) as new_devices,
        ):
            seen.store(new_devices, self.table, batch_id)
