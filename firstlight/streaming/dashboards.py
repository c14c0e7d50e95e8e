"""Incrementally aggregated dashboard tables. Batches update the affected days idempotently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.dau.rows import DEVICE_DAY_KEY
from firstlight.functions.times import MINUTE_MS, day_of_millis, floor_to
from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC
from firstlight.operators.merge import accumulate_totals
from firstlight.sketches.audiences import device_sketch
from firstlight.sources.table import Table
from firstlight.streaming.feeds import (
    deduplicate_stream,
    is_timely,
    make_record_parser,
    parse_usable_records,
    with_event_time,
)
from firstlight.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch
from firstlight.topics.consumer import Batch, Consumer
from firstlight.topics.records import RECORD_ORDER

WINDOW_MS = 10 * MINUTE_MS
SLIDE_MS = 5 * MINUTE_MS
DEVICE = "device"


class HourlyDashboard:
    """Counts devices per event day, first-seen hour and channel, including all late records."""

    def __init__(self, spark: SparkSession, output: str, progress: str):
        schema = "dt STRING, hr STRING, ch STRING, dau BIGINT, batch_no BIGINT"
        self._table = Table(spark, output, schema, "dt")
        self._checkpoint = progress

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        startups = parse_usable_records(records, START_TOPIC)
        projected = startups.select(*DEVICE_DAY_KEY, "hr", "ch", *RECORD_ORDER)
        deduped = deduplicate_stream(projected, DEVICE_DAY_KEY, RECORD_ORDER)
        return start_foreach_batch(
            deduped, self._add, self._checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    def _add(self, new_devices: DataFrame, batch_id: int) -> None:
        counts = new_devices.groupBy("dt", "hr", "ch").agg(count("*").alias("dau"))
        accumulate_totals(self._table, counts, batch_id, {"dau": F.sum})


class ActiveWindows:
    """Exact device, record and startup counts in sliding ten-minute windows over both topics.

    Streaming aggregations do not support exact distinct counts, so this deduplicates and then
    counts. Each record expands into one entry for the record itself and one for its device in each
    of its windows. An entry's state is evicted once no on-time record can produce it again.
    """

    def __init__(self, spark: SparkSession, output: str, progress: str):
        schema = (
            "window_ms BIGINT, devices BIGINT, record_count BIGINT, startups BIGINT,"
            " dt STRING, batch_no BIGINT"
        )
        self._table = Table(spark, output, schema, "dt", ("window_ms",))
        self._checkpoint = progress

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        on_time = parse_usable_records(records, START_TOPIC, EVENT_TOPIC).filter(
            is_timely()
        )
        slot = floor_to(col("ts"), SLIDE_MS)

        def build_entry(kind: Column, subject: Column, slot_ms: Column) -> Column:
            return struct(
                kind.alias("kind"), subject.alias("subject"), slot_ms.alias("slot_ms")
            )

        entry_array = array(
            build_entry(
                col("topic"), concat_ws(":", "partition_id", "record_offset"), slot
            ),
            *(
                build_entry(lit(DEVICE), col("mid"), start)
                for start in _window_starts(slot)
            ),
        )
        entries = on_time.select(inline(entry_array))
        watermarked = with_event_time(entries, col("slot_ms"), reach_ms=WINDOW_MS)
        deduped = deduplicate_stream(watermarked, ["event_time", "kind", "subject"])
        return start_foreach_batch(
            deduped, self._add, self._checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("dt", "batch_no")

    def _add(self, entries: DataFrame, batch_id: int) -> None:
        slot = unix_millis("event_time")
        is_device = col("kind") == DEVICE
        windows = when(is_device, array(slot)).otherwise(array(*_window_starts(slot)))
        counts = (
            entries.withColumn("window_ms", explode(windows))
            .groupBy("window_ms")
            .agg(
                count_if(is_device).alias("devices"),
                count_if(~is_device).alias("record_count"),
                count_if(col("kind") == START_TOPIC).alias("startups"),
            )
        )
        counts_with_date = counts.withColumn("dt", day_of_millis(col("window_ms")))
        aggregations = {"devices": F.sum, "record_count": F.sum, "startups": F.sum}
        accumulate_totals(self._table, counts_with_date, batch_id, aggregations)


class ChannelEstimates:
    """Approximate device counts and exact record counts per event day and channel.

    No per-device state is stored, only one HyperLogLog sketch per row and the consumed offsets.
    """

    def __init__(self, spark: SparkSession, output: str, progress: str):
        schema = (
            "dt STRING, ch STRING, record_count BIGINT, sketch BINARY, batch_no BIGINT"
        )
        self._table = Table(spark, output, f"{schema}, devices BIGINT", "dt")
        self._consumer = Consumer.alone(spark, START_TOPIC, progress)

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        return self._consumer.start(
            records, self._add, interval, make_record_parser(*DEVICE_DAY_KEY, "ch")
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("sketch", "batch_no")

    def _add(self, batch: Batch) -> None:
        by_channel = batch.rows.filter("usable").groupBy("dt", "ch")
        accumulate_totals(
            self._table,
            by_channel.agg(count("*").alias("record_count"), device_sketch()),
            batch.number,
            {"record_count": F.sum, "sketch": hll_union_agg},
            devices=hll_sketch_estimate("sketch"),
        )


def _window_starts(slot_ms: Column) -> list[Column]:
    """Return the start times of the windows covering the slide that begins at `slot_ms`."""
    return [slot_ms - offset_ms for offset_ms in range(0, WINDOW_MS, SLIDE_MS)]
