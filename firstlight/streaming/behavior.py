"""Streaming jobs for device behavior: sessionization and follow-up events after a startup.

Late records can still change a result, so it stays in the state store until the watermark passes
it. Only then is it appended as final and its state evicted.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.times import HOUR_MS, MINUTE_MS, floor_to
from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC
from firstlight.operators.ordered import compute_rolling_totals
from firstlight.plans.shaping import cached
from firstlight.sources.table import BatchOutput
from firstlight.streaming.feeds import is_timely, parse_usable_records, with_event_time
from firstlight.streaming.runner import (
    DEFAULT_INTERVAL,
    last_committed_batch,
    start_foreach_batch,
)
from firstlight.topics.records import RECORD_ID

SESSION_GAP_MS = 30 * MINUTE_MS
FOLLOWUP_MS = MINUTE_MS


class SettlingJob(ABC):
    """Base class for watermarked aggregations over on-time startup and event records."""

    schema: str

    def __init__(self, spark: SparkSession, output: str, progress: str):
        self._spark = spark
        self.final = BatchOutput(spark, f"{output}/final", self.schema)
        self._open = BatchOutput(spark, f"{output}/open", self.schema)
        self._checkpoint = progress

    def start(
        self, df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        on_time_df = parse_usable_records(df, START_TOPIC, EVENT_TOPIC).filter(
            is_timely()
        )
        agg_df = self._hold(on_time_df.select(*RECORD_ID, "mid", "ts"))
        return start_foreach_batch(
            agg_df, partial(self._write, self.final), self._checkpoint, interval
        )

    def snapshot(self) -> DataFrame:
        """Return both final and pending results as of the last committed batch.

        Pending results are read from the checkpoint and written alongside the final ones. The
        state is not modified, so the job can keep running or resume later.
        """
        batch_id = last_committed_batch(self._spark, self._checkpoint)
        if batch_id is None:
            return self.final.read([])
        state_df = (
            self._spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(self._checkpoint)
        )
        self._write(self._open, self._still_held(state_df), batch_id)
        final_df = (
            self.final.table.read().filter(col("batch_no") <= batch_id).drop("batch_no")
        )
        return final_df.unionByName(self._open.read([batch_id]))

    def _write(self, output: BatchOutput, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                output.write(self._results(batch_df), batch_id)

    @abstractmethod
    def _hold(self, on_time_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation that emits rows once they are final."""

    @abstractmethod
    def _still_held(self, state_df: DataFrame) -> DataFrame:
        """Convert state store rows to the aggregation's output columns."""

    @abstractmethod
    def _results(self, df: DataFrame) -> DataFrame:
        """Compute results matching `schema` from emitted or pending rows."""


class Sessions(SettlingJob):
    """Groups each device's records into sessions with a 30-minute inactivity gap."""

    schema = "mid STRING, start_ms BIGINT, end_ms BIGINT, record_count BIGINT, startups BIGINT"

    def _hold(self, on_time_df: DataFrame) -> DataFrame:
        deduped_df = with_event_time(on_time_df, col("ts")).dropDuplicates(
            [*RECORD_ID, "event_time"]
        )
        session_window = F.session_window(
            "event_time", f"{SESSION_GAP_MS} milliseconds"
        )
        is_startup = (col("topic") == START_TOPIC).cast("bigint")
        return deduped_df.groupBy("mid", session_window).agg(
            count("*").alias("record_count"), F.sum(is_startup).alias("startups")
        )

    def _still_held(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("value.*").withColumnsRenamed(
            {"count": "record_count", "sum": "startups"}
        )

    def _results(self, df: DataFrame) -> DataFrame:
        return df.select(
            "mid",
            unix_millis("session_window.start").alias("start_ms"),
            (unix_millis("session_window.end") - SESSION_GAP_MS).alias("end_ms"),
            "record_count",
            "startups",
        )


class StartupFollowups(SettlingJob):
    """Counts a device's events in the minute after each of its startups.

    A stream-stream join would fan out on high-volume devices, pairing every startup with every
    nearby event. Instead, records are buffered in state by record ID until their hourly window
    closes, and a single rolling count then covers all startups in that hour.
    """

    schema = (
        "partition_id BIGINT, record_offset BIGINT, mid STRING, ts BIGINT, followups BIGINT,"
        " first_after_ms BIGINT"
    )

    def _hold(self, on_time_df: DataFrame) -> DataFrame:
        ts = col("ts")
        # An event in the first minute of an hour may follow a startup in the previous hour.
        min_startup_ts = when(col("topic") == EVENT_TOPIC, ts - FOLLOWUP_MS).otherwise(
            ts
        )
        hours = array_distinct(
            array(floor_to(ts, HOUR_MS), floor_to(min_startup_ts, HOUR_MS))
        )
        exploded_df = on_time_df.withColumn("hour_ms", explode(hours))
        watermarked_df = with_event_time(
            exploded_df, col("hour_ms"), reach_ms=HOUR_MS + FOLLOWUP_MS
        )
        return _with_event_flag(
            watermarked_df.groupBy("event_time", *RECORD_ID, "mid", "ts").count()
        )

    def _still_held(self, state_df: DataFrame) -> DataFrame:
        return _with_event_flag(state_df.select("key.*"))

    def _results(self, df: DataFrame) -> DataFrame:
        keys = ["event_time", "mid"]
        is_event = col("is_event")
        # Negate timestamps so the minute after a startup becomes a trailing window.
        reversed_df = df.withColumn("time", -col("ts"))
        counts_df = reversed_df.groupBy(*keys, "time").agg(
            count_if(is_event).alias("weight")
        )
        # Spark estimates a batch's size from its input, but even an empty batch can emit days of
        # buffered records. Both join sides grow with those, so neither is safe to broadcast.
        totals_df = compute_rolling_totals(counts_df, keys, FOLLOWUP_MS + 1).hint(
            "merge"
        )
        return (
            reversed_df.filter(~is_event)
            .join(totals_df, [*keys, "time"])
            .select(
                "partition_id",
                "record_offset",
                "mid",
                "ts",
                col("total").alias("followups"),
                (col("time") - col("latest")).alias("first_after_ms"),
            )
        )


def _with_event_flag(df: DataFrame) -> DataFrame:
    """Replace `topic` with `is_event`.

    A batch that retains all state key columns keeps its partitioning. This causes a cache miss
    on the second side of a self-join, so Spark would scan the state store again.
    """
    return df.withColumn("is_event", col("topic") == EVENT_TOPIC).drop("topic")
