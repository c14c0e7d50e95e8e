"""Deduplication that expires an event day's device set after 24 hours of inactivity.

Any record refreshes the TTL of its day's entire set, but keying state by day would send all of
those devices to one task. Expiry and membership are therefore tracked separately: a small expiry
state table maps each record to one of its day's sets, and the sets are partitioned by device.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from firstlight.dau.rows import DEVICE_DAY_KEY
from firstlight.functions.times import DAY_MS, floor_to
from firstlight.logs.parse import START_TOPIC
from firstlight.operators.picks import first_per_key, last_per_key
from firstlight.plans.shaping import CONTROL_ROW_BYTES, broadcast_within_limit
from firstlight.sources.table import BatchOutput, one_file
from firstlight.streaming.feeds import make_record_parser
from firstlight.streaming.runner import DEFAULT_INTERVAL
from firstlight.streaming.seen import SeenDevices
from firstlight.topics.consumer import Batch, Consumer
from firstlight.topics.records import RECORD_ORDER

EMITTED_SCHEMA = "dt STRING, mid STRING, set_no BIGINT, partition_id BIGINT, record_offset BIGINT, ts BIGINT"
# First and last arrival times of each set, in epoch microseconds.
EXPIRY_STATE_SCHEMA = "dt STRING, set_no BIGINT, first_us BIGINT, last_us BIGINT"
# Each batch reads the previous batch's expiry state and writes its own, so two copies are enough.
EXPIRY_STATE_COPIES = 2


class ExpiringDedup:
    """Emits each device once per set. `set_no` starts at 1 and increments when its day expires."""

    def __init__(
        self, spark: SparkSession, output: str, progress: str, ttl_ms: int = DAY_MS
    ):
        self._output = BatchOutput(spark, output, EMITTED_SCHEMA)
        self._clocks = BatchOutput(spark, f"{progress}/clocks", EXPIRY_STATE_SCHEMA)
        self._consumer = Consumer.alone(spark, START_TOPIC, progress)
        self._idle_us = ttl_ms * 1000
        self._stored_sets: set[str] = set()
        self.seen: SeenDevices | None = None

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        def after_commit(batch: Batch) -> None:
            self._release(batch.number)

        prepare = partial(self._open, interval)
        return self._consumer.start(
            records, self._emit, interval, prepare, after_commit
        )

    def read(self) -> DataFrame:
        return self._output.read()

    def _open(self, interval: str | None, records: DataFrame) -> DataFrame:
        """Initialize a run, evicting any expired sets left over from the previous run."""
        consumer = self._consumer
        spark = records.sparkSession
        seen_path = f"{consumer.progress}/seen"
        self.seen = SeenDevices(
            spark, seen_path, consumer.checkpoint, interval, "day_set"
        )
        self._stored_sets = self.seen.periods()
        self._release(consumer.last_commit)
        parsed = make_record_parser(*DEVICE_DAY_KEY, "ts")(records)
        return self.seen.with_verdicts(parsed, col("usable"), "appended_at")

    def _emit(self, batch: Batch) -> None:
        startups = batch.rows.filter("usable")
        previous_state = last_per_key(
            self._clocks_after(batch.number - 1), ["dt"], ["set_no"]
        )
        self._clocks.write(
            self._advanced(previous_state, startups),
            batch.number % EXPIRY_STATE_COPIES,
            one_file,
        )
        expiry_state = self._clocks_after(batch.number)

        set_ranges = broadcast_within_limit(
            expiry_state, expiry_state.count() * CONTROL_ROW_BYTES
        )
        in_range = unix_micros("appended_at").between(col("first_us"), col("last_us"))
        joined = startups.join(set_ranges, "dt").filter(in_range)
        keyed = joined.select(
            _day_set_key(), "set_no", "first_us", *DEVICE_DAY_KEY, *RECORD_ORDER, "ts"
        )
        first_startups = first_per_key(keyed, ["day_set", "mid"], RECORD_ORDER)
        with self.seen.new_among(
            first_startups, batch.notes, batch.number, col("first_us")
        ) as new_devices:
            self._output.write(new_devices, batch.number)
            active_sets = sorted(self._live_sets(batch.number))
            self.seen.remember(
                new_devices.filter(col("day_set").isin(active_sets)), batch.number
            )

    def _release(self, committed_batch_no: int) -> None:
        """Evict expired sets. The batch must be committed first, since a replay would need them."""
        active_sets = self._live_sets(committed_batch_no)
        self.seen.forget(self._stored_sets - active_sets)
        self._stored_sets = active_sets

    def _clocks_after(self, batch_no: int) -> DataFrame:
        """Read a batch's expiry state: each day's latest set, plus any that expired in the batch."""
        return self._clocks.read([batch_no % EXPIRY_STATE_COPIES])

    def _live_sets(self, batch_no: int) -> set[str]:
        """Return the keys of the sets still within their TTL after a batch."""
        expiry_state = self._clocks_after(batch_no)
        idle_time_us = lit(expiry_state.agg(F.max("last_us")).first()[0]) - col(
            "last_us"
        )
        active_sets = expiry_state.filter(idle_time_us <= self._idle_us).select(
            _day_set_key()
        )
        return {row.day_set for row in active_sets.collect()}

    def _advanced(self, previous_state: DataFrame, startups: DataFrame) -> DataFrame:
        """Compute the expiry state after a batch from each day's latest set before it.

        A gap longer than the TTL cannot fit within a TTL-sized time bucket, so records are
        pre-aggregated to the first and last arrival per bucket before sorting.
        """
        arrival_us = unix_micros("appended_at")
        buckets = startups.groupBy(
            "dt", floor_to(arrival_us, self._idle_us).alias("stretch")
        ).agg(F.min(arrival_us).alias("first_us"), F.max(arrival_us).alias("last_us"))
        ranges = previous_state.unionByName(
            buckets.drop("stretch"), allowMissingColumns=True
        )
        arrival_window = Window.partitionBy("dt").orderBy("first_us", "last_us")
        last_refresh_us = F.max("last_us").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = ranges.withColumn(
            "expired", col("first_us") - last_refresh_us > self._idle_us
        )
        base_set_no = coalesce(F.max("set_no").over(Window.partitionBy("dt")), lit(1))
        numbered = flagged.withColumn(
            "set_no", base_set_no + count_if("expired").over(arrival_window)
        )
        return numbered.groupBy("dt", "set_no").agg(
            F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
        )


def _day_set_key() -> Column:
    return concat_ws("_", "dt", "set_no").alias("day_set")
