"""Deduplicate devices with no lateness limit, at a cost proportional to the batch size.

The last two weeks are kept in Spark's keyed state, where each device in a batch costs one lookup.
Every new device is also appended to an index table with two partitions (`shelf` values) per day:

- The main partition has the devices tracked in state. It is read only for records that cannot be
  checked against state, because their day has been evicted or is in the future.
- The side partition has the few devices first seen in such records. It is read for every batch.

To evict old days, Spark scans the entire state in each batch. Only catch-up runs therefore evict
state, and interval-triggered runs have no watermark; `runner.keep_running` alternates the two.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    current_timestamp,
    explode,
    expr,
    lit,
    octet_length,
    replace,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from firstlight.dau.rows import DEVICE_DAY_KEY
from firstlight.functions.times import DAY_MS, day_number, day_of
from firstlight.plans.concurrency import run_concurrently
from firstlight.plans.shaping import ROW_OVERHEAD_BYTES, cached, fits_broadcast
from firstlight.sources import folders
from firstlight.sources.datasets import stream_folder
from firstlight.sources.table import Table, even_files, with_batch_no
from firstlight.streaming.runner import has_uncommitted_batch, saved_watermark_ms

STATE_DAYS = 14
# A device clock further ahead than this would advance the watermark and evict valid state.
MAX_DAYS_AHEAD = 1
SIDE_PARTITION_SUFFIX = "-side"
MIN_BATCH_NO = -(2**63)
SEED_SCHEMA = "dt STRING, mid STRING, edition INT"


class SeenDevices:
    """Track the devices seen per day, or other `period`, by the stream with a given `checkpoint`.

    Create one instance per run. Each batch is checked only against earlier batches, so a replay
    finds exactly the same new devices, however much of the first attempt was written. A new
    `edition` ignores the history of earlier editions. `interval` is the run's trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        interval: str | None,
        period: str = "dt",
        edition: int = 0,
    ):
        self.index = index_table(spark, path, edition)
        self._spark = spark
        self._period = period
        self._edition = edition
        self._seeds = f"{path}/seeds"
        self._checkpoint = checkpoint
        self._releases_days = interval is None
        # A replayed batch reuses its original input, so it cannot read seeds added since then.
        self.is_replay = has_uncommitted_batch(spark, checkpoint)

    def seed_once(self, source: Table) -> None:
        """Seed the state and index with the devices in `source` before an edition's first batch."""
        marker = f"{self.index.path}/_SEEDED"
        if folders.exists(self._spark, marker):
            return
        if source.partitions():
            source_df = source.read()
            latest_day = source_df.agg(day_number(F.max("index_day"))).first()[0] or 0
            is_in_state = day_number("dt").between(
                latest_day - STATE_DAYS, latest_day + MAX_DAYS_AHEAD
            )
            seeds = source_df.filter(is_in_state).select(
                *DEVICE_DAY_KEY, lit(self._edition).alias("edition")
            )
            run_concurrently(
                self._spark,
                lambda: even_files(seeds).write.mode("append").parquet(self._seeds),
                lambda: self._append(
                    source_df.withColumn("shelf", self._shelf(is_in_state))
                ),
            )
        folders.write_marker(self._spark, marker)

    def with_verdicts(
        self, stream: DataFrame, is_usable: Column, arrival_col: str
    ) -> DataFrame:
        """Add a state lookup result row to each batch for every device-day the state covers.

        These rows have a null `arrival_col`, an `is_new` flag and the first-seen time `seen_us`.
        The lookup is an aggregation, so hot devices are reduced map-side. Run it in update mode.
        """
        is_plausible = (
            day_number("dt") <= day_number(day_of(arrival_col)) + MAX_DAYS_AHEAD
        )
        # The current timestamp is fixed within a micro-batch and stays the same on replay.
        observations = stream.filter(is_usable & is_plausible).select(
            *DEVICE_DAY_KEY,
            lit(self._edition).alias("edition"),
            unix_micros(current_timestamp()).alias("batch_us"),
            unix_micros(arrival_col).alias("seen_us"),
        )
        seeds = stream_folder(self._spark, self._seeds, SEED_SCHEMA).withColumn(
            "batch_us", lit(0)
        )
        day = timestamp_millis(day_number("dt").cast("bigint") * DAY_MS)
        state_input = observations.unionByName(
            seeds, allowMissingColumns=True
        ).withColumn("day", day)
        # Always make edition nullable; otherwise batches with seeds would change the state schema.
        edition = when(col("dt") != "", col("edition")).alias("edition")
        state_results = (
            self._on_held_days(state_input)
            .groupBy("day", edition, *DEVICE_DAY_KEY)
            .agg(
                F.min("batch_us").alias("first_batch"),
                F.max("batch_us").alias("last_batch"),
                F.min("seen_us").alias("seen_us"),
            )
            .filter(col("seen_us").isNotNull())
            .select(
                *DEVICE_DAY_KEY,
                "seen_us",
                expr("first_batch = last_batch").alias("is_new"),
            )
        )
        return stream.unionByName(state_results, allowMissingColumns=True)

    @contextmanager
    def new_among(
        self,
        candidates: DataFrame,
        state_results: DataFrame,
        batch_id: int,
        since_us: Column | None = None,
    ) -> Iterator[DataFrame]:
        """Cache and yield the `candidates` (one per period and device) not seen in earlier batches.

        If the period began at `since_us`, observations before that time are ignored.
        """
        joined_df = candidates.join(
            state_results.select(*DEVICE_DAY_KEY, "seen_us", "is_new"),
            DEVICE_DAY_KEY,
            "left",
        )
        has_state_result = col("is_new").isNotNull()
        is_in_state = (
            has_state_result
            if since_us is None
            else has_state_result & (col("seen_us") >= since_us)
        )
        unseen_df = joined_df.filter(~is_in_state | col("is_new")).withColumn(
            "shelf", self._shelf(is_in_state)
        )

        main_partition = self._shelf(lit(True))
        side_partition = self._shelf(lit(False))
        is_state_reliable = has_state_result & lit(not self.is_replay)
        partitions = when(is_state_reliable, array(side_partition)).otherwise(
            array(main_partition, side_partition)
        )
        with cached(unseen_df):
            existing_keys = self._known(
                unseen_df.select(explode(partitions).alias("shelf"), "mid"), batch_id
            )
            with cached(
                unseen_df.join(existing_keys, existing_keys.columns, "left_anti")
            ) as new_devices:
                yield new_devices

    def remember(self, new_devices: DataFrame, batch_id: int) -> None:
        """Index `new_devices`. Call last: they derive from the index, so writing invalidates their cache."""
        self._append(new_devices, batch_id)
        self.is_replay = False

    def store(
        self, new_devices: DataFrame, table: Table, batch_id: int
    ) -> tuple[int, int]:
        """Append `new_devices` to `table` if missing and index them. Return (new, written) counts."""
        missing_df = new_devices
        written_count = new_count = new_devices.count()
        if self.is_replay:
            missing_df = table.lacking(new_devices, DEVICE_DAY_KEY)
            written_count = missing_df.count()
        if written_count:
            table.append(missing_df)
        self.remember(new_devices, batch_id)
        return new_count, written_count

    def periods(self) -> set[str]:
        """Return the periods that have devices in the index."""
        partitions = self.index.partitions_of(self.index.read())
        return {
            partition.removesuffix(SIDE_PARTITION_SUFFIX) for partition in partitions
        }

    def forget(self, periods: set[str]) -> None:
        """Drop expired periods from the index. Their state is evicted automatically."""
        self.index.clear(
            periods | {period + SIDE_PARTITION_SUFFIX for period in periods}
        )

    def _on_held_days(self, observations: DataFrame) -> DataFrame:
        """Filter out days already evicted from state, for which every device would appear new."""
        if self._releases_days:
            return observations.withWatermark(
                "day", f"{STATE_DAYS + MAX_DAYS_AHEAD} days"
            )
        watermark_ms = saved_watermark_ms(self._spark, self._checkpoint)
        return observations.filter(unix_millis("day") > watermark_ms)

    def _append(self, df: DataFrame, batch_id: int = MIN_BATCH_NO) -> None:
        self.index.append(with_batch_no(df, batch_id))

    def _shelf(self, is_in_state: Column) -> Column:
        return concat(
            self._period, when(is_in_state, "").otherwise(SIDE_PARTITION_SUFFIX)
        )

    def _known(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the periods and devices previously indexed in the partitions of `lookup_keys`.

        Broadcast the keys to filter the scan if they are small enough, so that one late record
        does not trigger a shuffle of all the devices for an old day.
        """
        key_bytes = F.sum(octet_length(concat("shelf", "mid")) + ROW_OVERHEAD_BYTES)
        bytes_by_partition = dict(lookup_keys.groupBy("shelf").agg(key_bytes).collect())
        index_df = self.index.read(bytes_by_partition).filter(
            col("batch_no") < batch_id
        )
        if fits_broadcast(sum(bytes_by_partition.values())):
            index_df = index_df.join(
                broadcast(lookup_keys), lookup_keys.columns, "left_semi"
            )
        return index_df.select(
            replace("shelf", lit(SIDE_PARTITION_SUFFIX)).alias(self._period), "mid"
        )


@contextmanager
def rows_and_verdicts(batch_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split a `with_verdicts` batch into input rows and state lookup results.

    The batch is materialized once up front, because evaluating it updates the state.
    """
    with cached(batch_df):
        batch_df.count()
        yield batch_df.filter("is_new IS NULL"), batch_df.filter("is_new IS NOT NULL")


def index_table(spark: SparkSession, path: str, edition: int = 0) -> Table:
    schema = "shelf STRING, mid STRING, batch_no BIGINT"
    return Table(spark, f"{path}/index-{edition}", schema, "shelf", ("mid",))
