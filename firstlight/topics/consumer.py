"""A consumer group that stores its committed offsets in a queryable table.

Spark's checkpoint determines which rows a micro-batch contains. The positions table supports what
the checkpoint cannot: resuming from another consumer's offsets, rewinding, deduplicating
redelivered records, and exposing the group's progress to the audits in `firstlight.topics.audit`.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    try_element_at,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.operators.picks import last_per_key
from firstlight.plans.shaping import cached
from firstlight.sources.datasets import create_small_dataframe
from firstlight.streaming.runner import start_update_stream
from firstlight.topics.positions import DEFAULT_GROUP
from firstlight.topics.records import PARTITION
from firstlight.topics.store import (
    WORD_SHIFT,
    PositionStore,
    offset_bit,
    offset_word,
    start_commit,
)

Partition = tuple[str, int]

SAVED_POSITION_SCHEMA = (
    "topic STRING, partition_id BIGINT, start_offset BIGINT, next_offset BIGINT, consumed BIGINT,"
    " start_commit BIGINT"
)


@dataclass(frozen=True)
class PartitionProgress:
    """Consumer progress in one partition. `start_offset` is None if read from the beginning."""

    start_offset: int | None
    next_offset: int
    consumed: int = 0


@dataclass(frozen=True)
class Batch:
    """The deduplicated, unread records of a micro-batch.

    `number` is the batch's future commit id, so it is stable across retries; `spark_id` is the
    batch id reported in the query's progress. `ends` has one row per partition with its
    `first_offset` and `next_offset`, the `consumed` record count, and the arrival time range
    (`oldest_ms`, `newest_ms`). `may_repeat` is true if some records may already have been written
    by a crashed run or before a rewind.
    """

    number: int
    spark_id: int
    rows: DataFrame
    notes: DataFrame
    ends: list[Row]
    may_repeat: bool

    @property
    def size(self) -> int:
        return sum(bounds.consumed for bounds in self.ends)

    @property
    def arrival_span_ms(self) -> tuple[int, int]:
        return min(row.oldest_ms for row in self.ends), max(
            row.newest_ms for row in self.ends
        )


class Consumer:
    """Consumes topics for one group, tolerating out-of-order and duplicate records.

    Each commit stores a bitmap of the offsets its batch consumed, one bit per record. The bitmaps
    are read only when a batch starts below a committed offset, and only the records flagged in
    them are dropped.
    """

    def __init__(
        self,
        store: PositionStore,
        topics: str | Sequence[str],
        group: str,
        progress: str,
    ):
        self.store, self.group = store, group
        self.topics = [topics] if isinstance(topics, str) else sorted(topics)
        self._progress_root = progress
        self._standings: dict[Partition, PartitionProgress] = {}
        self._furthest: dict[Partition, int] = {}
        self.last_commit = self.start_commit = 0
        self._is_first_batch = True

    @classmethod
    def alone(cls, spark: SparkSession, topic: str, progress: str) -> "Consumer":
        """Create a standalone consumer with its own position store under `progress`."""
        return cls(
            PositionStore(spark, f"{progress}/positions"),
            topic,
            DEFAULT_GROUP,
            progress,
        )

    @property
    def progress(self) -> str:
        """The loaded group's progress directory. A seek changes it to bypass the old checkpoint."""
        topics = "+".join(self.topics)
        return f"{self._progress_root}/{topics}/{self.group}/since-{self.start_commit}"

    @property
    def checkpoint(self) -> str:
        return f"{self.progress}/checkpoint"

    def positions(self, topic: str) -> dict[int, int]:
        """Return the committed next offset of each partition that has one."""
        committed = self.store.positions().filter(
            self._is_own() & (col("topic") == topic)
        )
        return dict(committed.select("partition_id", "next_offset").collect())

    def start(
        self,
        records: DataFrame,
        write: Callable[[Batch], None],
        interval: str | None,
        prepare: Callable[[DataFrame], DataFrame] = lambda records: records,
        after_commit: Callable[[Batch], None] = lambda batch: None,
    ) -> StreamingQuery:
        """Start a stream that passes each non-empty batch to `write`, then commits its offsets.

        `prepare` transforms the stream after the offsets are loaded, so a job can parse payloads
        there and keep them out of the shuffle. It must preserve each record's id and `appended_at`.
        Any rows it adds with a null topic are passed to the job as the batch's `notes`.
        """

        def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
            with ExitStack() as cache_stack:
                batch = self._batch_of(batch_df, spark_batch_id, cache_stack)
                if batch.size:
                    write(batch)
                    self.commit(batch)
                    after_commit(batch)

        self.load()
        subscribed = prepare(
            records.filter(col("topic").isin(self.topics) & self._is_in_run())
        )
        return start_update_stream(subscribed, process_batch, self.checkpoint, interval)

    def commit(self, batch: Batch) -> None:
        """Commit a batch's next offsets and offset bitmaps. Idle partitions are left unchanged."""
        updates = {}
        for row in batch.ends:
            old = self._standings.get(
                _partition_key(row), PartitionProgress(None, row.next_offset)
            )
            next_offset = max(old.next_offset, row.next_offset)
            consumed = old.consumed + row.consumed
            updates[_partition_key(row)] = PartitionProgress(
                old.start_offset, next_offset, consumed
            )
        values = [
            (*key, *astuple(state), self.start_commit) for key, state in updates.items()
        ]
        commits = create_small_dataframe(
            self.store.table.spark, values, SAVED_POSITION_SCHEMA
        )
        bits = bit_or(offset_bit()).alias("bits")
        bitmaps = batch.rows.groupBy(*PARTITION, offset_word()).agg(bits)
        rows = commits.unionByName(bitmaps, allowMissingColumns=True)
        self.store.save(rows, self.group, batch.number)
        self._standings |= updates
        self.last_commit, self._is_first_batch = batch.number, False

    def load(self) -> None:
        """Load the committed offsets from the store. Called on every start."""
        commits = self.store.commits().filter(self._is_own()).drop("committed_at")
        aggregates = {"furthest": F.max("next_offset"), "start": F.max(start_commit())}
        latest_commits = last_per_key(
            commits, PARTITION, ["commit_id"], **aggregates
        ).collect()
        self.last_commit = max((row.commit_id for row in latest_commits), default=0)
        self.start_commit = max((row.start for row in latest_commits), default=0)
        self._furthest = {_partition_key(row): row.furthest for row in latest_commits}
        self._standings = {
            _partition_key(row): (
                PartitionProgress(row.start_offset, row.next_offset, row.consumed)
                if row.start_commit == self.start_commit
                else PartitionProgress(row.next_offset, row.next_offset)
            )
            for row in latest_commits
        }
        self._is_first_batch = True

    def _batch_of(
        self, batch_df: DataFrame, spark_batch_id: int, cache_stack: ExitStack
    ) -> Batch:
        deduplicated = cache_stack.enter_context(cached(batch_df.distinct()))
        rows = deduplicated.filter("topic IS NOT NULL")
        notes = deduplicated.filter("topic IS NULL")
        bounds = _collect_offset_bounds(rows)
        positions = {key: state.next_offset for key, state in self._standings.items()}
        if overlap_starts := _find_start_offsets_below_limits(bounds, positions):
            rows = cache_stack.enter_context(
                cached(self._unmarked(rows, overlap_starts))
            )
            bounds = _collect_offset_bounds(rows)
        may_repeat = self._is_first_batch or bool(
            _find_start_offsets_below_limits(bounds, self._furthest)
        )
        return Batch(
            self.last_commit + 1, spark_batch_id, rows, notes, bounds, may_repeat
        )

    def _unmarked(
        self, rows: DataFrame, first_offsets: dict[Partition, int]
    ) -> DataFrame:
        first_words = {
            key: offset >> WORD_SHIFT for key, offset in first_offsets.items()
        }
        is_current = self._is_own() & (col("commit_id") > self.start_commit)
        bitmaps = self.store.marks().filter(
            is_current & (col("word") >= _lookup_by_partition(first_words))
        )
        merged_bitmaps = bitmaps.groupBy(*PARTITION, "word").agg(
            bit_or("bits").alias("bits")
        )
        joined = rows.select("*", offset_word()).join(
            merged_bitmaps, [*PARTITION, "word"], "left"
        )
        is_unread = coalesce(col("bits").bitwiseAND(offset_bit()), lit(0)) == 0
        return joined.filter(is_unread).select(*rows.columns)

    def _is_own(self) -> Column:
        return col("topic").isin(self.topics) & (col("group_id") == self.group)

    def _is_in_run(self) -> Column:
        start_offsets = {
            key: state.start_offset for key, state in self._standings.items()
        }
        return coalesce(
            col("record_offset") >= _lookup_by_partition(start_offsets), lit(True)
        )


def _partition_key(row: Row) -> Partition:
    return row.topic, row.partition_id


def _lookup_by_partition(values: dict[Partition, int | None]) -> Column:
    """Look up the value for each row's topic partition, or null if there is none."""
    entries = (
        (f"{partition}/{topic}", value) for (topic, partition), value in values.items()
    )
    lookup_map = create_map(*(lit(item) for entry in entries for item in entry))
    lookup_key = concat_ws("/", "partition_id", "topic")
    return try_element_at(lookup_map.cast("map<string, bigint>"), lookup_key)


def _find_start_offsets_below_limits(
    bounds: list[Row], limits: dict[Partition, int]
) -> dict[Partition, int]:
    """Return the batch's first offset for each partition where it is below the limit."""
    first_offsets = {_partition_key(row): row.first_offset for row in bounds}
    return {
        key: offset
        for key, offset in first_offsets.items()
        if offset < limits.get(key, offset)
    }


def _collect_offset_bounds(rows: DataFrame) -> list[Row]:
    bounds = rows.groupBy(*PARTITION).agg(
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("next_offset"),
        count("*").alias("consumed"),
        unix_millis(F.min("appended_at")).alias("oldest_ms"),
        unix_millis(F.max("appended_at")).alias("newest_ms"),
    )
    return bounds.collect()
