"""Storage for consumer groups' commit history and consumed-offset bitmaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    shiftright,
)

from firstlight.functions.times import day_of
from firstlight.operators.picks import last_per_key
from firstlight.plans.shaping import broadcast_if_small
from firstlight.sources.datasets import COMMIT_SCHEMA, create_small_dataframe
from firstlight.sources.table import Layout, Table, even_files, one_file
from firstlight.topics.audit import with_previous_commit
from firstlight.topics.positions import POSITION_KEY

# Columns a consumer adds to its commits: the record count since the group's last external offset
# reset (seed or seek), the commit id of that reset, and the partition's offset at that point.
RUN_COLUMNS = ("consumed", "start_commit", "start_offset")
# Rows with a `word` are bitmaps, not commits. `bits` flags which of 64 offsets a batch consumed.
BITMAP_COLUMNS = ("word", "bits")
WORD_SHIFT = 6


def offset_word() -> Column:
    return shiftright("record_offset", WORD_SHIFT).alias("word")


def offset_bit() -> Column:
    return expr("shiftleft(1L, int(record_offset & 63))")


def start_commit() -> Column:
    """Return the commit id of the last external offset reset.

    A commit with null `RUN_COLUMNS` is itself a reset.
    """
    return coalesce("start_commit", "commit_id")


class PositionStore:
    """A queryable table of offset commits. Saves are append-only."""

    def __init__(self, spark: SparkSession, path: str):
        extra_fields = ", ".join(
            f"{name} BIGINT" for name in (*RUN_COLUMNS, *BITMAP_COLUMNS)
        )
        schema = f"{COMMIT_SCHEMA}, {extra_fields}, commit_day STRING"
        self.table = Table(
            spark, path, schema, "commit_day", optional=(*RUN_COLUMNS, *BITMAP_COLUMNS)
        )

    def seed(self, commits: DataFrame) -> None:
        """Import the current offsets from an external commit history."""
        latest = last_per_key(commits.drop(*RUN_COLUMNS), POSITION_KEY, ["commit_id"])
        self.append(latest.withColumn("consumed", lit(0).cast("bigint")))

    def seek(self, topic: str, group: str, offsets: Mapping[int, int]) -> None:
        """Reset a stopped group's offsets in the given partitions, backwards or forwards."""
        if not offsets:
            return
        group_commits = self.commits().filter(col("group_id") == group)
        last_commit_id = group_commits.agg(F.max("commit_id")).first()[0] or 0
        rows = [(topic, partition, offset) for partition, offset in offsets.items()]
        schema = "topic STRING, partition_id BIGINT, next_offset BIGINT"
        self.save(
            create_small_dataframe(self.table.spark, rows, schema),
            group,
            last_commit_id + 1,
        )

    def save(self, rows: DataFrame, group: str, commit_id: int) -> None:
        """Append the rows of one commit as a single file, so the write is atomic."""
        commit_metadata = {
            "commit_id": lit(commit_id).cast("bigint"),
            "committed_at": current_timestamp(),
            "group_id": lit(group),
        }
        self.append(rows.withColumns(commit_metadata))

    def append(self, commits: DataFrame, layout: Layout = one_file) -> None:
        self.table.append(
            commits.withColumn("commit_day", day_of(current_timestamp())), layout
        )

    def commits(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("word").isNull())
            .drop("commit_day", *BITMAP_COLUMNS)
        )

    def marks(self) -> DataFrame:
        bitmaps = self.table.read().filter(col("word").isNotNull())
        return bitmaps.select(*POSITION_KEY, "commit_id", *BITMAP_COLUMNS)

    def positions(self) -> DataFrame:
        """Return each current offset and the number of records `consumed` since its last reset."""
        latest = last_per_key(self.commits(), POSITION_KEY, ["commit_id"])
        return latest.select(*POSITION_KEY, "next_offset", "consumed").fillna(
            {"consumed": 0}
        )

    def compact(self) -> None:
        """Keep only the latest commits, the rewinds, and the commit before each rewind.

        Current offsets and rewinds are preserved, even after a crash. Offset bitmaps are merged,
        or dropped if they predate the group's last reset. Consumers must not run during compaction.
        """
        self.table.recover()
        if not (days := self.table.partitions()):
            return
        commits = self.commits()
        rewinds = with_previous_commit(commits).filter("next_offset < previous_offset")
        keep_ids = rewinds.select(
            *POSITION_KEY, explode(array("commit_id", "previous_commit"))
        )
        keep_ids = keep_ids.union(commits.groupBy(*POSITION_KEY).max("commit_id"))
        join_keys = [*POSITION_KEY, "commit_id"]
        retained = commits.join(
            broadcast_if_small(keep_ids.toDF(*join_keys)), join_keys, "left_semi"
        )

        last_resets = commits.groupBy("topic", "group_id").agg(
            F.max(start_commit()).alias("start")
        )
        bitmaps = self.marks().join(
            broadcast_if_small(last_resets), ["topic", "group_id"]
        )
        merged_bitmaps = (
            bitmaps.filter("commit_id > start")
            .groupBy(*POSITION_KEY, "word")
            .agg(F.max("commit_id").alias("commit_id"), bit_or("bits").alias("bits"))
        )
        rows = retained.unionByName(merged_bitmaps, allowMissingColumns=True)
        self.table.rewrite(
            rows.withColumn("commit_day", lit(max(days))), days, even_files
        )
