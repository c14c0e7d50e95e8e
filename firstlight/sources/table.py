"""Partitioned Parquet tables with partition-level updates.

Tables use Hive-style directories that any engine can read. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from firstlight.sources import folders
from firstlight.sources.datasets import create_small_dataframe

# Dynamic partition overwrite only replaces partitions that receive rows. To empty a partition,
# write a single placeholder row with this column set, which `read` filters out.
EMPTY_MARKER = "_vacant"

Layout = Callable[[DataFrame], DataFrame]


def one_file(rows: DataFrame) -> DataFrame:
    """Coalesce a small metadata DataFrame to one partition, avoiding a shuffle."""
    return rows.coalesce(1)


def unshuffled(rows: DataFrame) -> DataFrame:
    """Keep the partitioning of rows already balanced by an upstream shuffle."""
    return rows


def even_files(rows: DataFrame) -> DataFrame:
    """Rebalance rows that belong to a single table partition into evenly sized files."""
    return rows.hint("rebalance")


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path` with the given `schema`, partitioned by `partition_by`.

    Partition values are dates, numbers or other simple strings. Files are sorted by `sort_by`, so
    filters on those columns can skip most Parquet pages. Spark sizes the files unless a write
    provides a `layout` that controls row distribution. Columns in `optional` may be omitted on
    write and are then read as null.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partitions(self) -> list[str]:
        """List the partition values that have a directory."""
        prefix = f"{self.partition_by}="
        names = folders.list_children(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, rows: DataFrame) -> dict:
        """Return the row count for each partition value in `rows`."""
        return dict(rows.groupBy(self.partition_by).count().collect())

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, optionally pruning to `partitions` without listing the others' files.

        Partitions in a pending rewrite are read from its staged copy. Rewrites therefore appear
        atomic to readers, even after a crash, and reading never modifies the table.
        """
        requested = None if partitions is None else set(map(str, partitions))
        pending = next(self._unfinished_rewrites(), None)
        if pending is None:
            return self._read_folders(requested)
        replaced = set(pending.partitions())
        requested = {*self.partitions(), *replaced} if requested is None else requested
        return self._read_folders(requested - replaced).union(
            pending._read_folders(requested & replaced)
        )

    def lacking(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the `rows` whose key does not yet exist in their partition (left anti join)."""
        return rows.join(
            self.read(self.partitions_of(rows)), list(join_keys), "left_anti"
        )

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows without modifying existing files."""
        self.recover()
        writer = self._writer(self._own_columns(rows), layout).mode("append")
        # Reusing an attempt ID would also commit task files left behind by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.parquet(self.path)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Idempotently overwrite the partitions present in `rows`.

        Use `rewrite` instead if `rows` is derived from this table.
        """
        self.recover()
        self._publish(self._own_columns(rows), layout)

    def clear(self, partitions: Iterable[str]) -> None:
        """Delete all rows in the given partitions."""
        if partitions := list(partitions):
            self._publish(self._placeholders(partitions))

    def rewrite(
        self,
        rows: DataFrame,
        replaced: Iterable[str] = (),
        layout: Layout | None = None,
    ) -> None:
        """Overwrite partitions with `rows` derived from this table.

        Partitions in `replaced` that receive no rows are cleared. An interrupted in-place overwrite
        would destroy part of its own input, so the rows are first staged under the table's
        directory, where readers and `recover` can find them after a crash.
        """
        staging_dir = folders.ManagedFolder(self.spark, self._staging_root, "rewrite")
        staged = replace(self, path=staging_dir.path)
        self._writer(self._own_columns(rows), unshuffled).parquet(staged.path)
        if to_clear := sorted(set(replaced) - set(staged.partitions())):
            self._writer(self._placeholders(to_clear), one_file).mode("append").parquet(
                staged.path
            )
        folders.write_marker(self.spark, f"{staged.path}/_READY")
        self._publish_staged(staged, layout)
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this before reading the table."""
        for staged in self._unfinished_rewrites():
            self._publish_staged(staged)

    def staged_copies(self) -> list["Table"]:
        """Return the staging tables of running or interrupted rewrites."""
        names = folders.list_children(self.spark, self._staging_root)
        return [replace(self, path=f"{self._staging_root}/{name}") for name in names]

    def _unfinished_rewrites(self) -> Iterator["Table"]:
        for staged in self.staged_copies():
            is_ready = folders.exists(self.spark, f"{staged.path}/_READY")
            if is_ready and not folders.exists(self.spark, f"{staged.path}/_PUBLISHED"):
                yield staged

    def _read_folders(self, partitions: set[str] | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if folders.exists(self.spark, self.path) else []
        else:
            names = [f"{self.partition_by}={value}" for value in partitions]
            existing_names = folders.find_existing_names(self.spark, self.path, names)
            paths = [f"{self.path}/{name}" for name in existing_names]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self._scan(paths).filter(col(EMPTY_MARKER).isNull()).select(*self.columns)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {EMPTY_MARKER} BOOLEAN")
        return reader.option("basePath", self.path).parquet(*paths)

    @property
    def _staging_root(self) -> str:
        return f"{self.path}/_staged"

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        omitted_cols = set(self.optional) - set(rows.columns)
        return rows.select(*(name for name in self.columns if name not in omitted_cols))

    def _placeholders(self, partitions: list[str]) -> DataFrame:
        schema = f"{self.partition_by} STRING, {EMPTY_MARKER} BOOLEAN"
        placeholders_df = create_small_dataframe(
            self.spark, [(value, True) for value in partitions], schema
        )
        return self._read_folders(set()).unionByName(
            placeholders_df, allowMissingColumns=True
        )

    def _writer(self, rows: DataFrame, layout: Layout | None) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        distributed_df = (
            layout(rows) if layout else rows.hint("rebalance", self.partition_by)
        )
        sorted_df = distributed_df.sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        return sorted_df.write.partitionBy(self.partition_by)

    def _publish(self, rows: DataFrame, layout: Layout | None = None) -> None:
        writer = self._writer(rows, layout).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _publish_staged(self, staged: "Table", layout: Layout | None = None) -> None:
        if staged.partitions():
            self._publish(staged._scan([staged.path]), layout)
        folders.write_marker(self.spark, f"{staged.path}/_PUBLISHED")


def with_batch_no(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as the `batch_no` column."""
    return rows.withColumn("batch_no", lit(batch_id).cast("bigint"))


class BatchOutput:
    """An idempotent, append-only streaming sink. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = Table(spark, path, f"{schema}, batch_no BIGINT", "batch_no")

    def write(
        self, rows: DataFrame, batch_id: int, layout: Layout = even_files
    ) -> None:
        self.table.overwrite(with_batch_no(rows, batch_id), layout)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(batch_ids).drop("batch_no")
