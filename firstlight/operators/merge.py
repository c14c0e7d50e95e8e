"""Table write operations: upserts, deletes, incremental aggregation and compaction.

Each operation rewrites only the affected partitions and is safe to retry after a crash.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, when, xxhash64

from firstlight.operators.ordered import AggregateFunction
from firstlight.operators.picks import last_per_key
from firstlight.plans.shaping import (
    CONTROL_ROW_BYTES,
    broadcast_within_limit,
    cached,
    measure,
)
from firstlight.sources.datasets import create_small_dataframe
from firstlight.sources.table import Table, with_batch_no, unshuffled

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class UpsertReport:
    writes_applied: int
    partitions_rewritten: int


def upsert(
    table: Table, updates: DataFrame, keys: Sequence[str], sequence_col: str
) -> UpsertReport:
    """Upsert the full row with the highest `sequence_col` for each key, including null values.

    If the table also stores `sequence_col`, updates older than the existing row are ignored.
    Existing rows are not shuffled as long as the updated keys are small enough to broadcast.
    """
    table.recover()
    partition_counts = table.partitions_of(updates)
    if partition_counts:
        existing = table.read(partition_counts)
        latest = measure(last_per_key(updates, keys, [sequence_col]))
        upserts = latest.rows
        updated_keys = latest.for_join().select(*keys)
        if sequence_col in table.columns:
            matched = existing.join(updated_keys, list(keys), "left_semi")
            upserts = last_per_key(matched.unionByName(upserts), keys, [sequence_col])
        unchanged = existing.join(updated_keys, list(keys), "left_anti")
        changed = upserts.hint("rebalance", table.partition_by)
        table.rewrite(
            unchanged.unionByName(changed, allowMissingColumns=True), layout=unshuffled
        )
    return UpsertReport(sum(partition_counts.values()), len(partition_counts))


def delete(
    table: Table, mark_deleted: Callable[[DataFrame], DataFrame]
) -> dict[str, int]:
    """Delete rows that `mark_deleted` flags with `is_deleted` and return counts per partition."""
    table.recover()
    delete_counts = table.partitions_of(mark_deleted(table.read()).filter("is_deleted"))
    if delete_counts:
        table.rewrite(
            mark_deleted(table.read(delete_counts)).filter("is_deleted IS NOT TRUE"),
            delete_counts,
            unshuffled,
        )
    return delete_counts


def accumulate_totals(
    table: Table,
    deltas: DataFrame,
    batch_no: int,
    totals: Mapping[str, AggregateFunction],
    **derived_cols: Column,
) -> None:
    """Merge one batch of `deltas` into a table of `totals` and recompute any `derived_cols`.

    Columns of `deltas` that are not in `totals` form the grouping key. Each stored row records
    the last batch applied to it, which makes replaying a batch idempotent.
    """
    keys = [name for name in deltas.columns if name not in totals]

    def merge_total(name: str) -> Column:
        existing_total = totals[name](when(col("batch_no").isNotNull(), col(name)))
        is_replay = F.max("batch_no") >= batch_no
        return when(is_replay, existing_total).otherwise(totals[name](name)).alias(name)

    table.recover()
    with cached(deltas):
        if partition_counts := table.partitions_of(deltas):
            combined = table.read(partition_counts).unionByName(
                deltas, allowMissingColumns=True
            )
            merged = (
                combined.groupBy(*keys)
                .agg(*map(merge_total, totals))
                .withColumns(derived_cols)
            )
            table.rewrite(with_batch_no(merged, batch_no))


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of `files` and total `bytes` per partition without opening any file."""
    partition_col = table.partition_by
    if not table.partitions():
        return create_small_dataframe(
            table.spark, [], f"{partition_col} STRING, files BIGINT, bytes BIGINT"
        )
    listing = table.spark.read.format("binaryFile").load(table.path)
    return listing.groupBy(col(partition_col).cast("string").alias(partition_col)).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions that have more files than needed at the target file size.

    Returns `files_before` and `files_after` for every partition.
    """
    table.recover()
    partition_col = table.partition_by
    file_counts = [
        (partition, num_files, math.ceil(size_bytes / target_file_bytes))
        for partition, num_files, size_bytes in get_partition_file_stats(
            table
        ).collect()
    ]
    plan = create_small_dataframe(
        table.spark,
        file_counts,
        f"{partition_col} STRING, files_before BIGINT, wanted BIGINT",
    )
    fragmented = {
        partition: target
        for partition, num_files, target in file_counts
        if num_files > target
    }

    def repartition_for_write(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast_within_limit(plan, len(file_counts) * CONTROL_ROW_BYTES),
            partition_col,
        )
        bucket = pmod(xxhash64(*df.columns), "wanted")
        return joined.repartition(
            sum(fragmented.values()), partition_col, bucket
        ).select(*df.columns)

    if fragmented:
        table.rewrite(table.read(fragmented), layout=repartition_for_write)
    stats_after = get_partition_file_stats(table).withColumnRenamed(
        "files", "files_after"
    )
    return plan.join(stats_after, partition_col).select(
        partition_col, "files_before", "files_after"
    )
