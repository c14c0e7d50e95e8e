"""Pairwise comparison of the rows in each bucket, using tiles of bounded size.

A bucket that fits in one block forms a single tile. An oversized bucket is hash-partitioned into
blocks, and each pair of blocks forms a tile, which spreads the work across the cluster without
dropping rows. Rows are compared as matrices within a task, and only the results are emitted as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from firstlight.plans.workspace import Workspace


@dataclass(frozen=True)
class Tile:
    """A batch of rows, with the `left` and `right` row indices to compare against each other."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        """Whether both sides are the same rows, in which case each pair occurs in both orders."""
        return self.left is self.right

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)


def compare_in_tiles(
    df: DataFrame,
    compare_fn: Callable[[Tile], dict],
    schema: str,
    rows_per_block: int,
    ws: Workspace,
    active_condition: str = "true",
) -> DataFrame:
    """Split the `node`s of each `bucket` into tiles and apply `compare_fn` to each tile.

    `compare_fn` must return the columns in `schema`. Each pair in a bucket belongs to exactly one
    tile. Pairs where neither row matches `active_condition` may be skipped, so the cost of a bucket
    with few active rows is roughly linear in its size.
    """
    df = df.withColumn("_is_active", expr(active_condition))
    is_active = col("_is_active")
    block = col("_block")
    bucket_sizes = df.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(count_if(is_active) / rows_per_block).alias("_active_blocks"),
        ceil(count_if(~is_active) / rows_per_block).alias("_passive_blocks"),
    )
    oversized_buckets = ws.measure(
        bucket_sizes.filter(col("size") > rows_per_block).drop("size")
    )

    n_active = col("_active_blocks")
    n_passive = col("_passive_blocks")
    node_hash = xxhash64("node")
    assigned_block = when(is_active, pmod(node_hash, n_active)).otherwise(
        n_active + pmod(node_hash, n_passive)
    )
    n_replicas = coalesce(
        when(is_active, n_active + n_passive).otherwise(n_active), lit(1)
    )
    replicated = (
        df.join(oversized_buckets.for_join(), "bucket", "left")
        .filter(n_replicas > 0)
        .withColumn("_block", coalesce(assigned_block, lit(0)))
        .withColumn("_partner", explode(sequence(lit(0).cast("long"), n_replicas - 1)))
        .withColumns(
            {"_low": least(block, "_partner"), "_high": greatest(block, "_partner")}
        )
        .drop("_is_active", "_active_blocks", "_passive_blocks", "_partner")
    )

    def process_tile(table: pa.Table) -> pa.Table:
        [batch] = table.combine_chunks().to_batches()
        low = batch["_low"][0].as_py()
        high = batch["_high"][0].as_py()
        left = np.flatnonzero(batch["_block"].to_numpy() == low)
        right = (
            left if low == high else np.flatnonzero(batch["_block"].to_numpy() == high)
        )
        return pa.table(compare_fn(Tile(batch, left, right)))

    return replicated.groupBy("bucket", "_low", "_high").applyInArrow(
        process_tile, schema
    )
