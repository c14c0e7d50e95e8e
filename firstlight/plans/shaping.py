"""Staging, size-checked broadcasts and scoped caching."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    octet_length,
    struct,
    to_json,
)

from firstlight.plans.settings import fallback_settings
from firstlight.sources import folders

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
# Estimated size of a row with a few date and numeric columns.
CONTROL_ROW_BYTES = 96


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table in shared storage and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = path or folders.create_scratch_folder(spark, "staged")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedFrame:
    """A staged DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    def for_join(self) -> DataFrame:
        return broadcast_within_limit(self.rows, self.size_in_bytes)


def estimate_row_bytes() -> Column:
    """Estimate a row's size in an in-memory hash table, erring on the high side."""
    return octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES


def measure(df: DataFrame, path: str | None = None) -> SizedFrame:
    """Stage `df`, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.sum(estimate_row_bytes()).alias("bytes")
    staged_df = stage(df.observe(observation, *metrics), path)
    return SizedFrame(staged_df, observation.get["rows"], observation.get["bytes"] or 0)


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= MAX_BROADCAST_BYTES


def broadcast_within_limit(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if `size_in_bytes` is within the limit, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(size_in_bytes) else df.hint("merge")


def broadcast_if_small(
    df: DataFrame, upper_bound_bytes: int | None = None
) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have skewed keys.

    `df` is broadcast only if `upper_bound_bytes` or its measured size is within the limit.
    Otherwise it uses a sort-merge join. Staging makes it a plain scan rather than an aggregate,
    so adaptive query execution can split the skewed partitions.
    """
    if upper_bound_bytes is not None and fits_broadcast(upper_bound_bytes):
        return broadcast(df)
    return measure(df).for_join()


def compute_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Catalyst pushes a predicate through a projection by inlining the expression at every
    reference. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(col_name, explode(array(expr)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context. Lost cache blocks are recomputed from their lineage."""
    # By default a cache keeps all shuffle partitions, so a small batch would run in many tasks.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with fallback_settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
