"""Two-pass distributed prefix sums for data too large for a single task.

The first pass partitions the rows into numbered blocks and sums each one. A window over just those
totals gives each block's offset, which the second pass adds to the prefix sums within the block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from firstlight.llm.tables import join_null_safe
from firstlight.plans.workspace import Workspace


def exclusive_prefix_sum(
    column: Column | str, keys: Sequence[str], *order_by: Column | str
) -> Column:
    """Sum `column` over the preceding rows with the same key. Each window partition must be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], sum_columns: Mapping[str, str]
) -> DataFrame:
    """Return the totals of all preceding blocks for each key and `block`.

    `sum_columns` maps each output column name to the input column to sum.
    """
    totals = (F.sum(column).alias(name) for name, column in sum_columns.items())
    block_totals = df.groupBy(*keys, "block").agg(*totals)
    return block_totals.withColumns(
        {name: exclusive_prefix_sum(name, keys, "block") for name in sum_columns}
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Mapping[str, str],
    ws: Workspace,
) -> DataFrame:
    """Add exclusive prefix sums per key, ordered by `order_by`.

    `sum_columns` maps each output column name to the input column to sum.

    Blocks are evenly sized range partitions, so a skewed key is spread across tasks. They are
    staged because range boundaries are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = ws.stage(partitioned.withColumn("block", spark_partition_id()))
    offsets = ws.measure(compute_block_offsets(blocks, keys, sum_columns))
    local_sums = {
        name: exclusive_prefix_sum(column, [*keys, "block"], *order_by)
        for name, column in sum_columns.items()
    }
    joined = join_null_safe(blocks, offsets.for_join(), [*keys, "block"])
    return joined.withColumns(
        {name: col(name) + local_sums[name] for name in sum_columns}
    ).drop("block")
