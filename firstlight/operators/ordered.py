"""Ordered computations over groups that are too large for one task.

A window function processes each group in a single task. These operators split a group into
ordered blocks, process the blocks in parallel, and exchange only one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from firstlight.functions.times import floor_to
from firstlight.operators.picks import Order
from firstlight.plans.shaping import broadcast_if_small, stage

AggregateFunction = Callable[[Column | str], Column]

SPANS_PER_BLOCK = 8


def sort_into_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort by a unique `order_by` key into evenly sized blocks, regardless of data skew.

    Adds `block`, which increases with the sort order, and `place`, which is consecutive within a
    block. The result is staged because range boundaries are sampled, so recomputing it could
    produce different blocks.
    """
    return _stage_sorted_blocks(df.repartitionByRange(*order_by), order_by)


def rows_before(keys: Sequence[str], size_col: str) -> Column:
    """Sum `size_col` over each key's preceding blocks. Expects one row per key and `block`."""
    return F.sum(size_col).over(Window.partitionBy(*keys).orderBy("block")) - col(
        size_col
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per non-null key in one shuffle. `order_by` must be unique."""
    return number_range_partitioned_rows(
        df.repartitionByRange(*keys, *order_by), keys, order_by, output_col
    )


def number_range_partitioned_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add row numbers like `number_rows` to input already range-partitioned by the sort order.

    Sampling the range boundaries evaluates the input a second time, so expensive row-level
    transformations are best applied after repartitioning and before calling this function.
    """
    blocks = _stage_sorted_blocks(df, [*keys, *order_by])
    block_sizes = blocks.groupBy(*keys, "block").agg(
        count("*").alias("size"), F.min("place").alias("first_place")
    )
    offset = rows_before(keys, "size") + 1 - col("first_place")
    block_offsets = broadcast_if_small(
        block_sizes.select(*keys, "block", offset.alias("shift"))
    )
    joined = blocks.join(block_offsets, [*keys, "block"])
    return joined.select(*df.columns, (col("place") + col("shift")).alias(output_col))


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block: Column,
    totals: Mapping[str, AggregateFunction],
    include_own: bool = True,
) -> DataFrame:
    """Replace each column in `totals` with its running sum, minimum or maximum per key.

    `position` must be unique within a key, and `block` must be non-decreasing in `position`. Each
    block is seeded with an extra row holding the aggregate of all preceding blocks. `df` is read
    twice, so it should be staged or end in an aggregation.
    """
    blocks = df.withColumns({"_block": block, "_position": position})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in totals.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter(col("_position").isNotNull())
        .select(*df.columns)
    )


def compute_rolling_totals(df: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Sum `weight` over a trailing window of length `span` that ends at each row's `time`.

    Input and output have one row per key and integer time. The output contains `total`, the sum
    of weights in `(time - span, time]`, and `latest`, the last time in it with a positive weight.

    Spark recomputes a sliding frame for every row, which is quadratic during bursts. Instead, each
    weight is added on entering the window and subtracted on leaving, so a running sum suffices.
    """
    time, weight = col("time"), col("weight")
    entry_block = floor_to(time, SPANS_PER_BLOCK * span)
    exit_block = floor_to(time + span, SPANS_PER_BLOCK * span)

    def build_delta(
        block: Column, event_time: Column, delta: Column, is_point: bool
    ) -> Column:
        fields = {
            "_block": block,
            "time": event_time,
            "change": delta,
            "is_point": lit(is_point),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    deltas = array(
        build_delta(entry_block, time, weight, True),
        build_delta(
            exit_block,
            time,
            when(exit_block != entry_block, weight).otherwise(0),
            False,
        ),
        build_delta(exit_block, time + span, -weight, False),
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy("time")
    total = F.sum("change").over(running_window)
    latest = F.max(when(col("change") > 0, time)).over(running_window)
    return (
        df.select(*keys, inline(deltas))
        .filter(col("is_point") | (col("change") != 0))
        .withColumns({"total": total, "latest": latest})
        .filter("is_point")
        .select(
            *keys,
            "time",
            "total",
            when(col("total") > 0, col("latest")).alias("latest")
        )
    )


def _stage_sorted_blocks(partitioned_df: DataFrame, order_by: Order) -> DataFrame:
    position_cols = {
        "block": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return stage(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)
    )
