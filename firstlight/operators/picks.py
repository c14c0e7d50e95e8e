"""Row selection within groups: deduplication and top-N per key.

Each operator reduces its groups on the map side, so a skewed key that holds a third of the input
contributes only a few rows per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **totals: Column
) -> DataFrame:
    """Return the row with the smallest `order_by` per key, plus any aggregates in `totals`."""
    return _select_row_per_key(min_by, df, keys, order_by, totals)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **totals: Column
) -> DataFrame:
    """Return the row with the largest `order_by` per key. Nulls sort below all other values."""
    return _select_row_per_key(max_by, df, keys, order_by, totals)


def nulls_last(*col_names: str) -> list[Column]:
    """Build an ordering for `first_per_key` that sorts nulls last."""
    return [expr for name in col_names for expr in (col(name).isNull(), col(name))]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in totals.items())
    )
    return grouped_df.select(*keys, "_row.*", *totals)
