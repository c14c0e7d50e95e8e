"""Build near-duplicate clusters from exact duplicates and similarity edges.

Rows with the same `digest` form a group that is a single `node` in the similarity search. Exact
duplicates, however numerous, are therefore aggregated map-side and never compared pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
)

from firstlight.plans.workspace import Workspace


def group_exact_duplicates(
    df: DataFrame, id_column: str, payload_columns: list[str]
) -> DataFrame:
    """Group by non-null `digest` into a new `node` id, `least_id`, `n_copies` and the payload.

    Stage the result before using it twice, since node ids depend on the partitioning.
    """
    groups_df = (
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(id_column).alias("least_id"),
            count("*").alias("n_copies"),
            *(first(name).alias(name) for name in payload_columns),
        )
    )
    return groups_df.withColumn("node", monotonically_increasing_id())


def with_component_ids(
    groups_df: DataFrame, components_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add `component_id`, the minimum id in a group's `component`, or its `least_id` if unmatched."""
    linked_df = workspace.stage(
        groups_df.select("node", "least_id").join(components_df, "node")
    )
    min_ids = workspace.measure(
        linked_df.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    labels_df = linked_df.join(min_ids.for_join(), "component").select(
        "node", "component_id"
    )
    component_id = coalesce("component_id", "least_id")
    return groups_df.join(labels_df, "node", "left").withColumn(
        "component_id", component_id
    )
