"""Consumer positions: a group's committed offset in each partition of a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from firstlight.plans.shaping import broadcast_if_small

DAU_GROUP = "dau_group"
DEFAULT_GROUP = "default_group"

POSITION_KEY = ("topic", "group_id", "partition_id")


def get_current_positions(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per key. After a rewind, it is not the highest."""
    return commits.groupBy(*POSITION_KEY).agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


def filter_group_commits(commits: DataFrame, topic: str, group: str) -> DataFrame:
    return commits.filter((col("topic") == topic) & (col("group_id") == group))


def with_position(
    records: DataFrame, commits: DataFrame, topic: str, group: str
) -> DataFrame:
    """Return a topic's records with the group's `next_offset` for their partition, or null."""
    positions = get_current_positions(filter_group_commits(commits, topic, group)).drop(
        "topic", "group_id"
    )
    topic_records = records.filter(col("topic") == topic)
    return topic_records.join(broadcast_if_small(positions), "partition_id", "left")


def get_unread_records(
    records: DataFrame, commits: DataFrame, topic: str, group: str
) -> DataFrame:
    """Return the group's distinct unread records. A partition with no commit is entirely unread."""
    position = col("next_offset")
    joined = with_position(records, commits, topic, group)
    return joined.filter(
        position.isNull() | (col("record_offset") >= position)
    ).distinct()


def get_consumed_records(
    records: DataFrame, commits: DataFrame, topic: str, group: str
) -> DataFrame:
    """Return the records below the group's committed offsets."""
    joined = with_position(records, commits, topic, group)
    return joined.filter(col("record_offset") < col("next_offset"))
