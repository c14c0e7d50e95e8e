"""Audits of topics and their consumers: batch ranges, offset gaps, routing, lag and rewinds.

Only `find_misrouted_records` reads payloads. A partition can hold billions of records, so audits
process blocks of offsets and never sort a whole partition in one task or join commits to records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    unix_millis,
    when,
)

from firstlight.functions.times import day_of, floor_to
from firstlight.logs.parse import route, with_parsed_log
from firstlight.operators.ordered import compute_running_aggregates, sort_into_blocks
from firstlight.plans.shaping import broadcast_if_small, stage
from firstlight.streaming.runner import DEFAULT_INTERVAL_MS
from firstlight.topics.positions import POSITION_KEY, get_current_positions
from firstlight.topics.records import PARTITION, RECORD_ID, batch_slot

OFFSETS_PER_BLOCK = 2**16


def get_batch_offset_ranges(
    records: DataFrame, interval_ms: int = DEFAULT_INTERVAL_MS
) -> DataFrame:
    """Return the offset range `[from_offset, until_offset)` for each batch and partition."""
    return records.groupBy(*PARTITION, batch_slot(interval_ms)).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        count_distinct("record_offset").alias("record_count"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets `[gap_from, gap_until)` between two existing offsets."""
    offset = col("record_offset")
    offsets_df = (
        records.select(*RECORD_ID).distinct().withColumn("gap_from", offset + 1)
    )
    block = floor_to(offset, OFFSETS_PER_BLOCK)
    expected_offsets = compute_running_aggregates(
        offsets_df, PARTITION, offset, block, {"gap_from": F.max}, include_own=False
    )
    return expected_offsets.filter(offset > col("gap_from")).select(
        *PARTITION,
        "gap_from",
        offset.alias("gap_until"),
        (offset - col("gap_from")).alias("missing"),
    )


def find_misrouted_records(records: DataFrame) -> DataFrame:
    """Return records whose topic differs from the collector's routing, with the expected `route`.

    The DAU job does not validate routing: it counts misrouted events and misses misrouted startups.
    """
    routed_df = with_parsed_log(records, "payload").withColumn("route", route())
    misrouted_df = routed_df.filter(col("route") != col("topic"))
    return misrouted_df.select(
        *RECORD_ID, day_of("appended_at").alias("ingest_date"), "route"
    ).distinct()


def compute_backlogs(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the backlog for each distinct `(topic, partition_id, next_offset)` in `positions`.

    Return `pending`, the number of distinct records at or above the offset, and
    `oldest_pending_ms`. The positions are unioned with the records, so a single running count in
    descending offset order covers any number of positions.
    """
    offset_key = [*PARTITION, "next_offset"]
    record_offsets = records.select(
        *PARTITION,
        col("record_offset").alias("next_offset"),
        unix_millis("appended_at").alias("appended_ms"),
    )
    requested_offsets = positions.select(*offset_key, lit(True).alias("asked"))
    all_offsets = (
        record_offsets.unionByName(requested_offsets, allowMissingColumns=True)
        .groupBy(*offset_key)
        .agg(
            F.max(col("appended_ms").isNotNull().cast("bigint")).alias("pending"),
            F.min("appended_ms").alias("oldest_pending_ms"),
            F.max("asked").alias("asked"),
        )
    )
    offset_desc = bitwise_not("next_offset")
    aggregations = {"pending": F.sum, "oldest_pending_ms": F.min}
    backlogs = compute_running_aggregates(
        all_offsets,
        PARTITION,
        offset_desc,
        floor_to(offset_desc, OFFSETS_PER_BLOCK),
        aggregations,
    )
    return backlogs.filter("asked").drop("asked")


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer group's lag per subscribed partition, and whether it can resume."""
    positions = stage(get_current_positions(commits))
    offset_ranges = records.groupBy(*PARTITION).agg(
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )
    subscribed_partitions = (
        positions.select("topic", "group_id").distinct().join(offset_ranges, "topic")
    )
    consumer_offsets = stage(
        subscribed_partitions.join(positions, list(POSITION_KEY), "full").withColumn(
            "resume_at", coalesce("next_offset", "first_offset")
        )
    )
    backlogs = compute_backlogs(
        records, consumer_offsets.withColumn("next_offset", col("resume_at"))
    )
    backlogs = backlogs.withColumnRenamed("next_offset", "resume_at")
    position = col("next_offset")
    status = (
        when(col("end_offset").isNull(), "no_records")
        .when(position.isNull(), "no_position")
        .when(position < col("first_offset"), "expired")
        .when(position > col("end_offset"), "ahead")
        .otherwise("ok")
    )
    return consumer_offsets.join(backlogs, [*PARTITION, "resume_at"]).select(
        "group_id",
        *PARTITION,
        "next_offset",
        "end_offset",
        "pending",
        "oldest_pending_ms",
        status.alias("status"),
    )


def find_offset_rewinds(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commits that rewound an offset, with the number of records each `replayed`."""
    offset_changes = with_previous_commit(commits).drop("previous_commit")
    rewinds = stage(offset_changes.filter(col("next_offset") < col("previous_offset")))
    boundary_offsets = explode(array("next_offset", "previous_offset")).alias(
        "next_offset"
    )
    backlogs = compute_backlogs(records, rewinds.select(*PARTITION, boundary_offsets))
    backlog_after = broadcast_if_small(
        backlogs.select(*PARTITION, "next_offset", "pending")
    )
    backlog_before = backlog_after.toDF(*PARTITION, "previous_offset", "pending_before")
    replayed_count = col("pending") - col("pending_before")
    return (
        rewinds.join(backlog_after, [*PARTITION, "next_offset"])
        .join(backlog_before, [*PARTITION, "previous_offset"])
        .select(*rewinds.columns, replayed_count.alias("replayed"))
    )


def classify_commits(commits: DataFrame) -> DataFrame:
    """Flag the latest commit per group and partition (`in_force`) and any rewinds (`is_rewind`)."""
    latest_commits = commits.groupBy(*POSITION_KEY).agg(
        F.max("commit_id").alias("last_commit")
    )
    offset_changes = with_previous_commit(commits).join(
        broadcast_if_small(latest_commits), list(POSITION_KEY)
    )
    return commits.join(
        offset_changes, [*POSITION_KEY, "commit_id", "next_offset"]
    ).select(
        "commit_id",
        unix_millis("committed_at").alias("committed_ms"),
        *POSITION_KEY,
        "next_offset",
        (col("commit_id") == col("last_commit")).alias("in_force"),
        expr("(next_offset < previous_offset) IS TRUE").alias("is_rewind"),
    )


def with_previous_commit(commits: DataFrame) -> DataFrame:
    """Return each commit with the previous commit's ID and offset for its group and partition."""
    committed_offsets = commits.select(*POSITION_KEY, "commit_id", "next_offset")
    blocks = sort_into_blocks(committed_offsets, [*POSITION_KEY, "commit_id"])
    struct_df = blocks.withColumn("previous", struct("commit_id", "next_offset"))
    sort_key = col("commit_id")
    block = col("block")
    lagged_df = compute_running_aggregates(
        struct_df, POSITION_KEY, sort_key, block, {"previous": F.max}, include_own=False
    )
    previous_offset = col("previous.next_offset").alias("previous_offset")
    previous_commit = col("previous.commit_id").alias("previous_commit")
    change_cols = previous_offset, "next_offset", previous_commit
    return lagged_df.select("commit_id", *POSITION_KEY, *change_cols)
