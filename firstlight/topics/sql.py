"""DuckDB reference SQL that computes the expected results of the topic queries in tests."""

from firstlight.logs.sql import day_sql, parsed_sql

RECORDS = (
    f"(SELECT DISTINCT *, {day_sql('appended_at')} AS ingest_date FROM topic_records)"
)
POSITIONS = """(
    SELECT topic, group_id, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL
)"""
BATCH_MS = "epoch_us(appended_at) // 5000000 * 5000"


def records_with_position_sql(group: str) -> str:
    """Build a subquery that joins the startup topic's records to the group's committed offsets."""
    return f"""(
        SELECT r.*, p.next_offset
        FROM {RECORDS} r
        LEFT JOIN (SELECT * FROM {POSITIONS} WHERE group_id = '{group}') p
            USING (topic, partition_id)
        WHERE r.topic = 'app_start'
    )"""


def unread_sql(group: str) -> str:
    return f"""(
        SELECT * FROM {records_with_position_sql(group)}
        WHERE next_offset IS NULL OR record_offset >= next_offset
    )"""


LANDED_EVENTS = f"""
    SELECT partition_id, record_offset, ingest_date, payload
    FROM {RECORDS} WHERE topic = 'app_event'
"""

RESUMED_RECORDS = f"""
    SELECT partition_id, record_offset, ingest_date, payload FROM {unread_sql("dau_group")}
"""

FINAL_POSITIONS = f"""
    WITH run AS (
        SELECT topic, 'dau_group' AS group_id, partition_id,
            max(record_offset) + 1 AS next_offset, count(*) AS consumed
        FROM {unread_sql("dau_group")} GROUP BY topic, partition_id
    )
    SELECT topic, group_id, partition_id, coalesce(run.next_offset, p.next_offset) AS next_offset,
        coalesce(consumed, 0) AS consumed
    FROM {POSITIONS} p FULL JOIN run USING (topic, group_id, partition_id)
"""

UNREAD_RECORDS = f"""
    SELECT partition_id, record_offset, next_offset AS start_offset, payload
    FROM {unread_sql("default_group")}
"""

BATCH_RANGES = f"""
    SELECT topic, partition_id, {BATCH_MS} AS batch_ms, min(record_offset) AS from_offset,
        max(record_offset) + 1 AS until_offset, count(*) AS record_count
    FROM {RECORDS} GROUP BY ALL
"""

GAPS = f"""
    SELECT topic, partition_id, record_offset + 1 AS gap_from,
        lead(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
            AS gap_until,
        gap_until - gap_from AS missing
    FROM {RECORDS} QUALIFY missing > 0
"""

MISROUTES = f"""
    SELECT topic, partition_id, record_offset, ingest_date, route
    FROM {parsed_sql(RECORDS, "payload")} WHERE route <> topic
"""

CONSUMER_LAG = f"""
    WITH records AS {RECORDS}, positions AS {POSITIONS}, places AS (
        SELECT group_id, topic, partition_id FROM positions
        UNION
        SELECT group_id, topic, records.partition_id FROM positions JOIN records USING (topic)
    )
    SELECT group_id, topic, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
        count(*) FILTER (record_offset >= coalesce(next_offset, record_offset)) AS pending,
        min(epoch_us(appended_at) // 1000)
            FILTER (record_offset >= coalesce(next_offset, record_offset)) AS oldest_pending_ms,
        CASE WHEN count(record_offset) = 0 THEN 'no_records'
            WHEN next_offset IS NULL THEN 'no_position'
            WHEN next_offset < min(record_offset) THEN 'expired'
            WHEN next_offset > max(record_offset) + 1 THEN 'ahead' ELSE 'ok' END AS status
    FROM places
    LEFT JOIN positions USING (group_id, topic, partition_id)
    LEFT JOIN records USING (topic, partition_id)
    GROUP BY group_id, topic, partition_id, next_offset
"""

REWINDS = f"""
    WITH moves AS (
        SELECT commit_id, topic, group_id, partition_id,
            lag(next_offset) OVER (PARTITION BY topic, group_id, partition_id ORDER BY commit_id)
                AS previous_offset,
            next_offset
        FROM offset_commits
    )
    SELECT *, (
        SELECT count(*) FROM {RECORDS} r
        WHERE r.topic = m.topic AND r.partition_id = m.partition_id
            AND r.record_offset >= m.next_offset AND r.record_offset < m.previous_offset
    ) AS replayed
    FROM moves m WHERE next_offset < previous_offset
"""

COMPACTED_COMMITS = """
    SELECT commit_id, epoch_us(committed_at) // 1000 AS committed_ms, topic, group_id,
        partition_id, next_offset, lead(commit_id) OVER saves IS NULL AS in_force,
        coalesce(next_offset < lag(next_offset) OVER saves, false) AS is_rewind
    FROM offset_commits
    WINDOW saves AS (PARTITION BY topic, group_id, partition_id ORDER BY commit_id)
    QUALIFY in_force OR is_rewind OR lead(next_offset) OVER saves < next_offset
"""
