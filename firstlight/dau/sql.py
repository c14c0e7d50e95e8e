"""Reference DuckDB SQL that the tests use to compute expected results for the DAU queries."""

from firstlight.logs.sql import LOGS, STARTUPS, day_sql, parsed_sql
from firstlight.topics.sql import records_with_position_sql

DAU_COLUMNS = "dt || '_' || mid AS doc_id, ingest_date AS index_day, mid, uid, ar, ch, vc, dt, hr, ts"
DEVICE_DAYS = """(
    SELECT * FROM dau_store QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY index_day) = 1
)"""
FIRST_STARTUPS = f"""(
    SELECT * FROM {STARTUPS}
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY received_at, request_id) = 1
)"""

FLAT_STARTUPS = f"SELECT request_id, mid, uid, ar, ch, vc, dt, hr, ts FROM {STARTUPS}"

STARTUPS_PER_ID = f"""
    SELECT dt || '_' || mid AS doc_id, count(*) AS startups FROM {STARTUPS} GROUP BY ALL
"""

FIRST_SEEN = f"SELECT {DAU_COLUMNS} FROM {FIRST_STARTUPS}"

ROWS_PER_INDEX_DAY = f"""
    SELECT index_day, count(*) AS stored_rows, count(*) FILTER (dt < index_day) AS late_rows,
        count(*) FILTER (dt > index_day) AS early_rows
    FROM ({FIRST_SEEN}) GROUP BY index_day
"""

EARLIEST_STARTUPS = f"""
    SELECT dt || '_' || mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts FROM {STARTUPS}
    QUALIFY row_number() OVER (
        PARTITION BY dt, mid
        ORDER BY ts, uid NULLS LAST, ar NULLS LAST, ch NULLS LAST, vc NULLS LAST
    ) = 1
"""

NEW_DEVICE_DAYS = f"""
    SELECT dt, mid, uid, ar, ch, vc, hr, ts, request_id
    FROM {FIRST_STARTUPS} ANTI JOIN dau_store USING (dt, mid)
"""

HOURLY_BY_ZONE = f"""
    WITH zoned AS (
        SELECT *, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS tz FROM {STARTUPS}
    ), first AS (
        SELECT tz, timezone(tz, to_timestamp(ts // 1000)) AS clock FROM zoned
        QUALIFY row_number() OVER (
            PARTITION BY tz, clock::DATE, mid ORDER BY received_at, request_id
        ) = 1
    )
    SELECT tz, strftime(clock, '%Y-%m-%d') AS dt, strftime(clock, '%H') AS hr, count(*) AS dau
    FROM first GROUP BY ALL
"""

ONE_DAY = "SELECT * FROM dau_store WHERE index_day = '2024-02-29'"

AFTER_BULK_WRITES = """
    SELECT * FROM dau_store ANTI JOIN dau_writes USING (index_day, doc_id)
    UNION ALL
    SELECT * EXCLUDE (write_id) FROM dau_writes
    QUALIFY row_number() OVER (PARTITION BY index_day, doc_id ORDER BY write_id DESC) = 1
"""

AFTER_BACKFILL = f"""
    SELECT * FROM dau_store WHERE dt NOT BETWEEN '2024-03-01' AND '2024-03-03'
    UNION ALL
    SELECT * FROM ({FIRST_SEEN}) WHERE dt BETWEEN '2024-03-01' AND '2024-03-03'
"""

BACKFILL_CHANGES = f"""
    WITH old AS (
        SELECT *, count(*) OVER (PARTITION BY dt, mid) AS copies FROM dau_store
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY index_day) = 1
    )
    SELECT dt, mid,
        CASE WHEN o.ts IS NULL THEN 'added' WHEN n.ts IS NULL THEN 'dropped'
            WHEN copies > 1 THEN 'deduplicated' ELSE 'altered' END AS change,
        o.index_day AS old_index_day, n.index_day AS new_index_day
    FROM old o FULL JOIN ({FIRST_SEEN}) n USING (dt, mid)
    WHERE dt BETWEEN '2024-03-01' AND '2024-03-03' AND (
        copies > 1 OR (o.index_day, o.uid, o.ar, o.ch, o.vc, o.ts)
            IS DISTINCT FROM (n.index_day, n.uid, n.ar, n.ch, n.vc, n.ts)
    )
"""

REPARTITIONED_BY_EVENT_DAY = """
    SELECT doc_id, mid, uid, ar, ch, vc, dt, hr, ts, index_day AS first_index_day,
        count(*) OVER (PARTITION BY dt, mid) AS copies
    FROM dau_store QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY index_day) = 1
"""

MISSING_WRITES = f"""
    SELECT dt, mid, count(*) OVER (PARTITION BY dt, mid) AS record_count,
        partition_id, record_offset
    FROM {parsed_sql(records_with_position_sql("dau_group"), "payload")} ANTI JOIN dau_store USING (dt, mid)
    WHERE usable AND record_offset < next_offset
    QUALIFY row_number() OVER (
        PARTITION BY dt, mid ORDER BY appended_at, partition_id, record_offset
    ) = 1
"""

DAY_STATISTICS = """
    SELECT index_day, count(*) AS stored_rows, count(DISTINCT mid) AS devices,
        min(ts) AS min_ts, max(ts) AS max_ts
    FROM dau_store GROUP BY index_day
"""

DEVICE_PROFILES = f"""
    SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS active_days,
        first(ch ORDER BY dt) AS first_ch, last(vc ORDER BY dt) AS last_vc,
        last(uid ORDER BY dt) FILTER (uid <> '') AS last_uid
    FROM {DEVICE_DAYS} GROUP BY mid
"""

REPAIRED_REQUESTS = f"""(
    SELECT request_id, received_at, repair_id, r.body, {day_sql("repaired_at")} AS ingest_date
    FROM {LOGS} JOIN log_repairs r USING (request_id)
    WHERE route <> 'app_event' AND NOT usable
    QUALIFY repair_id = max(repair_id) OVER (PARTITION BY request_id)
)"""

AFTER_REPAIRS = f"""
    WITH with_good_logs AS (
        SELECT * FROM dau_store
        UNION ALL SELECT {DAU_COLUMNS} FROM {FIRST_STARTUPS} ANTI JOIN dau_store USING (dt, mid)
    )
    SELECT *, NULL::BIGINT AS repair_id FROM with_good_logs
    UNION ALL
    SELECT {DAU_COLUMNS}, repair_id
    FROM {parsed_sql(REPAIRED_REQUESTS, "body")} ANTI JOIN with_good_logs USING (dt, mid)
    WHERE usable AND startup
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY received_at, request_id) = 1
"""

ERASED_ID_PATTERN = "(dv01f3d5b79b|dv0123456789|dvffffffffff)"
ERASURE_REPORT = f"""
    SELECT dataset, stored_day, count(*) AS rows_before, count(*) FILTER (goes) AS erased,
        count(*) FILTER (goes IS NOT TRUE) AS rows_after
    FROM (
        SELECT 'archive' AS dataset, ingest_date AS stored_day,
            CASE WHEN log IS NULL THEN regexp_matches(body, '"{ERASED_ID_PATTERN}"')
                ELSE regexp_full_match(mid, '{ERASED_ID_PATTERN}') END AS goes
        FROM {LOGS}
        UNION ALL SELECT 'dau', index_day, regexp_full_match(mid, '{ERASED_ID_PATTERN}') FROM dau_store
    ) GROUP BY dataset, stored_day
"""
