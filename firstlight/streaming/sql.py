"""DuckDB reference queries that compute the expected output of the streaming jobs for tests."""

from firstlight.dau.sql import DAU_COLUMNS, FIRST_SEEN
from firstlight.logs.sql import integer_sql, parsed_sql
from firstlight.reports.sql import daily_reports_sql
from firstlight.topics.sql import BATCH_MS, RECORDS, unread_sql

PARSED_RECORDS = parsed_sql(RECORDS, "payload")
START_RECORDS = f"(SELECT * FROM {PARSED_RECORDS} WHERE topic = 'app_start')"
TIMELY_RECORDS = f"""(
    SELECT * FROM {PARSED_RECORDS}
    WHERE topic IN ('app_start', 'app_event') AND usable
        AND abs(ts * 1000 - epoch_us(appended_at)) <= 86400000000
)"""
ARRIVAL_ORDER = "appended_at, partition_id, record_offset"
IS_FIRST = f"row_number() OVER (PARTITION BY dt, mid ORDER BY {ARRIVAL_ORDER}) = 1"
FIRST_RECORDS = f"(SELECT * FROM {START_RECORDS} WHERE usable QUALIFY {IS_FIRST})"

RESUMED_TABLE = f"""
    SELECT * FROM dau_store
    UNION ALL
    SELECT {DAU_COLUMNS}
    FROM {parsed_sql(unread_sql("dau_group"), "payload")} ANTI JOIN dau_store USING (dt, mid)
    WHERE usable QUALIFY {IS_FIRST}
"""

TABLE_FROM_SCRATCH = (
    f"SELECT {DAU_COLUMNS}, partition_id, record_offset FROM {FIRST_RECORDS}"
)

REPORTS_FROM_LOGS = daily_reports_sql(f"({FIRST_SEEN})")

MIN_OFFSET_RECORDS = f"""
    SELECT dt, mid, partition_id, record_offset, ts FROM {START_RECORDS} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY dt, mid, partition_id ORDER BY record_offset) = 1
"""

EXPIRING_SETS = f"""
    WITH silences AS (
        SELECT *, epoch_us(appended_at)
            - lag(epoch_us(appended_at)) OVER (PARTITION BY dt ORDER BY {ARRIVAL_ORDER}) AS silence
        FROM {START_RECORDS} WHERE usable
    ), numbered AS (
        SELECT *, 1 + count(*) FILTER (silence > 86400000000)
            OVER (PARTITION BY dt ORDER BY {ARRIVAL_ORDER}) AS set_no
        FROM silences
    )
    SELECT dt, mid, set_no, partition_id, record_offset, ts FROM numbered
    QUALIFY row_number() OVER (PARTITION BY dt, set_no, mid ORDER BY {ARRIVAL_ORDER}) = 1
"""

TIMELY_STARTUP_TIMESTAMPS = f"""
    SELECT dt, mid, list(ts) AS times FROM {TIMELY_RECORDS} WHERE topic = 'app_start' GROUP BY ALL
"""

LATE_REVISIONS = f"""
    SELECT dt, ingest_date, (ingest_date::DATE - dt::DATE)::INT AS days_late, count(*) AS added,
        (sum(count(*)) OVER (PARTITION BY dt ORDER BY ingest_date))::BIGINT AS dau_so_far
    FROM {FIRST_RECORDS} GROUP BY dt, ingest_date
"""

SLOT_METRICS = f"""
    SELECT {BATCH_MS} AS batch_ms, count(*) AS records_in, count(*) FILTER (NOT usable) AS rejected,
        count(*) FILTER (usable AND NOT is_first) AS duplicates,
        count(*) FILTER (usable AND is_first) AS kept
    FROM (SELECT *, {IS_FIRST} AS is_first FROM {START_RECORDS}) GROUP BY batch_ms
"""

HOURLY_BY_CHANNEL = (
    f"SELECT dt, hr, ch, count(*) AS dau FROM {FIRST_RECORDS} GROUP BY dt, hr, ch"
)

EXACT_CHANNEL_COUNTS = f"""
    SELECT dt, ch, count(*) AS record_count, count(DISTINCT mid) AS devices
    FROM {START_RECORDS} WHERE usable GROUP BY dt, ch
"""

ACTIVE_WINDOWS = f"""
    SELECT window_ms, count(DISTINCT mid) AS devices, count(*) AS record_count,
        count(*) FILTER (topic = 'app_start') AS startups
    FROM (SELECT *, (ts // 300000 - unnest([0, 1])) * 300000 AS window_ms FROM {TIMELY_RECORDS})
    GROUP BY window_ms
"""

SESSIONS = f"""
    WITH pauses AS (
        SELECT mid, ts, topic, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause
        FROM {TIMELY_RECORDS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS number
        FROM pauses
    )
    SELECT mid, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS record_count,
        count(*) FILTER (topic = 'app_start') AS startups
    FROM numbered GROUP BY mid, number
"""

STARTUP_FOLLOWUPS = f"""
    WITH timely AS {TIMELY_RECORDS}
    SELECT s.partition_id, s.record_offset, s.mid, s.ts, count(e.ts) AS followups,
        min(e.ts - s.ts) AS first_after_ms
    FROM (SELECT * FROM timely WHERE topic = 'app_start') s
    LEFT JOIN (SELECT * FROM timely WHERE topic = 'app_event') e
        ON e.mid = s.mid AND e.ts BETWEEN s.ts AND s.ts + 60000
    GROUP BY ALL
"""

ADDED_AROUND_REWIND = f"""
    WITH resumed AS (
        SELECT * FROM {parsed_sql(unread_sql("dau_group"), "payload")}
        ANTI JOIN dau_store USING (dt, mid) WHERE usable QUALIFY {IS_FIRST}
    ), rewound AS (
        SELECT *, min(record_offset) OVER (PARTITION BY partition_id) AS next_offset
        FROM {START_RECORDS} ANTI JOIN dau_store USING (dt, mid) ANTI JOIN resumed USING (dt, mid)
        WHERE usable QUALIFY {IS_FIRST}
    )
    SELECT dt, mid, ingest_date AS index_day, hr, ts, run_no, partition_id, record_offset,
        next_offset AS start_offset
    FROM (SELECT *, 1 AS run_no FROM resumed UNION ALL BY NAME SELECT *, 2 AS run_no FROM rewound)
"""

SIGNED_INT_PATTERN = "-?[0-9]{1,18}"
EVENT_ITEMS = f"""
    WITH logs AS (
        SELECT topic, partition_id, record_offset, mid, dt, ts, log FROM {PARSED_RECORDS}
        WHERE topic IN ('app_start', 'app_event') AND usable
    ), taps AS (
        SELECT * EXCLUDE (log, taps), unnest(taps) AS log,
            generate_subscripts(taps, 1)::INT AS item_no
        FROM (SELECT *, json_extract(log, '$.taps[*]') AS taps FROM logs)
    ), items AS (
        SELECT * EXCLUDE (log), 'screen' AS kind, 1 AS item_no, log ->> '$.screen.label' AS label,
            {integer_sql("screen.stay_ms", SIGNED_INT_PATTERN)} AS stay_ms
        FROM logs WHERE json_type(log, '$.screen') = 'OBJECT'
        UNION ALL BY NAME
        SELECT * EXCLUDE (log), 'tap' AS kind, {integer_sql("slot", SIGNED_INT_PATTERN)} AS slot,
            {integer_sql("ts", SIGNED_INT_PATTERN)} AS tap_ts
        FROM taps WHERE json_type(log) = 'OBJECT'
        UNION ALL BY NAME
        SELECT * EXCLUDE (log), 'fault' AS kind, 1 AS item_no, log ->> '$.fault.trace' AS trace,
            {integer_sql("fault.code", SIGNED_INT_PATTERN)} AS code
        FROM logs WHERE json_type(log, '$.fault') = 'OBJECT'
    )
    SELECT topic, partition_id, record_offset, kind, item_no, mid, dt, ts,
        label, stay_ms, slot, tap_ts, code, trace
    FROM items
"""
