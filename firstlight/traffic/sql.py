"""DuckDB reference queries that tests use to verify the raw log analyses."""

from firstlight.logs.sql import LOGS, REQUESTS, STARTUPS, USABLE_LOGS, integer_sql

RECEIVED_MS = "(epoch_us(received_at) // 1000)"
PLAUSIBLE_INT_PATTERN = "[0-9]{1,9}"

DELAY_PROFILE = f"""
    SELECT ingest_date,
        CASE WHEN delay < 0 THEN 'early' WHEN delay < 60000 THEN 'minute'
            WHEN delay < 3600000 THEN 'hour' WHEN delay < 86400000 THEN 'day'
            ELSE 'older' END AS band,
        count(*) AS logs, count(DISTINCT mid) AS devices,
        count(*) FILTER (dt <> ingest_date) AS other_day, max(delay) AS max_delay_ms
    FROM (SELECT *, {RECEIVED_MS} - ts AS delay FROM {USABLE_LOGS}) GROUP BY ingest_date, band
"""

DUPLICATE_REQUESTS = f"""
    SELECT first(request_id ORDER BY received_at, request_id) AS first_request_id,
        count(*) AS copies, count(DISTINCT ingest_date) AS arrival_days,
        max({RECEIVED_MS}) - min({RECEIVED_MS}) AS span_ms
    FROM {REQUESTS} WHERE body IS NOT NULL GROUP BY body HAVING count(*) > 1
"""

SCHEMA_DRIFT = f"""
    WITH objects AS (
        SELECT ingest_date, log, count(*) OVER (PARTITION BY ingest_date) AS day_logs
        FROM {LOGS} WHERE log IS NOT NULL
    ), outer_fields AS (
        SELECT ingest_date, day_logs, NULL::VARCHAR AS parent_key,
            unnest(map_entries(log::JSON::MAP(VARCHAR, JSON))) AS field
        FROM objects
    ), all_fields AS (
        SELECT * FROM outer_fields
        UNION ALL
        SELECT ingest_date, day_logs, field.key,
            unnest(map_entries(field.value::MAP(VARCHAR, JSON)))
        FROM outer_fields WHERE json_type(field.value) = 'OBJECT'
    )
    SELECT ingest_date, parent_key, field.key AS field_key,
        CASE coalesce(json_type(field.value), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
        count(*) AS logs, count(*) / any_value(day_logs) AS share
    FROM all_fields GROUP BY ALL
"""

DAU_DEFINITION_COMPARISON = f"""
    SELECT dt, count(DISTINCT mid) FILTER (startup) AS startup_devices,
        count(DISTINCT mid) AS any_devices, any_devices - startup_devices AS event_only_devices,
        count(DISTINCT uid) FILTER (startup AND uid <> '') AS startup_accounts,
        count(DISTINCT uid) FILTER (uid <> '') AS any_accounts
    FROM {USABLE_LOGS} GROUP BY dt
"""

BURST_PEAKS = f"""
    WITH counted AS (
        SELECT mid, uid, {RECEIVED_MS} AS ms, count(*) OVER (
            PARTITION BY mid ORDER BY {RECEIVED_MS} RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW
        ) AS recent
        FROM {USABLE_LOGS}
    )
    SELECT mid, count(*) AS logs, count(DISTINCT nullif(uid, '')) AS accounts,
        max(recent) AS peak_logs, first(ms ORDER BY recent DESC, ms) AS peak_ms
    FROM counted GROUP BY mid
"""

ATTRIBUTED_EVENTS = f"""
    WITH logs AS {USABLE_LOGS}, launches AS (
        SELECT request_id, mid, ts, log ->> '$.start.entry' AS entry FROM logs WHERE startup
        QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY request_id) = 1
    )
    SELECT e.request_id, e.mid, e.ts, l.request_id AS launch_request_id, l.entry,
        e.ts - l.ts AS since_launch_ms
    FROM (SELECT * FROM logs WHERE NOT startup) e
    ASOF LEFT JOIN launches l ON e.mid = l.mid AND e.ts >= l.ts
"""

LOADING_PERCENTILES = f"""
    WITH launches AS (
        SELECT DISTINCT body, vc, md, {integer_sql("start.loading_time", PLAUSIBLE_INT_PATTERN)} AS ms
        FROM {STARTUPS}
    ), sorted AS (
        SELECT vc, md, count(*) AS n, list(ms ORDER BY ms) AS times
        FROM launches WHERE ms IS NOT NULL GROUP BY vc, md
    )
    SELECT vc, md, n AS launches, times[(50 * n + 99) // 100] AS p50_ms,
        times[(95 * n + 99) // 100] AS p95_ms, times[(99 * n + 99) // 100] AS p99_ms,
        times[n] AS max_ms
    FROM sorted
"""

OPEN_ADS = f"""
    WITH launches AS (
        SELECT DISTINCT body, dt, mid, {integer_sql("start.open_ad_id", PLAUSIBLE_INT_PATTERN)} AS open_ad_id,
            {integer_sql("start.open_ad_ms", PLAUSIBLE_INT_PATTERN)} AS ad_ms,
            {integer_sql("start.open_ad_skip_ms", PLAUSIBLE_INT_PATTERN)} AS skip_ms
        FROM {STARTUPS}
    )
    SELECT dt, open_ad_id, count(*) AS shows, count(DISTINCT mid) AS devices,
        count(*) FILTER (skip_ms > 0) AS skips, skips / shows AS skip_rate, avg(ad_ms) AS mean_ad_ms
    FROM launches WHERE open_ad_id IS NOT NULL GROUP BY dt, open_ad_id
"""

PURCHASE_FUNNEL = f"""
    WITH RECURSIVE steps(step_no, step_name) AS (
        VALUES (1, 'start'), (2, 'browse'), (3, 'basket'), (4, 'checkout')
    ), views AS MATERIALIZED (
        SELECT dt, mid, ts, step_no
        FROM {USABLE_LOGS} JOIN steps ON step_name = (log ->> '$.screen.label') WHERE NOT startup
    ), reached(dt, mid, step_no, started, ts) AS (
        SELECT dt, mid, 1, min(ts), min(ts) FROM {STARTUPS} GROUP BY dt, mid
        UNION ALL
        SELECT dt, mid, v.step_no, started, min(v.ts) FROM reached r JOIN views v USING (dt, mid)
        WHERE v.step_no = r.step_no + 1 AND v.ts > r.ts GROUP BY ALL
    ), days AS (SELECT dt, count(*) AS starters FROM reached WHERE step_no = 1 GROUP BY dt)
    SELECT dt, step_no, step_name, count(mid) AS devices, count(mid) / starters AS share,
        avg(ts - started) AS mean_after_ms
    FROM (SELECT * FROM days, steps) LEFT JOIN reached USING (dt, step_no)
    GROUP BY dt, step_no, step_name, starters
"""
