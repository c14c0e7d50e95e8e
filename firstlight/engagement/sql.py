"""DuckDB reference SQL that tests use to verify the engagement queries."""

from firstlight.dau.sql import DEVICE_DAYS

ACTIVE_DAYS = "(SELECT DISTINCT mid, dt, dt::DATE AS day FROM dau_store)"

ROLLING_ACTIVES = f"""
    SELECT d.dt, count(DISTINCT mid) FILTER (d.day = v.day) AS dau,
        count(DISTINCT mid) FILTER (d.day - v.day < 7) AS wau, count(DISTINCT mid) AS mau,
        dau / mau AS stickiness
    FROM (SELECT DISTINCT dt, day FROM {ACTIVE_DAYS}) d
    JOIN {ACTIVE_DAYS} v ON v.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.dt
"""

GROWTH_ACCOUNTING = f"""
    WITH days AS (
        SELECT dt, day, count(*) AS dau, count(*) FILTER (pause IS NULL) AS new_devices,
            count(*) FILTER (pause = 1) AS retained, count(*) FILTER (pause > 1) AS revived
        FROM (SELECT *, day - lag(day) OVER (PARTITION BY mid ORDER BY day) AS pause FROM {ACTIVE_DAYS})
        GROUP BY dt, day
    )
    SELECT d.* EXCLUDE (day), coalesce(before.dau, 0) - d.retained AS lapsed
    FROM days d LEFT JOIN days before ON before.day = d.day - 1
"""

RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_dt, ch) AS cohort_size FROM (
            SELECT mid, min(dt) AS cohort_dt, first(ch ORDER BY dt) AS ch
            FROM {DEVICE_DAYS} GROUP BY mid
        )
    )
    SELECT cohort_dt, ch, (day - cohort_dt::DATE)::INT AS day_no, cohort_size, count(*) AS active,
        count(*) / cohort_size AS rate
    FROM cohorts JOIN {ACTIVE_DAYS} USING (mid) GROUP BY cohort_dt, ch, day_no, cohort_size
"""

STREAKS = f"""
    WITH runs AS (
        SELECT *, day - (row_number() OVER (PARTITION BY mid ORDER BY day))::INT AS run
        FROM {ACTIVE_DAYS}
    )
    SELECT mid, min(dt) AS from_dt, max(dt) AS to_dt, count(*)::INT AS streak_days,
        (min(day) - lag(max(day)) OVER (PARTITION BY mid ORDER BY run) - 1)::INT AS pause_days
    FROM runs GROUP BY mid, run
"""

VERSION_HISTORY = f"""
    WITH runs AS (
        SELECT mid, vc, dt, row_number() OVER (PARTITION BY mid ORDER BY dt)
            - row_number() OVER (PARTITION BY mid, vc ORDER BY dt) AS run
        FROM {DEVICE_DAYS} WHERE vc IS NOT NULL
    )
    SELECT mid, vc, min(dt) AS valid_from,
        lead(min(dt)) OVER (PARTITION BY mid ORDER BY min(dt)) AS valid_to, count(*) AS active_days
    FROM runs GROUP BY mid, vc, run
"""

VERSION_ADOPTION = f"""
    WITH versions AS (
        SELECT dt, vc, string_split(vc[2:], '.')::INT[] AS numbers, count(*) AS devices
        FROM {DEVICE_DAYS} WHERE regexp_full_match(vc, 'v[0-9]{{1,9}}([.][0-9]{{1,9}}){{2}}')
        GROUP BY dt, vc
    )
    SELECT dt, v.vc, v.devices, v.devices / sum(other.devices) AS share,
        sum(other.devices) FILTER (other.numbers >= v.numbers) / sum(other.devices)
            AS share_or_newer
    FROM versions v JOIN versions other USING (dt) GROUP BY dt, v.vc, v.devices
"""
