"""Exact reference queries in DuckDB SQL, used by tests to measure approximation error."""

from firstlight.logs.sql import STARTUPS, USABLE_LOGS

EXACT_AREA_ACTIVES = """
    SELECT d.dt, d.ar, count(DISTINCT mid) FILTER (d.dt = s.dt) AS dau,
        count(DISTINCT mid) FILTER (d.dt::DATE - s.dt::DATE < 7) AS wau, count(DISTINCT mid) AS mau
    FROM (SELECT DISTINCT dt, ar FROM dau_store) d
    JOIN dau_store s ON s.ar IS NOT DISTINCT FROM d.ar AND d.dt::DATE - s.dt::DATE BETWEEN 0 AND 29
    GROUP BY d.dt, d.ar
"""

EXACT_CHANNEL_OVERLAP = """
    WITH audiences AS (SELECT ch, list(DISTINCT mid) AS devices FROM dau_store GROUP BY ch)
    SELECT a.ch AS ch_a, b.ch AS ch_b, list_unique(a.devices || b.devices) AS either_devices,
        len(list_intersect(a.devices, b.devices)) AS both_devices
    FROM audiences a JOIN audiences b ON a.ch < b.ch
"""

SORTED_DELAYS = f"""
    SELECT ingest_date, strftime(make_timestamp(epoch_us(received_at)), '%H') AS ingest_hr,
        list_sort(list(epoch_us(received_at) // 1000 - ts)) AS delays
    FROM {USABLE_LOGS} GROUP BY ALL
"""

LOGS_PER_DEVICE = f"SELECT mid, count(*) AS logs FROM {USABLE_LOGS} GROUP BY mid"

EXACT_SEEN_FLAGS = f"""
    SELECT DISTINCT dt, mid, doc_id IS NOT NULL AS seen
    FROM {STARTUPS} LEFT JOIN dau_store USING (dt, mid)
"""
