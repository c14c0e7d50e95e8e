"""DuckDB reference queries that give the expected report results in tests."""

from firstlight.dau.sql import DEVICE_DAYS

VALIDATED_REQUESTS = """(
    SELECT *,
        CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND report_date >= '0001' THEN try_cast(report_date AS DATE) END AS day,
        CASE WHEN day IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
        strftime(day - 1, '%Y-%m-%d') AS previous_day
    FROM report_requests
)"""
TOTAL_PAYLOAD = """'[{"id":"dau","name":"new_dau","value":' || dau || '}]'"""
HOUR_PAYLOAD = (
    """concat('{"yesterday":{', yesterday.hours, '},"today":{', today.hours, '}}')"""
)


def daily_counts_sql(relation: str) -> str:
    """Build a subquery with each index day's total and its hourly counts as JSON members."""
    return f"""(
        SELECT index_day, sum(n)::BIGINT AS dau,
            string_agg('"' || hr || '":' || n, ',' ORDER BY hr) AS hours
        FROM (SELECT index_day, hr, count(*) AS n FROM {relation} GROUP BY ALL) GROUP BY index_day
    )"""


def daily_reports_sql(relation: str) -> str:
    return f"""
        WITH days AS {daily_counts_sql(relation)}
        SELECT today.index_day, dau, {TOTAL_PAYLOAD} AS total_payload,
            {HOUR_PAYLOAD} AS hour_payload
        FROM days today
        LEFT JOIN (SELECT index_day, hours FROM days) yesterday
            ON yesterday.index_day::DATE = today.index_day::DATE - 1
    """


TOTAL_RESPONSES = f"""
    SELECT *, {TOTAL_PAYLOAD} AS payload FROM (
        SELECT report_id, status, CASE WHEN status = 'ok' THEN coalesce(days.dau, 0) END AS dau
        FROM {VALIDATED_REQUESTS} LEFT JOIN {daily_counts_sql("dau_store")} days ON index_day = report_date
        WHERE endpoint = 'realtime-total'
    )
"""

HOURLY_RESPONSES = f"""
    WITH days AS {daily_counts_sql("dau_store")}
    SELECT report_id, status, previous_day,
        CASE WHEN status = 'ok' THEN {HOUR_PAYLOAD} END AS payload
    FROM {VALIDATED_REQUESTS}
    LEFT JOIN days today ON today.index_day = report_date
    LEFT JOIN days yesterday ON yesterday.index_day = previous_day
    WHERE endpoint = 'realtime-hour'
"""

REQUESTED_DATES = f"""
    SELECT report_date, status, previous_day, count(*) AS requests
    FROM {VALIDATED_REQUESTS} GROUP BY ALL
"""

DAILY_TOTALS = "SELECT index_day, count(*) AS dau FROM dau_store GROUP BY index_day"

TOTAL_PAYLOADS = (
    f"SELECT index_day, total_payload FROM ({daily_reports_sql('dau_store')})"
)

HOUR_PAYLOADS = (
    f"SELECT index_day, hour_payload FROM ({daily_reports_sql('dau_store')})"
)

HOURS_WITH_DAY_TOTAL = """
    SELECT index_day, hr, count(*) AS dau,
        (sum(count(*)) OVER (PARTITION BY index_day))::BIGINT AS day_total
    FROM dau_store GROUP BY index_day, hr
"""

TODAY_VS_YESTERDAY = """
    WITH hours AS (
        SELECT d.index_day, s.hr, count(*) FILTER (s.index_day = d.index_day) AS own,
            count(*) FILTER (s.index_day < d.index_day) AS before
        FROM (SELECT DISTINCT index_day FROM dau_store) d
        JOIN dau_store s ON d.index_day::DATE - s.index_day::DATE IN (0, 1)
        GROUP BY ALL
    )
    SELECT index_day, hr, nullif(own, 0) AS today, nullif(before, 0) AS yesterday,
        (sum(own) OVER so_far)::BIGINT AS today_so_far,
        (sum(before) OVER so_far)::BIGINT AS yesterday_so_far
    FROM hours WINDOW so_far AS (PARTITION BY index_day ORDER BY hr)
"""

TOP_TERMS = """
    SELECT index_day, field_name, term, count(*) AS doc_count,
        (row_number() OVER (PARTITION BY index_day, field_name ORDER BY count(*) DESC, term))::INT
            AS term_no
    FROM dau_store UNPIVOT (term FOR field_name IN (hr, ar, ch, vc, uid))
    GROUP BY index_day, field_name, term QUALIFY term_no <= 24
"""

CUBE = f"""
    SELECT dt, grouping(ar, ch, vc)::INT AS rolled_up, ar, ch, vc, count(*) AS dau,
        count(DISTINCT nullif(uid, '')) AS accounts
    FROM {DEVICE_DAYS} GROUP BY dt, CUBE (ar, ch, vc)
"""

HOURLY_ANOMALIES = f"""
    WITH grid AS (
        SELECT dt, printf('%02d', unnest(range(24))) AS hr FROM (SELECT DISTINCT dt FROM dau_store)
    ), hours AS (
        SELECT dt, hr, count(mid) AS dau
        FROM grid LEFT JOIN {DEVICE_DAYS} USING (dt, hr) GROUP BY ALL
    ), compared AS (
        SELECT h.dt, h.hr, h.dau, median(b.dau)::BIGINT AS baseline
        FROM hours h JOIN hours b ON b.hr = h.hr AND h.dt::DATE - b.dt::DATE BETWEEN 1 AND 7
        GROUP BY ALL HAVING count(*) = 7
    )
    SELECT *, CASE WHEN dau > 2 * baseline + 5 THEN 'high'
        WHEN baseline > 2 * dau + 5 THEN 'low' ELSE 'normal' END AS flag
    FROM compared
"""
