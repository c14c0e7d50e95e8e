"""DuckDB reference SQL that the tests use to verify the collector queries."""

from firstlight.logs.parse import COMMON_FIELDS, LAUNCH_NUMBERS


def day_sql(timestamp_expr: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%Y-%m-%d')"


def integer_sql(json_path: str, pattern: str) -> str:
    expr = f"(log ->> '$.{json_path}')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST({expr} AS BIGINT) END"


def parsed_sql(source: str, text_col: str) -> str:
    """Build a subquery that adds the log fields parsed from `text_col` to each row of `source`."""
    common_cols = ", ".join(
        f"log ->> '$.common.{name}' AS {name}" for name in COMMON_FIELDS
    )
    return f"""(
        WITH objects AS (
            SELECT *, CASE WHEN json_valid({text_col})
                THEN CASE WHEN json_type({text_col}) = 'OBJECT' THEN {text_col} END END AS log
            FROM {source}
        ), fields AS (
            SELECT *, {common_cols}, {integer_sql("ts", "[0-9]{1,13}")} AS ts,
                coalesce((log ->> '$.start') <> '', false) AS startup
            FROM objects
        )
        SELECT *, coalesce(mid <> '' AND ts IS NOT NULL, false) AS usable,
            strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
            strftime(make_timestamp(ts * 1000), '%H') AS hr,
            CASE WHEN startup THEN 'app_start'
                WHEN log IS NOT NULL THEN 'app_event' ELSE 'rejected' END AS route,
            CASE WHEN log IS NOT NULL THEN NULL
                WHEN regexp_full_match(coalesce({text_col}, ''), '[ \\t\\r\\n]*') THEN 'empty'
                ELSE 'not_object' END AS text_defect
        FROM fields
    )"""


REQUESTS = f"(SELECT *, {day_sql('received_at')} AS ingest_date FROM app_logs)"
LOGS = parsed_sql(REQUESTS, "body")
USABLE_LOGS = f"(SELECT * FROM {LOGS} WHERE usable)"
STARTUPS = f"(SELECT * FROM {LOGS} WHERE usable AND startup)"

ROUTED_BODIES = f"SELECT request_id, ingest_date, route, body FROM {LOGS}"

ARCHIVED_REQUESTS = f"SELECT request_id, ingest_date, client_ip, body FROM {REQUESTS}"

ARCHIVED_LINES = f"""
    SELECT ingest_date, regexp_replace(body, '[\\r\\n]', ' ', 'g') AS body
    FROM {REQUESTS} WHERE body IS NOT NULL
"""

ARCHIVED_LINE_SUMMARY = f"""
    SELECT ingest_date, count(*) AS line_count, sum(strlen(body))::BIGINT AS text_bytes,
        count(*) FILTER (route = 'app_start') AS start_logs,
        count(*) FILTER (route = 'app_event') AS event_logs,
        count(*) FILTER (route = 'rejected') AS rejected
    FROM {parsed_sql(f"({ARCHIVED_LINES})", "body")} GROUP BY ingest_date
"""

ROUTES = f"SELECT request_id, ingest_date, route, text_defect AS reason FROM {LOGS}"

_LAUNCH_NUMBERS = ", ".join(
    integer_sql(f"start.{name}", "-?[0-9]{1,18}") + f" AS {name}"
    for name in LAUNCH_NUMBERS
)
FLAT_LOGS = f"""
    SELECT request_id, {", ".join(COMMON_FIELDS)}, log ->> '$.start.entry' AS entry,
        {_LAUNCH_NUMBERS}, ts, dt, hr
    FROM {LOGS} WHERE log IS NOT NULL
"""

READABLE_FIELDS = f"""
    SELECT logs, field_name, readable
    FROM (
        SELECT count(*) AS logs, count(COLUMNS(* EXCLUDE (request_id, dt, hr))) FROM ({FLAT_LOGS})
    ) UNPIVOT (readable FOR field_name IN (COLUMNS(* EXCLUDE (logs))))
"""

LOGS_BY_EVENT_HOUR = (
    f"SELECT dt, hr, count(*) AS logs FROM {USABLE_LOGS} GROUP BY dt, hr"
)

DAILY_INGEST_VOLUME = f"""
    SELECT ingest_date, count(*) AS requests, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM {REQUESTS} GROUP BY ingest_date
"""

BAD_LOGS = f"""
    SELECT request_id, ingest_date,
        coalesce(text_defect, CASE WHEN mid <> '' THEN 'bad_ts' ELSE 'no_mid' END) AS reason, body
    FROM {LOGS} WHERE route <> 'app_event' AND NOT usable
"""
