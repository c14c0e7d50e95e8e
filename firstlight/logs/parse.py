"""Log parsing, routing and validation.

A log is a JSON object with device attributes under `common`, the event time in `ts` and, for
startup logs, launch attributes under `start`. All functions support both batch and streaming
DataFrames. Those that return a Column apply to the output of `parse_logs`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from firstlight.functions import json_fields
from firstlight.functions.times import UTC, day_of, day_of_millis, hour_of_millis
from firstlight.plans.shaping import compute_once

START_TOPIC = "app_start"
EVENT_TOPIC = "app_event"
REJECTED = "rejected"

REQUEST_ORDER = ("received_at", "request_id")

# Fields under `common`: device ID, user ID, area, channel, app version, brand, model and OS.
COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc", "ba", "md", "os")
# Numeric fields under `start`: loading time, and the app-open ad's ID, duration and skip time.
LAUNCH_NUMBERS = ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")
TS_DIGITS = 13


def with_parsed_log(
    df: DataFrame, text_col: str, typed_numbers: bool = False
) -> DataFrame:
    """Parse `text_col` into `log` for `json_fields`; null unless it is a single JSON object."""
    json_fields.allow_duplicate_keys(df.sparkSession)
    log = col("log")
    parsed = compute_once(
        df, "log", json_fields.parse_wrapped_json(col(text_col), typed_numbers)
    )
    return compute_once(
        parsed, "log", when(json_fields.is_single_object(log, col(text_col)), log)
    )


def parse_logs(df: DataFrame, text_col: str, timezone: str = UTC) -> DataFrame:
    """Parse `text_col` into a `log` column without dropping any rows.

    Also adds `COMMON_FIELDS`, the event time `ts`, and its date `dt` and hour `hr` in
    `timezone`. Fields that are not used downstream are never extracted.
    """
    log, ts = col("log"), col("ts")
    logs = compute_once(
        with_parsed_log(df, text_col),
        "ts",
        json_fields.integer_field(log, "ts", TS_DIGITS),
    )
    common_cols = {
        name: json_fields.text_field(log, f"common.{name}") for name in COMMON_FIELDS
    }
    time_cols = {"dt": day_of_millis(ts, timezone), "hr": hour_of_millis(ts, timezone)}
    return logs.withColumns(common_cols | time_cols)


def is_object() -> Column:
    return col("log").isNotNull()


def is_startup() -> Column:
    """Return whether the log has a top-level `start` value, including `{}`, `0` or `false`."""
    return json_fields.has_content(col("log"), "start")


def has_device() -> Column:
    return coalesce(col("mid") != "", lit(False))


def is_usable() -> Column:
    """Return whether the log has both a timestamp and a device ID."""
    return col("ts").isNotNull() & has_device()


def is_bad_log() -> Column:
    """Flag malformed logs and invalid startups. Events are exempt: no job requires their fields."""
    return (~is_object() | is_startup()) & ~is_usable()


def route() -> Column:
    """Return the log's destination topic, or `rejected`."""
    return (
        when(is_startup(), START_TOPIC)
        .when(is_object(), EVENT_TOPIC)
        .otherwise(REJECTED)
    )


def text_defect(text_col: str) -> Column:
    """Return the reason `text_col` failed to parse as a log, or null if it parsed."""
    reason = when(json_fields.is_blank(col(text_col)), "empty").otherwise("not_object")
    return when(~is_object(), reason)


def rejection_reason(text_col: str) -> Column:
    """Return the log's first validation error, or null if it is valid."""
    field_error = when(~has_device(), "no_mid").when(col("ts").isNull(), "bad_ts")
    return coalesce(text_defect(text_col), field_error)


def launch_entry() -> Column:
    """Extract the entry point from which the app was launched."""
    return json_fields.text_field(col("log"), "start.entry").alias("entry")


def launch_number(name: str, max_digits: int = 9, signed: bool = False) -> Column:
    """Extract a `LAUNCH_NUMBERS` field; null if over `max_digits` or, by default, negative."""
    return json_fields.integer_field(
        col("log"), f"start.{name}", max_digits, signed
    ).alias(name)


def with_ingest_date(requests: DataFrame, timezone: str = UTC) -> DataFrame:
    """Add `ingest_date`, the date on which each request was received."""
    return requests.withColumn("ingest_date", day_of("received_at", timezone))


def get_usable_logs(requests: DataFrame, timezone: str = UTC) -> DataFrame:
    """Return parsed startup and event logs that have a device ID and a timestamp."""
    return parse_logs(requests, "body", timezone).filter(is_usable())


def startups(requests: DataFrame, timezone: str = UTC) -> DataFrame:
    """Return parsed, valid startup logs. Most event logs are filtered out before parsing."""
    candidates = requests.filter(json_fields.may_have_key(col("body"), "start"))
    return get_usable_logs(candidates, timezone).filter(is_startup())


def flatten_logs(requests: DataFrame) -> DataFrame:
    """Return a flattened, typed row for each request whose body is a JSON object."""
    numeric_cols = (
        launch_number(name, max_digits=18, signed=True) for name in LAUNCH_NUMBERS
    )
    logs = parse_logs(requests, "body").filter(is_object())
    return logs.select(
        "request_id", *COMMON_FIELDS, launch_entry(), *numeric_cols, "ts", "dt", "hr"
    )


def get_bad_logs(requests: DataFrame) -> DataFrame:
    """Return requests rejected by the collector or the DAU job, each with a `reason`."""
    bad_logs = parse_logs(with_ingest_date(requests), "body").filter(is_bad_log())
    reason = rejection_reason("body").alias("reason")
    return bad_logs.select("request_id", "ingest_date", reason, "body", "received_at")
