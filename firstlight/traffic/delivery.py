"""Log delivery metrics: late arrivals, duplicate requests and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    schema_of_variant,
    size,
    struct,
    unix_millis,
    when,
)

from firstlight.functions.json_fields import json_type, object_to_map, unwrap_value
from firstlight.functions.text import fingerprint
from firstlight.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from firstlight.logs.parse import (
    REQUEST_ORDER,
    is_object,
    get_usable_logs,
    with_ingest_date,
    with_parsed_log,
)
from firstlight.plans.shaping import broadcast_if_small, stage


def compute_delivery_delays(requests: DataFrame) -> DataFrame:
    """Return usable logs with `ingest_date` and `delay_ms`.

    The delay can be negative if the device clock is ahead.
    """
    logs = with_ingest_date(get_usable_logs(requests))
    return logs.withColumn("delay_ms", unix_millis("received_at") - col("ts"))


def delay_bucket(delay_ms: Column) -> Column:
    return (
        when(delay_ms < 0, "early")
        .when(delay_ms < MINUTE_MS, "minute")
        .when(delay_ms < HOUR_MS, "hour")
        .when(delay_ms < DAY_MS, "day")
        .otherwise("older")
    )


def profile_delays(requests: DataFrame) -> DataFrame:
    """Count logs and devices per ingest date and delay bucket.

    This shows how much data a lateness threshold would drop.
    """
    grouped = compute_delivery_delays(requests).groupBy(
        "ingest_date", delay_bucket(col("delay_ms")).alias("band")
    )
    return grouped.agg(
        count("*").alias("logs"),
        count_distinct("mid").alias("devices"),
        count_if(col("dt") != col("ingest_date")).alias("other_day"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the first request id, copy count and arrival time span of each duplicated body."""
    received_ms = unix_millis("received_at")
    bodies = with_ingest_date(requests).filter(col("body").isNotNull())
    body_stats = bodies.groupBy(fingerprint("body").alias("text")).agg(
        min_by("request_id", struct(*REQUEST_ORDER)).alias("first_request_id"),
        count("*").alias("copies"),
        size(collect_set("ingest_date")).cast("bigint").alias("arrival_days"),
        (F.max(received_ms) - F.min(received_ms)).alias("span_ms"),
    )
    return body_stats.filter(col("copies") > 1).drop("text")


def profile_schema_drift(requests: DataFrame) -> DataFrame:
    """Return the keys and types in the top two JSON levels, with their daily share of logs.

    Most logs share one of a few schemas, so logs are counted per schema first and only one
    sample of each schema is exploded into fields.
    """
    objects = with_parsed_log(
        with_ingest_date(requests), "body", typed_numbers=True
    ).filter(is_object())
    log = unwrap_value(col("log"))
    by_schema = objects.groupBy("ingest_date", schema_of_variant(log).alias("shape"))
    schema_samples = stage(
        by_schema.agg(count("*").alias("logs"), any_value("body").alias("body")).drop(
            "shape"
        )
    )
    daily_totals = schema_samples.groupBy("ingest_date").agg(
        F.sum("logs").alias("day_logs")
    )

    def explode_fields(df: DataFrame, parent_key: Column) -> DataFrame:
        field = explode(object_to_map(col("value"))).alias("field_key", "value")
        return df.select("ingest_date", "logs", parent_key.alias("parent_key"), field)

    typed = with_parsed_log(schema_samples, "body", typed_numbers=True)
    top_level_fields = explode_fields(
        typed.withColumn("value", log), lit(None).cast("string")
    )
    fields = top_level_fields.unionByName(
        explode_fields(top_level_fields, col("field_key"))
    )
    typed = fields.withColumn("json_type", json_type(col("value")))
    field_counts = typed.groupBy(
        "ingest_date", "parent_key", "field_key", "json_type"
    ).agg(F.sum("logs").alias("logs"))
    with_totals = field_counts.join(broadcast_if_small(daily_totals), "ingest_date")
    return with_totals.withColumn("share", col("logs") / col("day_logs")).drop(
        "day_logs"
    )
