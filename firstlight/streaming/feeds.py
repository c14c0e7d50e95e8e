"""Record parsing, watermarking and stateful deduplication shared by the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, timestamp_millis, unix_micros

from firstlight.functions.times import DAY_MS, HOUR_MS
from firstlight.logs.parse import is_usable, parse_logs
from firstlight.operators.picks import Order, first_per_key
from firstlight.topics.records import RECORD_ORDER

# A record is on time if its event time and broker append time differ by no more than this.
MAX_TIME_SKEW_MS = DAY_MS
# How far one partition may lag behind the others before its records count as late.
PARTITION_LAG_MS = 6 * HOUR_MS


def parse_usable_records(records: DataFrame, *topics: str) -> DataFrame:
    """Parse records from the given topics, keeping those with a device ID and a timestamp."""
    return parse_logs(records.filter(col("topic").isin(*topics)), "payload").filter(
        is_usable()
    )


def make_record_parser(*fields: str) -> Callable[[DataFrame], DataFrame]:
    """Build a consumer `prepare` step that extracts `fields` and adds a `usable` flag."""

    def prepare(records: DataFrame) -> DataFrame:
        parsed = parse_logs(records, "payload")
        return parsed.select(
            "topic", *RECORD_ORDER, *fields, is_usable().alias("usable")
        )

    return prepare


def is_timely(max_skew_ms: int = MAX_TIME_SKEW_MS) -> Column:
    return F.abs(col("ts") * 1000 - unix_micros("appended_at")) <= max_skew_ms * 1000


def with_event_time(
    on_time: DataFrame,
    event_time_ms: Column,
    max_skew_ms: int = MAX_TIME_SKEW_MS,
    reach_ms: int = 0,
) -> DataFrame:
    """Add `event_time_ms` as `event_time`, with a watermark that never drops an on-time record.

    One record may be `max_skew_ms` ahead of the broker and the next equally far behind, so the
    watermark delay covers twice that, plus `reach_ms` if `event_time_ms` can precede `ts` by that
    much. Filter with `is_timely` first: a single far-future timestamp would evict all state.
    """
    delay_ms = 2 * max_skew_ms + reach_ms + PARTITION_LAG_MS
    timestamped = on_time.withColumn("event_time", timestamp_millis(event_time_ms))
    return timestamped.withWatermark("event_time", f"{delay_ms} milliseconds")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Order = ()
) -> DataFrame:
    """Emit each key once, taking its first row by `order_by` from the first batch containing it.

    Spark's `dropDuplicates` shuffles every row of a hot key to one task and keeps an arbitrary
    row. This uses an aggregation instead, so it combines map-side and is deterministic.
    Run it in update mode. State is evicted if the watermarked column is among the `keys`.
    Without `order_by`, only the keys are stored and emitted.
    """
    # The current timestamp is constant within a micro-batch and unchanged on replay.
    timestamped = stream.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    if order_by:
        first_rows = first_per_key(timestamped, keys, order_by, is_new=is_new)
    else:
        first_rows = timestamped.groupBy(*keys).agg(is_new.alias("is_new"))
    return first_rows.filter("is_new").drop("is_new", "batch_time")
