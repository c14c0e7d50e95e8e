"""Streaming job that parses logs from both topics into typed screen view, tap and fault tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import json_fields
from firstlight.functions.times import day_of
from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC, rejection_reason, parse_logs
from firstlight.plans.concurrency import run_concurrently
from firstlight.sources.datasets import RECORD_SCHEMA
from firstlight.sources.table import Table
from firstlight.streaming.runner import DEFAULT_INTERVAL
from firstlight.topics.consumer import Batch, Consumer
from firstlight.topics.landing import filter_unwritten_rows
from firstlight.topics.positions import DEFAULT_GROUP
from firstlight.topics.records import RECORD_ID
from firstlight.topics.store import PositionStore

ITEM_KEY = (*RECORD_ID, "item_no")
ITEM_SCHEMA = (
    "topic STRING, partition_id BIGINT, record_offset BIGINT, kind STRING, item_no INT,"
    " mid STRING, dt STRING, ts BIGINT"
)
REJECTED_SCHEMA = f"{RECORD_SCHEMA}, reason STRING, ingest_date STRING"
ITEM_SCHEMAS_BY_KIND = {
    "screen": "label STRING, stay_ms BIGINT",
    "tap": "slot BIGINT, tap_ts BIGINT",
    "fault": "code BIGINT, trace STRING",
}


class EventTables:
    """Writes one table per item kind, partitioned by event day, including all late records.

    Records missing a device ID or timestamp are quarantined. After a crash at any point, the batch
    is replayed and only the missing items are appended to each table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        topics: Sequence[str] = (START_TOPIC, EVENT_TOPIC),
        group: str = DEFAULT_GROUP,
    ):
        self.tables = {
            kind: Table(
                spark, f"{output}/{kind}s", f"{ITEM_SCHEMA}, {fields}", "dt", ITEM_KEY
            )
            for kind, fields in ITEM_SCHEMAS_BY_KIND.items()
        }
        self.quarantine = Table(
            spark, f"{output}/quarantine", REJECTED_SCHEMA, "ingest_date"
        )
        offset_store = PositionStore(spark, f"{progress}/positions")
        self._consumer = Consumer(offset_store, topics, group, progress)

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        return self._consumer.start(records, self._write, interval, _parse_event_items)

    def read(self) -> DataFrame:
        """Return the union of all three tables, with nulls in columns specific to other kinds."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, (table.read() for table in self.tables.values()))

    def _write(self, batch: Batch) -> None:
        def write_items(kind: str, table: Table) -> None:
            valid_rows = batch.rows.filter("reason IS NULL").withColumn(
                "kind", lit(kind)
            )
            items = valid_rows.select(
                *RECORD_ID, "kind", "mid", "dt", "ts", inline(kind)
            )
            table.append(filter_unwritten_rows(items, table, ITEM_KEY, batch))

        def quarantine_invalid_rows() -> None:
            rows_with_date = batch.rows.withColumn("ingest_date", day_of("appended_at"))
            invalid_rows = rows_with_date.filter("reason IS NOT NULL")
            self.quarantine.append(
                filter_unwritten_rows(invalid_rows, self.quarantine, RECORD_ID, batch)
            )

        writers = (
            partial(write_items, kind, table) for kind, table in self.tables.items()
        )
        run_concurrently(batch.rows.sparkSession, quarantine_invalid_rows, *writers)


def _parse_event_items(records: DataFrame) -> DataFrame:
    """Parse each record into one item array per kind. Only rejected records keep their payload."""
    log = col("log")

    def parse_long(value: Column, path: str) -> Column:
        return json_fields.integer_field(value, path, max_digits=18, signed=True)

    def build_item(
        value: Column, path: str, item_no: Column, **fields: Column
    ) -> Column:
        aliased_fields = (
            field.alias(name) for name, field in {"item_no": item_no, **fields}.items()
        )
        return when(json_fields.has_object(value, path), struct(*aliased_fields))

    def parse_tap(value: Column, index: Column) -> Column:
        slot = parse_long(value, "item.slot")
        tap_ts = parse_long(value, "item.ts")
        return build_item(value, "item", index + 1, slot=slot, tap_ts=tap_ts)

    label, trace = (
        json_fields.text_field(log, path) for path in ("screen.label", "fault.trace")
    )
    screen = build_item(
        log, "screen", lit(1), label=label, stay_ms=parse_long(log, "screen.stay_ms")
    )
    fault = build_item(
        log, "fault", lit(1), code=parse_long(log, "fault.code"), trace=trace
    )
    taps = transform(json_fields.items(log, "taps"), parse_tap)
    items_by_kind = {"screen": array(screen), "tap": taps, "fault": array(fault)}

    validated = parse_logs(records, "payload").withColumn(
        "reason", rejection_reason("payload")
    )
    return validated.select(
        *RECORD_ID,
        "appended_at",
        "mid",
        "dt",
        "ts",
        "reason",
        when(col("reason").isNotNull(), col("payload")).alias("payload"),
        *(array_compact(items).alias(kind) for kind, items in items_by_kind.items()),
    )
