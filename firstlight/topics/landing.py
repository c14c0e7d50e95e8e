"""Ingest a topic into a landing table to keep its records beyond the broker's retention period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.times import day_of
from firstlight.sources.table import Table, unshuffled
from firstlight.streaming.runner import DEFAULT_INTERVAL
from firstlight.topics.consumer import Batch, Consumer

LANDED_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, ingest_date STRING, payload STRING"
)
OFFSET_KEY = ("partition_id", "record_offset")


def filter_unwritten_rows(
    rows: DataFrame, table: Table, keys: Sequence[str], batch: Batch
) -> DataFrame:
    """Return the `rows` not yet in `table`, reading it only if the batch may be a replay."""
    return (
        table.lacking(rows, keys) if batch.may_repeat and table.partitions() else rows
    )


class TopicLanding:
    """Writes each topic record exactly once, as text, to a table partitioned by ingest date."""

    def __init__(self, spark: SparkSession, consumer: Consumer, table: str):
        self.consumer = consumer
        self.table = Table(spark, table, LANDED_SCHEMA, "ingest_date", OFFSET_KEY)

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        return self.consumer.start(records, self._write, interval)

    def landed(self) -> DataFrame:
        return self.table.read()

    def _write(self, batch: Batch) -> None:
        rows = batch.rows.withColumn("ingest_date", day_of("appended_at"))
        self.table.append(
            filter_unwritten_rows(rows, self.table, OFFSET_KEY, batch), unshuffled
        )
