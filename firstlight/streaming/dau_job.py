"""Streaming job that loads the startup topic into the daily active users (DAU) table."""

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from firstlight.dau.rows import get_revision
from firstlight.functions.times import UTC, day_of
from firstlight.logs.parse import START_TOPIC
from firstlight.operators.merge import compact
from firstlight.operators.picks import last_per_key
from firstlight.sources.datasets import create_small_dataframe
from firstlight.sources.table import Table, one_file
from firstlight.streaming.dau_writer import TOPIC_SOURCE_COLUMNS, DauWriter
from firstlight.streaming.runner import DEFAULT_INTERVAL
from firstlight.streaming.seen import index_table
from firstlight.topics.consumer import Batch, Consumer
from firstlight.topics.positions import DAU_GROUP
from firstlight.topics.store import PositionStore

BATCH_LOG_SCHEMA = (
    "batch_no BIGINT, spark_id BIGINT, records_read BIGINT, rejected BIGINT, kept BIGINT,"
    " written BIGINT, oldest_ms BIGINT, newest_ms BIGINT"
)


@dataclass(frozen=True)
class DauLocations:
    """Output paths for the job. No other job may write to them while it runs.

    `progress` holds the checkpoint and the index of seen devices. If it is lost, the job rebuilds
    both from the committed offsets and the table.
    """

    table: str
    positions: str
    quarantine: str
    batch_log: str
    progress: str

    @classmethod
    def under(cls, base_path: str) -> "DauLocations":
        names = ("table", "positions", "quarantine", "batch_log", "progress")
        return cls(*(f"{base_path}/{name}" for name in names))


class DauJob:
    """Appends each device's first startup of the day to the table, however late it arrives.

    The job resumes from the consumer group's committed offsets, or from the earliest records where
    there are none. Each batch writes its rows, logs its counts and then commits its offsets. After
    a crash at any point, the batch is replayed and writes only the missing rows. After a rewind
    with `PositionStore.seek`, the job reprocesses from that offset and adds any missing devices.

    Days and hours use the time zone `zone`, which must not change for a table. `before_commit` runs
    between the writes and the offset commit; if it raises, the job stops without committing.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: DauLocations,
        topic: str = START_TOPIC,
        group: str = DAU_GROUP,
        zone: str = UTC,
        before_commit: Callable[[Batch], None] = lambda batch: None,
    ):
        self.spark = spark
        offset_store = PositionStore(spark, locations.positions)
        self.consumer = Consumer(offset_store, topic, group, locations.progress)
        self.writer = DauWriter(
            spark, TOPIC_SOURCE_COLUMNS, zone, locations.table, locations.quarantine
        )
        log_schema = f"{BATCH_LOG_SCHEMA}, logged_at TIMESTAMP, log_day STRING"
        self._batch_log = Table(spark, locations.batch_log, log_schema, "log_day")
        self._before_commit = before_commit

    def start(
        self, records: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        def prepare(stream: DataFrame) -> DataFrame:
            return self.writer.open(
                stream, self._seen_folder, self.consumer.checkpoint, interval
            )

        return self.consumer.start(records, self._write, interval, prepare)

    def rows(self) -> DataFrame:
        """Read the DAU table. Rows written by this job include their source partition and offset."""
        return self.writer.table.read().drop("request_id", "repair_id")

    def batch_log(self) -> DataFrame:
        """Return the counts and arrival time range of the latest attempt for each `batch_no`."""
        return last_per_key(
            self._batch_log.read().drop("log_day"), ["batch_no"], ["logged_at"]
        )

    def tidy(self) -> None:
        """Compact the small files written by micro-batches. Call only while the job is stopped."""
        self.consumer.store.compact()
        self.consumer.load()
        index = index_table(
            self.spark, self._seen_folder, get_revision(self.writer.table)
        )
        for table in (
            self.writer.table,
            self.writer.quarantine,
            index,
            self._batch_log,
        ):
            compact(table)

    @property
    def _seen_folder(self) -> str:
        return f"{self.consumer.progress}/seen"

    def _write(self, batch: Batch) -> None:
        counts = self.writer.write(
            batch.rows, batch.notes, batch.number, batch.may_repeat
        )
        entry = (
            batch.number,
            batch.spark_id,
            batch.size,
            *astuple(counts),
            *batch.arrival_span_ms,
        )
        audit_columns = {
            "logged_at": current_timestamp(),
            "log_day": day_of(current_timestamp()),
        }
        log_df = create_small_dataframe(
            self.spark, [entry], BATCH_LOG_SCHEMA
        ).withColumns(audit_columns)
        self._batch_log.append(log_df, one_file)
        self._before_commit(batch)
