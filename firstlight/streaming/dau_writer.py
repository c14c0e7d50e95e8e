"""Exactly-once writer that loads batches of raw startup logs into the DAU table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firstlight.dau.rows import (
    DAU_FIELDS,
    dau_table,
    deduplicate_by_arrival,
    get_revision,
)
from firstlight.functions.times import day_of
from firstlight.logs.parse import rejection_reason, parse_logs
from firstlight.plans.concurrency import run_concurrently
from firstlight.sources.table import Table
from firstlight.streaming.seen import SeenDevices


@dataclass(frozen=True)
class SourceColumns:
    """A source's column names for the raw log `text`, `arrival` time and tie-breaking `ids`.

    `passed` lists the passthrough columns that the source's reader still needs after parsing.
    """

    text: str
    arrival: str
    ids: tuple[str, ...]
    passed: tuple[str, ...] = ()

    @property
    def order(self) -> list[str]:
        return [self.arrival, *self.ids]


TOPIC_SOURCE_COLUMNS = SourceColumns(
    "payload", "appended_at", ("partition_id", "record_offset"), ("topic",)
)
COLLECTOR_SOURCE_COLUMNS = SourceColumns("body", "received_at", ("request_id",))


@dataclass(frozen=True)
class BatchCounts:
    """Batch row counts. `written` is less than `kept` if an earlier attempt wrote some rows."""

    rejected: int
    kept: int
    written: int


class DauWriter:
    """Quarantines invalid logs and writes the first valid log per device-day with its source IDs.

    Devices are looked up in `SeenDevices`, so a batch does not read the table. After a backfill
    or a bulk upsert, the next run reseeds that deduplication state from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_columns: SourceColumns,
        zone: str,
        table: str,
        quarantine: str,
    ):
        self.feed, self.zone = source_columns, zone
        self.table = dau_table(spark, table)
        id_fields = ", ".join(f"{name} BIGINT" for name in source_columns.ids)
        rejected_fields = f"{source_columns.arrival} TIMESTAMP, {id_fields}, reason STRING, {source_columns.text} STRING"
        schema = f"{rejected_fields}, ingest_date STRING"
        self.quarantine = Table(spark, quarantine, schema, "ingest_date")
        self._seen: SeenDevices | None = None

    def open(
        self, stream: DataFrame, seen_path: str, checkpoint: str, interval: str | None
    ) -> DataFrame:
        """Initialize a run and return a stream of parsed rows and their deduplication results.

        The raw text is retained only for rows with a rejection `reason`.
        """
        self.table.recover()
        revision = get_revision(self.table)
        self._seen = SeenDevices(
            self.table.spark, seen_path, checkpoint, interval, edition=revision
        )
        self._seen.seed_once(self.table)

        columns = self.feed
        is_valid = col("reason").isNull()
        validated = parse_logs(stream, columns.text, self.zone).withColumn(
            "reason", rejection_reason(columns.text)
        )
        rejected_text = when(~is_valid, col(columns.text)).alias(columns.text)
        parsed = validated.select(
            *columns.passed, *columns.order, *DAU_FIELDS, "reason", rejected_text
        )
        return self._seen.with_verdicts(parsed, is_valid, columns.arrival)

    def write(
        self,
        parsed: DataFrame,
        dedup_results: DataFrame,
        batch_no: int,
        may_repeat: bool = False,
    ) -> BatchCounts:
        """Write one cached batch. Retrying with the same batch number adds no duplicates.

        Each of the three writes is idempotent, so a crash at any point is recoverable. Set
        `may_repeat` if the logs may also have arrived under another number, e.g. after a rewind.
        """
        may_repeat = may_repeat or self._seen.is_replay
        rejected, (kept, written) = run_concurrently(
            self.table.spark,
            lambda: self._set_aside(parsed.filter("reason IS NOT NULL"), may_repeat),
            lambda: self._store(
                parsed.filter("reason IS NULL"), dedup_results, batch_no
            ),
        )
        return BatchCounts(rejected, kept, written)

    def _set_aside(self, invalid_rows: DataFrame, may_repeat: bool) -> int:
        if count := invalid_rows.count():
            rows_with_date = invalid_rows.withColumn(
                "ingest_date", day_of(self.feed.arrival, self.zone)
            )
            new_rows = (
                self.quarantine.lacking(rows_with_date, self.feed.ids)
                if may_repeat
                else rows_with_date
            )
            self.quarantine.append(new_rows)
        return count

    def _store(
        self, valid_rows: DataFrame, dedup_results: DataFrame, batch_no: int
    ) -> tuple[int, int]:
        first_startups = deduplicate_by_arrival(valid_rows, self.feed.order, self.zone)
        with self._seen.new_among(
            first_startups, dedup_results, batch_no
        ) as new_devices:
            return self._seen.store(new_devices, self.table, batch_no)
