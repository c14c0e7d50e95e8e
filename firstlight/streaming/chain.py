"""End-to-end pipeline from raw requests to the total and hourly DAU reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.times import UTC
from firstlight.logs.collector import Collector
from firstlight.logs.parse import START_TOPIC
from firstlight.reports.answers import build_daily_reports
from firstlight.streaming.dau_writer import COLLECTOR_SOURCE_COLUMNS, DauWriter
from firstlight.streaming.runner import DEFAULT_INTERVAL, await_all, start_update_stream
from firstlight.streaming.seen import rows_and_verdicts


class LogsToReports:
    """Runs the collector and builds the DAU table from the startup topic it writes.

    The stages communicate only through storage and have separate checkpoints, so each resumes
    independently after a restart. The collector quarantines malformed request bodies, and the DAU
    stage quarantines startups missing a device ID or timestamp.
    """

    def __init__(
        self, spark: SparkSession, output: str, progress: str, zone: str = UTC
    ):
        self.collector = Collector(spark, output, f"{progress}/collector", zone)
        table_path = f"{output}/dau"
        quarantine_path = f"{output}/bad_startups"
        self.writer = DauWriter(
            spark, COLLECTOR_SOURCE_COLUMNS, zone, table_path, quarantine_path
        )
        self._seen = f"{progress}/seen"
        self._checkpoint = f"{progress}/dau"

    def start(
        self, requests_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        collector_queries = self.collector.start(requests_df, interval)
        if interval is None:
            await_all(collector_queries)
        routed_df = self.collector.stream(START_TOPIC)
        startups_df = self.writer.open(
            routed_df, self._seen, self._checkpoint, interval
        )
        return [
            *collector_queries,
            start_update_stream(startups_df, self._store, self._checkpoint, interval),
        ]

    def reports(self) -> DataFrame:
        """Build the total and hourly reports for every date in the DAU table."""
        return build_daily_reports(self.writer.table.read())

    def _store(self, startups_df: DataFrame, batch_id: int) -> None:
        with rows_and_verdicts(startups_df) as (parsed_df, dedup_results_df):
            self.writer.write(parsed_df, dedup_results_df, batch_id)
