"""Collector job: archive every request and route its body without modifying it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.times import UTC
from firstlight.logs.archive import archive_table
from firstlight.logs.parse import (
    REJECTED,
    route,
    text_defect,
    with_ingest_date,
    with_parsed_log,
)
from firstlight.sources import kafka
from firstlight.sources.datasets import REQUEST_SCHEMA, stream_folder
from firstlight.sources.table import Table, unshuffled
from firstlight.streaming.runner import (
    DEFAULT_INTERVAL,
    has_uncommitted_batch,
    start_foreach_batch,
    start_parquet_sink,
    start_writer,
)

ROUTED_REQUEST_SCHEMA = (
    f"{REQUEST_SCHEMA}, reason STRING, route STRING, ingest_date STRING"
)


def route_requests(requests: DataFrame, timezone: str = UTC) -> DataFrame:
    """Add `route`, `ingest_date` and the rejection `reason`, if any, to each request."""
    logs = with_parsed_log(requests, "body")
    routed = logs.withColumns({"reason": text_defect("body"), "route": route()}).drop(
        "log"
    )
    return with_ingest_date(routed, timezone)


@dataclass(frozen=True)
class Collector:
    """Writes four datasets under `output`, each partitioned by ingest date in time zone `zone`:

    - `archive`: every request, regardless of its body;
    - `routed/route=app_start` and `routed/route=app_event`: the two topics;
    - `routed/route=rejected`: the quarantine for bodies that are not JSON objects.

    The archive runs as a separate query with no parsing, so malformed input cannot block it. There
    is no shuffle, and each body is parsed once. Set `kafka_servers` to also publish both topics.
    """

    spark: SparkSession
    output: str
    progress: str
    zone: str = UTC
    kafka_servers: str | None = None

    def start(
        self, requests: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        routed = route_requests(requests, self.zone)
        path = f"{self.output}/routed"
        checkpoint = f"{self.progress}/routed"
        queries = [
            self.start_archive(requests, interval),
            start_parquet_sink(
                routed, path, ["route", "ingest_date"], checkpoint, interval
            ),
        ]
        if self.kafka_servers:
            messages = kafka.to_kafka_messages(
                routed.filter(col("route") != REJECTED), "route", "body"
            )
            writer = kafka.message_writer(messages, self.kafka_servers)
            queries.append(
                start_writer(self.spark, writer, f"{self.progress}/kafka", interval)
            )
        return queries

    def start_archive(
        self, requests: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start only the archive query. Routing catches up the next time the full job starts."""
        checkpoint = f"{self.progress}/archive"
        is_replay = has_uncommitted_batch(self.spark, checkpoint)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal is_replay
            new_df = (
                self.archive.lacking(batch_df, ["request_id"])
                if is_replay
                else batch_df
            )
            self.archive.append(new_df, unshuffled)
            is_replay = False

        return start_foreach_batch(
            with_ingest_date(requests, self.zone), write_batch, checkpoint, interval
        )

    def watch(
        self, input_dir: str, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the collector on requests that arrive as Parquet files in `input_dir`."""
        return self.start(
            stream_folder(self.spark, input_dir, REQUEST_SCHEMA), interval
        )

    @property
    def archive(self) -> Table:
        """The archive, stored as a regular table to support compaction and device erasure."""
        return archive_table(self.spark, f"{self.output}/archive")

    def archived(self) -> DataFrame:
        return self.archive.read()

    def routed(self) -> DataFrame:
        return self.spark.read.schema(ROUTED_REQUEST_SCHEMA).parquet(
            f"{self.output}/routed"
        )

    def stream(self, topic: str) -> DataFrame:
        """Read the routed output for `topic` as a stream."""
        routed = stream_folder(
            self.spark, f"{self.output}/routed", ROUTED_REQUEST_SCHEMA
        )
        return routed.filter(col("route") == topic)
