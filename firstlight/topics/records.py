"""Topic record keys and ordering, and helpers for publishing logs as records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.times import floor_to
from firstlight.logs.parse import REQUEST_ORDER, is_object, route, with_parsed_log
from firstlight.operators.ordered import number_range_partitioned_rows
from firstlight.plans.shaping import broadcast_if_small, cached
from firstlight.sources import folders
from firstlight.sources.datasets import RECORD_SCHEMA, read_table
from firstlight.sources.table import Table
from firstlight.streaming.runner import (
    DEFAULT_INTERVAL,
    DEFAULT_INTERVAL_MS,
    start_foreach_batch,
)

PARTITION = ("topic", "partition_id")
RECORD_ID = (*PARTITION, "record_offset")
RECORD_ORDER = ("appended_at", "partition_id", "record_offset")

PUBLISHED_SCHEMA = f"request_id BIGINT, {RECORD_SCHEMA}"
PARTITION_END_SCHEMA = "topic STRING, partition_id BIGINT, end_offset BIGINT"
DEFAULT_PARTITIONS = 4


def read_topic(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").filter(
        col("topic").isin(*topics)
    )


def batch_slot(interval_ms: int = DEFAULT_INTERVAL_MS) -> Column:
    """Return the start of the batch interval containing `appended_at`, in epoch milliseconds."""
    return floor_to(unix_millis("appended_at"), interval_ms).alias("batch_ms")


def publish(
    requests: DataFrame, path: str, partitions: int = DEFAULT_PARTITIONS
) -> None:
    """Append the well-formed requests to their topics, with one directory per topic partition.

    Records have no key. They are hash-partitioned by request id to avoid skew from hot devices.
    Offsets are assigned in arrival order, continuing from each partition's end offset.

    Already published requests are skipped, so reruns are idempotent. Offsets are reserved before
    records are written: a crash may leave a gap, but never a duplicate offset.
    """
    spark = requests.sparkSession
    logs = with_parsed_log(
        _filter_unpublished(requests, path).repartitionByRange(*REQUEST_ORDER), "body"
    )
    routed = logs.filter(is_object()).select(
        *REQUEST_ORDER,
        route().alias("topic"),
        pmod(xxhash64("request_id"), lit(partitions)).alias("partition_id"),
        col("body").alias("payload"),
    )
    numbered = number_range_partitioned_rows(routed, PARTITION, REQUEST_ORDER, "number")

    offsets_table = Table(spark, f"{path}/_ends", PARTITION_END_SCHEMA, "topic")
    previous_end_offsets = broadcast_if_small(offsets_table.read())
    offset = coalesce("end_offset", lit(0)) + col("number") - 1
    records = numbered.join(previous_end_offsets, list(PARTITION), "left").select(
        "request_id",
        *PARTITION,
        offset.alias("record_offset"),
        col("received_at").alias("appended_at"),
        "payload",
    )
    end_offsets = offsets_table.read().union(
        records.select(*PARTITION, col("record_offset") + 1)
    )
    offsets_table.rewrite(
        end_offsets.groupBy(*PARTITION).agg(F.max("end_offset").alias("end_offset"))
    )
    records.write.mode("append").partitionBy(*PARTITION).parquet(path)


def start_publishing(
    requests: DataFrame,
    path: str,
    partitions: int = DEFAULT_PARTITIONS,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of requests, checkpointing progress so each run reads only new ones."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            publish(batch_df, path, partitions)

    return start_foreach_batch(requests, process_batch, f"{path}/_progress", interval)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)


def _filter_unpublished(requests: DataFrame, path: str) -> DataFrame:
    """Return the unpublished requests, reading only published ids in their arrival time range."""
    spark = requests.sparkSession
    if not any(
        name.startswith("topic=") for name in folders.list_children(spark, path)
    ):
        return requests
    bounds = requests.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    )
    min_time, max_time = (timestamp_micros(lit(micros)) for micros in bounds.first())
    in_range = col("appended_at").between(min_time, max_time)
    published = (
        read_published(spark, path).filter(in_range).select("appended_at", "request_id")
    )
    published_keys = broadcast_if_small(published.toDF(*REQUEST_ORDER))
    return requests.join(published_keys, list(REQUEST_ORDER), "left_anti")
