"""Kafka source and sink for topic records.

Requires Spark's `spark-sql-kafka` package on the classpath. The Kafka and file sources have the
same schema, so jobs can use them interchangeably.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

EARLIEST_OFFSET = -2


def source_options(
    bootstrap_servers: str,
    topic: str,
    saved_offsets: Mapping[int, int] | None = None,
    num_partitions: int = 0,
    max_records: int | None = None,
) -> dict[str, str]:
    """Build options to subscribe to `topic` from `saved_offsets`, or from the earliest offsets.

    Spark requires a starting offset for every partition, so resuming needs `num_partitions`.
    `max_records` limits the size of each micro-batch.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    options["startingOffsets"] = "earliest"
    if saved_offsets:
        if max(saved_offsets) >= num_partitions:
            raise ValueError(
                f"partition {max(saved_offsets)} of {topic} has a saved position;"
                f" give the topic's number of partitions, which cannot be {num_partitions}"
            )
        offsets = {
            str(p): saved_offsets.get(p, EARLIEST_OFFSET) for p in range(num_partitions)
        }
        options["startingOffsets"] = json.dumps({topic: offsets})
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return options


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to the topic record schema."""
    return messages_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_messages(df: DataFrame, topic_col: str, value_col: str) -> DataFrame:
    """Convert rows to unkeyed Kafka messages, so a high-volume device causes no partition skew."""
    return df.select(col(topic_col).alias("topic"), col(value_col).alias("value"))


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return from_kafka_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def message_writer(df: DataFrame, bootstrap_servers: str) -> DataStreamWriter:
    return df.writeStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
