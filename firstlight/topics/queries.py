"""Entry points that run the topic jobs and audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC
from firstlight.sources.datasets import (
    read_requests,
    read_table,
    repartition_small_scan,
)
from firstlight.sources.folders import create_scratch_folder
from firstlight.sources.table import even_files
from firstlight.streaming.replay import split_records_into_loads, replay
from firstlight.topics import audit
from firstlight.topics.consumer import Consumer
from firstlight.topics.landing import TopicLanding
from firstlight.topics.positions import DAU_GROUP, DEFAULT_GROUP, get_unread_records
from firstlight.topics.records import RECORD_ID, publish, read_published, read_topic
from firstlight.topics.store import PositionStore


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the well-formed logs to the two topics, and read the records back."""
    path = create_scratch_folder(spark, "topics")
    publish(read_requests(spark, data_dir), path)
    return read_published(spark, path).select("request_id", *RECORD_ID, "payload")


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic from the earliest offset and return the landing table."""
    scratch_dir = create_scratch_folder(spark, "landing")
    store = PositionStore(spark, f"{scratch_dir}/positions")
    consumer = Consumer(store, EVENT_TOPIC, DEFAULT_GROUP, f"{scratch_dir}/progress")
    landing = TopicLanding(spark, consumer, f"{scratch_dir}/table")
    replay(
        split_records_into_loads(read_topic(spark, data_dir, EVENT_TOPIC)),
        landing.start,
    )
    return landing.landed()


def stream_progress_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all committed offsets after the DAU group has caught up with the startup topic."""
    return _resume_dau_group(spark, data_dir).consumer.store.positions()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the DAU group consumes when resuming from its committed offsets."""
    return _resume_dau_group(spark, data_dir).landed()


def topic_source_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the startup records that the default group has not read yet."""
    unread = get_unread_records(
        *_read_records_and_commits(spark, data_dir), START_TOPIC, DEFAULT_GROUP
    )
    start_offset = col("next_offset").alias("start_offset")
    return unread.select("partition_id", "record_offset", start_offset, "payload")


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range of each five-second batch in each partition."""
    return audit.get_batch_offset_ranges(read_table(spark, data_dir, "topic_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition."""
    return audit.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def topic_misroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were routed to the wrong topic or match no topic."""
    return audit.find_misrouted_records(
        repartition_small_scan(
            read_table(spark, data_dir, "topic_records"), "record_offset"
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag of each consumer group in each partition."""
    return audit.consumer_lag(*_read_records_and_commits(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits that moved a group's offset backwards."""
    return audit.find_offset_rewinds(*_read_records_and_commits(spark, data_dir))


def offset_commits_compact(
    spark: SparkSession, data_dir: str, num_appends: int = 3
) -> DataFrame:
    """Write the commit history in several appends, compact it, and return the result."""
    store = PositionStore(spark, create_scratch_folder(spark, "positions"))
    commits = read_table(spark, data_dir, "offset_commits")
    for bucket in range(num_appends):
        store.append(
            commits.filter(pmod("commit_id", lit(num_appends)) == bucket), even_files
        )
    store.compact()
    return audit.classify_commits(store.commits())


def _read_records_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "topic_records")
    return records, read_table(spark, data_dir, "offset_commits")


def _resume_dau_group(spark: SparkSession, data_dir: str) -> TopicLanding:
    scratch_dir = create_scratch_folder(spark, "landing")
    store = PositionStore(spark, f"{scratch_dir}/positions")
    store.seed(read_table(spark, data_dir, "offset_commits"))
    consumer = Consumer(store, START_TOPIC, DAU_GROUP, f"{scratch_dir}/progress")
    landing = TopicLanding(spark, consumer, f"{scratch_dir}/table")
    replay(
        split_records_into_loads(read_topic(spark, data_dir, START_TOPIC)),
        landing.start,
    )
    return landing
