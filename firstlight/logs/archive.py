"""Raw log archiving (as a table, or as plain text for other tools) and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    when,
)

from firstlight.logs.parse import (
    EVENT_TOPIC,
    REJECTED,
    START_TOPIC,
    route,
    with_ingest_date,
    with_parsed_log,
)
from firstlight.plans.shaping import stage
from firstlight.sources import folders
from firstlight.sources.datasets import REQUEST_SCHEMA, create_small_dataframe
from firstlight.sources.table import Table

BAD_LOG_SCHEMA = "request_id BIGINT, ingest_date STRING, reason STRING, body STRING, received_at TIMESTAMP"
BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
IDS_PER_TASK = 2**33


def archive_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"{REQUEST_SCHEMA}, ingest_date STRING", "ingest_date")


def quarantine_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, BAD_LOG_SCHEMA, "ingest_date")


def write_text_archive(requests: DataFrame, path: str) -> None:
    """Write one line per body, partitioned by ingest date, replacing line breaks with spaces.

    The date partitions in `requests` are fully overwritten, so reruns are idempotent. Readers strip
    a byte-order mark (BOM) from the start of a file, so an extra BOM is prepended if the first line
    starts with one.
    """
    line = replace(replace("body", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    bodies = with_ingest_date(requests).filter(col("body").isNotNull())
    lines = bodies.select(
        line.alias("value"), "ingest_date", lit(False).alias("opens_file")
    )
    has_bom = col("value").startswith(BYTE_ORDER_MARK)
    bom_lines = stage(lines.filter(has_bom))
    lines = lines.filter(~has_bom)

    # A task that reads a single date writes one file, so its first row is the file's first line.
    is_first_line = monotonically_increasing_id() % IDS_PER_TASK == 0
    escaped_line = concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "value")
    for (ingest_date,) in bom_lines.select("ingest_date").distinct().collect():
        daily_bom_lines = bom_lines.filter(col("ingest_date") == ingest_date)
        lines = lines.union(
            daily_bom_lines.select(escaped_line, "ingest_date", is_first_line)
        )

    sorted_lines = lines.sortWithinPartitions("ingest_date", desc("opens_file")).drop(
        "opens_file"
    )
    writer = sorted_lines.write.partitionBy("ingest_date").option(
        "maxRecordsPerFile", 0
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the text archive as one (`ingest_date`, `body`) row per line."""
    schema = "value STRING, ingest_date STRING"
    has_partitions = any(
        name.startswith("ingest_date=") for name in folders.list_children(spark, path)
    )
    lines = (
        spark.read.schema(schema).text(path)
        if has_partitions
        else create_small_dataframe(spark, [], schema)
    )
    return lines.select("ingest_date", col("value").alias("body"))


def summarize_archived_lines(lines: DataFrame) -> DataFrame:
    """Count lines and bytes per ingest date, and the lines a replay would send to each route."""
    routed = with_parsed_log(lines, "body").withColumn("route", route())
    return routed.groupBy("ingest_date").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("body")).alias("text_bytes"),
        count_if(col("route") == START_TOPIC).alias("start_logs"),
        count_if(col("route") == EVENT_TOPIC).alias("event_logs"),
        count_if(col("route") == REJECTED).alias("rejected"),
    )
