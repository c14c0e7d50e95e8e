"""Entry points that run the collector jobs against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, regexp_extract

from firstlight.logs import archive, parse
from firstlight.logs.collector import Collector, route_requests
from firstlight.sources.datasets import read_requests, read_table, stream_table
from firstlight.sources.folders import create_scratch_folder
from firstlight.sources.lines import stream_log_lines
from firstlight.streaming.runner import await_all, start_parquet_sink


def collect_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests through the collector and return the routed output."""
    tmp_dir = create_scratch_folder(spark, "collector")
    collector = Collector(spark, f"{tmp_dir}/output", f"{tmp_dir}/progress")
    await_all(collector.start(stream_table(spark, data_dir, "app_logs"), interval=None))
    return collector.routed().select("request_id", "ingest_date", "route", "body")


def raw_archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw requests into the archive, partitioned by ingest date, and read it back."""
    tmp_dir = create_scratch_folder(spark, "collector")
    collector = Collector(spark, f"{tmp_dir}/output", f"{tmp_dir}/progress")
    await_all(
        collector.start_archive(
            stream_table(spark, data_dir, "app_logs"), interval=None
        )
    )
    return collector.archived().select("request_id", "ingest_date", "client_ip", "body")


def raw_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request bodies to daily text files and stream them back, one request per line."""
    tmp_dir = create_scratch_folder(spark, "intake")
    archive.write_text_archive(read_requests(spark, data_dir), f"{tmp_dir}/landed")
    date_col = regexp_extract("file", r"ingest_date=([^/]+)/[^/]+$", 1).alias(
        "ingest_date"
    )
    lines = stream_log_lines(spark, f"{tmp_dir}/landed").select(date_col, "body")
    await_all(
        start_parquet_sink(
            lines, f"{tmp_dir}/taken", [], f"{tmp_dir}/progress", interval=None
        )
    )
    return spark.read.schema(lines.schema).parquet(f"{tmp_dir}/taken")


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request bodies to daily text files and summarize all archived lines."""
    path = create_scratch_folder(spark, "text-archive")
    archive.write_text_archive(read_requests(spark, data_dir), path)
    return archive.summarize_archived_lines(archive.read_text_archive(spark, path))


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the collector and return each request's ingest date, route and rejection reason."""
    routed = route_requests(read_requests(spark, data_dir))
    return routed.select("request_id", "ingest_date", "route", "reason")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw logs into a flattened, typed table."""
    return parse.flatten_logs(read_requests(spark, data_dir))


def log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each typed field in the parsed logs."""
    logs = log_parse(spark, data_dir).drop("request_id", "dt", "hr")
    counts = logs.agg(
        count("*").alias("logs"), *(count(c).alias(c) for c in logs.columns)
    )
    return counts.unpivot("logs", logs.columns, "field_name", "readable")


def event_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid logs by event date and hour, based on the device-reported timestamp."""
    logs = parse.get_usable_logs(read_requests(spark, data_dir))
    return logs.groupBy("dt", "hr").agg(count("*").alias("logs"))


def ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and bytes per ingest date to track archive growth."""
    requests = parse.with_ingest_date(read_table(spark, data_dir, "app_logs"))
    return requests.groupBy("ingest_date").agg(
        count("*").alias("requests"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
    )


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad logs to a quarantine table partitioned by ingest date and read it back."""
    quarantine = archive.quarantine_table(
        spark, create_scratch_folder(spark, "quarantine")
    )
    quarantine.overwrite(parse.get_bad_logs(read_requests(spark, data_dir)))
    return quarantine.read().drop("received_at")
