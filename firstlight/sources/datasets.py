"""Schemas and readers for the input tables.

Each table is stored in the data directory as `NAME.parquet`, either a file or a directory.
"""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from firstlight.sources import folders

REQUEST_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, client_ip STRING, body STRING"
)
RECORD_SCHEMA = "topic STRING, partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP, payload STRING"
COMMIT_SCHEMA = (
    "commit_id BIGINT, committed_at TIMESTAMP, topic STRING, group_id STRING,"
    " partition_id BIGINT, next_offset BIGINT"
)
DAU_SCHEMA = (
    "doc_id STRING, index_day STRING, mid STRING, uid STRING, ar STRING, ch STRING, vc STRING,"
    " dt STRING, hr STRING, ts BIGINT"
)

SCHEMAS = {
    "app_logs": REQUEST_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "dau_store": DAU_SCHEMA,
    "dau_writes": f"write_id BIGINT, {DAU_SCHEMA}",
    "report_requests": "report_id BIGINT, endpoint STRING, report_date STRING",
    "films": "film_id BIGINT, title STRING, score DOUBLE, actor_list ARRAY<STRUCT<name: STRING>>",
    "search_requests": (
        "search_id BIGINT, match_text STRING, actor_name STRING, page_from INT, page_size INT"
    ),
    "doc_puts": "put_id BIGINT, index_name STRING, doc_id STRING, ip STRING, http_method STRING",
    "log_repairs": "repair_id BIGINT, request_id BIGINT, repaired_at TIMESTAMP, body STRING",
}

# Spark's minimum split size is twice this, so less input per core leaves half the cores idle.
MIN_BYTES_PER_CORE = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(
    df: DataFrame, key: str, bytes_per_core: int = MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a file scan that is too small for Spark to split, so parsing uses all cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= num_cores:
        return df
    total_bytes = sum(folders.size_in_bytes(spark, unquote(file)) for file in files)
    return (
        df.repartition(num_cores, key)
        if total_bytes < num_cores * bytes_per_core
        else df
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's requests, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "app_logs"), "request_id")


def read_dau_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the DAU rows written by previous runs."""
    return read_table(spark, data_dir, "dau_store")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in place, with no ordering guarantee."""
    # The file source accepts a directory or a glob but not a single file, hence the braces.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def file_stream_reader(
    spark: SparkSession, path: str, max_files: int | None
) -> DataStreamReader:
    """Create `path` if missing and return a reader for the oldest `max_files` files per batch."""
    folders.make_folder(spark, path)
    return spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory."""
    return file_stream_reader(spark, path, max_files).schema(schema).parquet(path)


def stream_records(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream topic records from files, optionally partitioned by `topic` and `partition_id`."""
    record_schema = StructType.fromDDL(RECORD_SCHEMA)
    # Spark puts partition columns last, and a stream's column order is fixed.
    read_schema = StructType(record_schema.fields[2:] + record_schema.fields[:2])
    return stream_folder(spark, path, read_schema, max_files).select(
        *record_schema.names
    )


def stream_requests(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream requests recursively from a directory, such as a date-partitioned archive."""
    reader = file_stream_reader(spark, path, max_files).option(
        "recursiveFileLookup", True
    )
    return reader.schema(REQUEST_SCHEMA).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
