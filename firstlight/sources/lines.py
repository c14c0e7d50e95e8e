"""Streaming source that reads newline-delimited log files as requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from firstlight.sources.datasets import file_stream_reader


def stream_log_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files under `path` recursively as one request per line, with its source `file`.

    `received_at` is the file's modification time. Request IDs increase in line order from a hash
    of the file path, so duplicate lines get distinct IDs and keep their original order.
    """

    # Spark provides no line numbers for streams, but a task reads each file split in order.
    def assign_request_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines_per_split: dict[int, int] = {}
        for batch in batches:
            ids = batch["request_id"].to_numpy().copy()
            for split, start, count in zip(
                *np.unique(ids, return_index=True, return_counts=True)
            ):
                line_offset = lines_per_split.get(split, 0)
                ids[start : start + count] += np.arange(
                    line_offset, line_offset + count
                )
                lines_per_split[split] = line_offset + count
            yield batch.set_column(0, "request_id", pa.array(ids))

    # A split of n bytes can hold n + 1 lines, so double its offset to avoid ID collisions.
    file_base_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    split_base_id = file_base_id + 2 * col("_metadata.file_block_start")
    lines_df = (
        file_stream_reader(spark, path, max_files)
        .option("recursiveFileLookup", True)
        .text(path)
    )
    requests_df = lines_df.select(
        split_base_id.alias("request_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        lit(None).cast("string").alias("client_ip"),
        col("value").alias("body"),
        col("_metadata.file_path").alias("file"),
    )
    return requests_df.mapInArrow(assign_request_ids, requests_df.schema)
