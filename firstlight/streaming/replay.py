"""Replay a stored table through a streaming job to simulate live input.

A table's files are unordered, but watermarks and first-arrival deduplication depend on order. The
table is therefore split by arrival time into a few loads. Each load is written to a landing
directory, and the job is restarted from its checkpoint to process it.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from firstlight.functions.times import SECOND_MS
from firstlight.sources import folders
from firstlight.sources.datasets import repartition_small_scan, stream_folder
from firstlight.sources.folders import create_scratch_folder
from firstlight.streaming.runner import Queries, await_all
from firstlight.topics.records import RECORD_ORDER

DEFAULT_LOADS = 2
MAX_BATCH_RECORDS = 10_000_000
# Scans up to this size get one task per core, and a load from a time-ordered table uses only some.
SPLIT_BYTES = 128 * 2**20

StartJob = Callable[[DataFrame, None], Queries]


def split_requests_into_loads(
    requests: DataFrame, count: int = DEFAULT_LOADS
) -> list[DataFrame]:
    """Split the collector's requests into loads of roughly equal size, oldest first."""
    split_points = _compute_split_points(requests, "received_at", count)
    return _split_by_arrival(
        repartition_small_scan(requests, "request_id", SPLIT_BYTES),
        "received_at",
        split_points,
    )


def split_records_into_loads(
    records: DataFrame, count: int = DEFAULT_LOADS
) -> list[DataFrame]:
    """Split topic records into loads of roughly equal size, oldest first."""
    split_points = _compute_split_points(records, "appended_at", count)
    return _split_by_arrival(
        repartition_small_scan(records, "record_offset", SPLIT_BYTES),
        "appended_at",
        split_points,
    )


def stream_backlog(
    records: DataFrame, batches: int, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Write all records to a landing directory and stream them in arrival order.

    The stream has about `batches` micro-batches, or more if a batch would exceed `max_records`.
    """
    spark = records.sparkSession
    landing_dir = create_scratch_folder(spark, "inbox")
    files_per_batch = spark.sparkContext.defaultParallelism
    records_per_file = max(
        min(
            math.ceil(records.count() / batches / files_per_batch),
            max_records // files_per_batch,
        ),
        1,
    )
    writer = records.orderBy(*RECORD_ORDER).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.mode("append").parquet(landing_dir)
    # The file source orders by modification time, so reset those times after the parallel write.
    part_files = [
        name
        for name in folders.list_children(spark, landing_dir)
        if name.startswith("part-")
    ]
    for file_index, name in enumerate(
        sorted(part_files, key=_task_and_file_number), start=1
    ):
        folders.set_modification_time(
            spark, f"{landing_dir}/{name}", file_index * SECOND_MS
        )
    return stream_folder(spark, landing_dir, records.schema, max_files=files_per_batch)


def land_loads_incrementally(loads: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append the loads to a new landing directory one at a time, yielding its stream after each."""
    spark = loads[0].sparkSession
    landing_dir = create_scratch_folder(spark, "inbox")
    stream = stream_folder(spark, landing_dir, loads[0].schema)
    for load in loads:
        load.write.mode("append").parquet(landing_dir)
        yield stream


def replay(loads: Sequence[DataFrame], start_job: StartJob) -> None:
    """Run a job to completion on each load. `start_job` takes the stream and a trigger interval."""
    for stream in land_loads_incrementally(loads):
        await_all(start_job(stream, None))


def _compute_split_points(df: DataFrame, arrival_col: str, count: int) -> list[Column]:
    if count < 2:
        return []
    probabilities = [i / count for i in range(1, count)]
    quantiles = df.select(
        percentile_approx(unix_micros(arrival_col), probabilities, 1000)
    ).first()[0]
    return [timestamp_micros(lit(micros)) for micros in sorted(set(quantiles or []))]


def _split_by_arrival(
    df: DataFrame, arrival_col: str, split_points: list[Column]
) -> list[DataFrame]:
    loads, remaining_df = [], df
    for split_point in split_points:
        loads.append(remaining_df.filter(col(arrival_col) <= split_point))
        remaining_df = df.filter(col(arrival_col) > split_point)
    return [*loads, remaining_df]


def _task_and_file_number(name: str) -> list[int]:
    return [
        int(number) for number in re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    ]
