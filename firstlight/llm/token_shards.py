"""Compressed, sharded storage for a tokenized corpus, with random access by document.

The output directory contains the shards and a Parquet table, `manifest`. Each shard is a seekable
Zstandard file with one frame per document, in ascending `doc_id` order. A frame stores the token
ids as little-endian uint16, or uint32 if the vocabulary requires it.

Each task attempt writes to unique file names, and Spark commits the manifest last, so orphaned
files from a lost executor are never listed or read. Tasks access the directory through
`pyarrow.fs`, so it can be on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from firstlight.llm.prefix_sums import exclusive_prefix_sum
from firstlight.llm.seekable import FrameReader, FrameWriter
from firstlight.llm.tables import select_texts
from firstlight.llm.tokenizer import END_ID, Encoder
from firstlight.llm.words import CHUNK_BYTES, iter_text_chunks
from firstlight.sources.folders import qualify_path

SHARD_TOKENS = 2**27
SHARD_SCHEMA = "file STRING, first_id BIGINT, last_id BIGINT, n_docs BIGINT, n_tokens BIGINT, id_bytes BIGINT"
DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, ids BINARY"


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    tokenizer_file: str,
    eos_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    compression_level: int = 1,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, write the shards and return the manifest.

    A shard is closed shortly after reaching `shard_tokens` tokens. Null and empty texts are stored
    as just `eos_id`. Rows with a duplicate `doc_id` are all stored, in a deterministic order. Rows
    with a null id are dropped because they cannot be looked up. Empty input produces an empty
    manifest. Fails if `shard_dir` already contains a manifest.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_file)
    uri = _resolve_pyarrow_uri(spark, shard_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches)
        for first_chunk in chunks:
            remaining_chunks = chain([first_chunk], chunks)
            yield _write_shard(
                remaining_chunks, uri, encoder, eos_id, shard_tokens, compression_level
            )

    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    # Include the text hash to avoid partition skew when many rows share an id.
    sort_keys = "doc_id", xxhash64("text")
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, SHARD_SCHEMA)
    )
    numbered = shards.withColumn("shard", monotonically_increasing_id())
    manifest = numbered.withColumn(
        "start", exclusive_prefix_sum("n_tokens", [], "shard")
    ).drop("shard")
    manifest.write.parquet(f"{shard_dir}/manifest")
    return read_manifest(spark, shard_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the manifest: one row per shard, with its global token offset in `start`."""
    return spark.read.schema(f"{SHARD_SCHEMA}, start BIGINT").parquet(
        f"{shard_dir}/manifest"
    )


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset) and `ids` (packed uint32)."""
    uri = _resolve_pyarrow_uri(spark, shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(uri, shard, wanted=None)

    manifest = read_manifest(spark, shard_dir)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def read_documents(shard_dir: str, requests: DataFrame) -> DataFrame:
    """Like `read_token_shards`, but decompress only the distinct `doc_id`s in `requests`.

    Unknown and null ids are ignored. The manifest has only one row per file, so it is broadcast.
    """
    spark = requests.sparkSession
    uri = _resolve_pyarrow_uri(spark, shard_dir)
    manifest = spark.sparkContext.broadcast(
        read_manifest(spark, shard_dir).orderBy("start").toArrow()
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = manifest.value
        for batch in batches:
            requested_ids = batch["doc_id"].to_numpy()
            starts = np.searchsorted(
                requested_ids, shards["first_id"].to_numpy(), "left"
            )
            stops = np.searchsorted(
                requested_ids, shards["last_id"].to_numpy(), "right"
            )
            for shard in shards.filter(starts < stops).to_pylist():
                yield from _read_shard(uri, shard, requested_ids)

    doc_ids = requests.select(col("doc_id").cast("long")).dropna().distinct()
    sorted_ids = doc_ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_ids.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _resolve_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI that `pyarrow.fs` accepts."""
    return qualify_path(spark, path).replace("s3a://", "s3://", 1)


def _write_shard(
    chunks: Iterable[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    eos_id: int,
    shard_tokens: int,
    compression_level: int,
) -> pa.RecordBatch:
    """Write chunks until the shard is full, and return its manifest entry."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    n_tokens = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}", None, CHUNK_BYTES
    ) as sink:
        writer = FrameWriter(sink, compression_level)
        for chunk in chunks:
            token_ids, offsets = encoder.encode(chunk["text"], eos_id)
            for doc_id, (start, stop) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets)
            ):
                writer.add(doc_id, token_ids[start:stop].tobytes())
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break
        writer.finish()
    manifest_entry = {
        "file": file_name,
        "first_id": writer.keys[0],
        "last_id": writer.keys[-1],
        "n_docs": len(writer.keys),
        "n_tokens": n_tokens,
        "id_bytes": encoder.dtype.itemsize,
    }
    return pa.RecordBatch.from_pylist([manifest_entry])


def _read_shard(
    uri: str, shard: dict, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    id_bytes = shard["id_bytes"]
    with file_system.open_input_file(f"{path}/{shard['file']}") as source:
        reader = FrameReader(source)
        frames = np.arange(len(reader.keys))
        if wanted is not None:
            frames = frames[np.isin(reader.keys, wanted)]
        split_points = (
            np.flatnonzero(np.diff(reader.content_offsets[frames] // CHUNK_BYTES)) + 1
        )
        for frame_batch in np.split(frames, split_points):
            contents = (
                np.frombuffer(reader.content(frame), f"<u{id_bytes}")
                for frame in frame_batch
            )
            token_ids = pa.array(
                [content.astype("<u4").tobytes() for content in contents], pa.binary()
            )
            starts = shard["start"] + reader.content_offsets[frame_batch] // id_bytes
            yield pa.record_batch(
                {"doc_id": reader.keys[frame_batch], "start": starts, "ids": token_ids}
            )
