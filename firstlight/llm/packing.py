"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass tokenizes each partition without a shuffle and computes partition-local offsets. A
prefix sum over the partition totals converts them to global offsets, which alone determine each
token's sequence. Only the last sequence is padded.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from firstlight.llm.prefix_sums import compute_block_offsets
from firstlight.llm.tables import select_texts
from firstlight.llm.tokenizer import END_ID, Encoder
from firstlight.llm.words import unflatten_bytes, iter_text_chunks
from firstlight.plans.shaping import broadcast_if_small, stage

SEQUENCE_LENGTH = 4096
BOUNDARY_FIELDS = ["offset", "doc_id", "start", "length", "doc_tokens"]
SEGMENT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and pack the ids into sequences in input order.

    Returns one row per sequence:
      sequence_id  zero-based sequence index.
      ids          little-endian unsigned integers of `id_bytes` bytes each. A short last sequence
                   is padded with `pad_id`, unless its length is a power of two.
      n_tokens     token count, excluding padding.
      boundaries   for each document segment: its `offset` in the sequence, `doc_id`, `start` in
                   the document, `length`, and `doc_tokens`, the length of the whole document.

    Every row is a separate document, including duplicates and rows with a null `doc_id`. A null or
    empty text yields only `eos_id`, and a long text spans multiple sequences. Empty input returns
    an empty result.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)
    id_bytes = encoder.dtype.itemsize
    # Stage so that the partition totals and the segments see the same rows in the same partitions.
    tokens = stage(
        _tokenize_documents(docs, encoder, eos_id).withColumn(
            "block", spark_partition_id()
        )
    )
    offsets = compute_block_offsets(tokens, [], {"block_start": "doc_tokens"})
    joined = tokens.join(broadcast_if_small(offsets), "block")
    segments = _split_into_segments(
        joined, col("block_start") + col("block_offset"), sequence_length, id_bytes
    )

    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct(struct(*BOUNDARY_FIELDS).alias("at"), "ids"))
        ).alias("all"),
    )
    ids = aggregate(
        "all.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    padding = lit(np.array(pad_id, encoder.dtype).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * id_bytes).cast("int"), padding).alias("ids"),
        lit(id_bytes).alias("id_bytes"),
        "n_tokens",
        col("all.at").alias("boundaries"),
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with `ids_crc32`, the CRC-32 of its ids encoded as uint32."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(
                    np.frombuffer(ids.as_buffer(), f"<u{id_bytes}").astype("<u4")
                )
                for ids, id_bytes in zip(batch["ids"], batch["id_bytes"].to_pylist())
            ]
            with_checksums = batch.append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )
            yield with_checksums.select(SEGMENT_COLUMNS)

    id_bytes = col("id_bytes")
    segments = sequences.select("sequence_id", "ids", id_bytes, inline("boundaries"))
    segment_ids = substring(
        "ids", col("offset") * id_bytes + 1, col("length") * id_bytes
    )
    schema = ", ".join(f"{name} BIGINT" for name in SEGMENT_COLUMNS)
    return segments.withColumn("ids", segment_ids).mapInArrow(add_checksums, schema)


def _tokenize_documents(docs: DataFrame, encoder: Encoder, eos_id: int) -> DataFrame:
    """Return each document's token `ids` and `block_offset`, its token offset in its partition."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in iter_text_chunks(batches):
            ids, bounds = encoder.encode(chunk["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "block_offset": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": unflatten_bytes(ids, bounds * ids.itemsize),
                }
            )
            token_offset += len(ids)

    schema = "doc_id BIGINT, block_offset BIGINT, doc_tokens BIGINT, ids BINARY"
    return select_texts(docs).mapInArrow(tokenize, schema)


def _split_into_segments(
    tokens: DataFrame, doc_start: Column, sequence_length: int, id_bytes: int
) -> DataFrame:
    """Return one row per sequence that a document overlaps, given its global offset `doc_start`."""

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    doc_end = doc_start + col("doc_tokens")
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    sequence_ids = sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    return tokens.withColumn("sequence_id", explode(sequence_ids)).select(
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        substring("ids", start * id_bytes + 1, length * id_bytes).alias("ids"),
    )
