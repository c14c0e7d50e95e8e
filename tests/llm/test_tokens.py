"""Tests for the encoder, token shards and sequence packing."""

import io
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from firstlight.llm import queries
from firstlight.llm.packing import pack_sequences
from firstlight.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from firstlight.llm.token_shards import (
    read_documents,
    read_token_shards,
    write_token_shards,
)
from firstlight.llm.tokenizer import END_ID, Encoder, tokenizer_path
from firstlight.sources.datasets import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    make_reference_encoder,
    generate_text,
)

BYTES = queries.SHARD_VOCABULARY
WORDS = queries.PACKING_VOCABULARY
FRAGMENTS = [*"aZéÀßÿ×÷'.,!1 \n\t\r\x1c\x85  　́Σİ—漢🙂", "'s", "the", " ", " "]


def unpack_token_ids(content: bytes, width: int = 4) -> list[int]:
    return np.frombuffer(content, f"<u{width}").tolist()


def compute_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def tokenize_sample(sample_dir, vocabulary) -> dict[int, list[int]]:
    encode = make_reference_encoder(vocabulary)
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    sorted_rows = table.sort_by("doc_id").to_pylist()
    return {row["doc_id"]: [*encode(row["text"]), END_ID] for row in sorted_rows}


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_piecewise_encoding_matches_full_text_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("firstlight.llm.tokenizer.REMEMBERED_PIECES", 50)
    encoder = Encoder(spark, tokenizer_path(vocabulary))
    encode = make_reference_encoder(vocabulary)
    fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(
            st.one_of(fragment_texts, fragment_texts, st.text(), st.none()), max_size=6
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), END_ID)
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [[*encode(text), END_ID] for text in texts]

    assert_matches_reference()


def test_shards_round_trip_in_id_order(spark, tmp_path, uncoalesced):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500_000, 1),
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [(7 * n - 20, text) for n, text in enumerate(texts)]
    docs_df = documents(spark, [*rows, rows[9], (None, "no id")])
    manifest_df = write_token_shards(
        docs_df, str(tmp_path), tokenizer_path(BYTES), shard_tokens=1
    )

    encode = make_reference_encoder(BYTES)
    sorted_rows = sorted([*rows, rows[9]], key=lambda row: row[0])
    ids = [[*encode(text), END_ID] for _, text in sorted_rows]
    expected = list(
        zip((row[0] for row in sorted_rows), accumulate(map(len, ids), initial=0), ids)
    )
    actual = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in actual
    ] == expected

    shards = [
        (tmp_path / row.file).read_bytes()
        for row in manifest_df.orderBy("start").collect()
    ]
    reader = zstandard.ZstdDecompressor().stream_reader(
        b"".join(shards), read_across_frames=True
    )
    assert len(shards) > 3
    assert unpack_token_ids(reader.read(), 2) == [
        token for document in ids for token in document
    ]


def test_reads_only_requested_frames_and_ignores_orphan_files(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(30, n)) for n in range(20)])
    shard = (
        write_token_shards(docs_df, str(tmp_path), tokenizer_path(BYTES))
        .orderBy("start")
        .first()
    )
    # Simulate a corrupt first frame and an orphan file left by a failed task.
    content = (tmp_path / shard.file).read_bytes()
    (tmp_path / shard.file).write_bytes(bytes(20) + content[20:])
    (tmp_path / "tokens-of-a-lost-task.zst").write_bytes(content[:50])

    requests_df = create_small_dataframe(
        spark, [(5,), (5,), (19,), (99,), (None,)], "doc_id BIGINT"
    )
    actual = read_documents(str(tmp_path), requests_df).orderBy("doc_id").collect()
    expected = [
        (n, [*make_reference_encoder(BYTES)(generate_text(30, n)), END_ID])
        for n in (5, 19)
    ]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    with pytest.raises(AnalysisException):
        write_token_shards(docs_df, str(tmp_path), tokenizer_path(BYTES))


def test_frame_reader_detects_corruption():
    sink = io.BytesIO()
    content = np.random.default_rng(0).bytes(200)
    writer = FrameWriter(sink, level=1)
    writer.add(-4, content)
    writer.finish()
    intact = sink.getvalue()
    assert FrameReader(io.BytesIO(intact)).content(0) == content
    # Simulate overwritten bytes, truncation at either end and an empty file.
    for corrupted in (intact[:50] + b"??" + intact[52:], intact[:-1], intact[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(corrupted)).content(0)


def test_empty_input(spark, tmp_path):
    docs_df = documents(spark, [])
    assert write_token_shards(docs_df, str(tmp_path), tokenizer_path(BYTES)).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    assert pack_sequences(docs_df, tokenizer_path(WORDS)).isEmpty()


def test_packed_sequences_are_full_and_contain_every_token_once(
    spark, nothing_fits_broadcast
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 1),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "another text"), (None, "no id")]
    packed_df = pack_sequences(
        documents(spark, rows, 5), tokenizer_path(WORDS), 50, pad_id=7
    )
    sequences = packed_df.orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {50}

    reconstructed, token_buffer = Counter(), []
    for row in sequences:
        offsets = list(
            accumulate((segment.length for segment in row.boundaries), initial=0)
        )
        assert [
            *(segment.offset for segment in row.boundaries),
            row.n_tokens,
        ] == offsets
        for segment in row.boundaries:
            assert segment.start == len(token_buffer)
            token_buffer += unpack_token_ids(row.ids, row.id_bytes)[
                segment.offset : segment.offset + segment.length
            ]
            if len(token_buffer) == segment.doc_tokens:
                reconstructed[segment.doc_id, *token_buffer] += 1
                token_buffer = []
    encode = make_reference_encoder(WORDS)
    assert reconstructed == Counter(
        (doc_id, *encode(text), END_ID) for doc_id, text in rows
    )


@pytest.mark.parametrize("n_docs, padding", [(3, [300] * 5), (4, []), (8, [])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, n_docs, padding):
    docs_df = documents(spark, [(n, "") for n in range(n_docs)])
    [row] = pack_sequences(docs_df, tokenizer_path(WORDS), 8, pad_id=300).collect()
    assert unpack_token_ids(row.ids, row.id_bytes) == [END_ID] * n_docs + padding


def test_shard_query_covers_every_document(spark, sample_dir):
    ids = tokenize_sample(sample_dir, BYTES)
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(ids[doc_id]), compute_crc32(ids[doc_id]))
        for doc_id, start in zip(ids, offsets)
    )
    assert collect_multiset(queries.stored_tokens(spark, sample_dir)) == expected


def test_packing_query_covers_every_token(spark, sample_dir):
    ids = tokenize_sample(sample_dir, WORDS)
    token_counts = defaultdict(int)
    for segment in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        assert (segment.start, segment.doc_tokens) == (
            token_counts[segment.doc_id],
            len(ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == compute_crc32(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        assert segment.offset + segment.length <= 4096
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
