"""Exact substring deduplication across documents, using a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk in the graph. A node is a junction if it has multiple incoming or outgoing edges, or if a walk
starts or ends there. The segment between two junctions is a non-branching path, which a walk either
traverses in full or not at all (Minkin, Pham and Medvedev, 2017). A duplicate of any length
therefore reduces to a few paths, with no iteration.

1. Each window is anchored at its minimizer (the n-gram with the smallest hash), which adjacent
   windows usually share. Only windows whose anchor occurs in at least two documents can be
   duplicates, so only those are added to the graph.
2. An aggregation by node finds the junctions, and a join splits the walks into paths at them.
3. The source of a path is its first occurrence. A later occurrence is a duplicate only if its
   SHA-256 digest matches the source's, so hash collisions in the graph cannot remove text.

All aggregations by anchor, node or path use map-side partial aggregation, and all joins on these
keys are plain joins that AQE can split. This handles skew however many documents share a passage.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    char_length,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from firstlight.llm.tables import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from firstlight.llm.words import (
    HASH_MULTIPLIER,
    Words,
    concat_ranges,
    compute_ngram_hashes,
    iter_text_chunks,
)
from firstlight.plans.shaping import stage
from firstlight.plans.workspace import Workspace, workspace

WINDOW_WORDS = 50
KEY_SCHEMA = "doc_id BIGINT, text_hash BIGINT"
ANCHOR_SCHEMA = f"{KEY_SCHEMA}, anchor BIGINT, start INT, stop INT"
NODE_SCHEMA = (
    f"{KEY_SCHEMA}, position INT, node BIGINT, neighbors BIGINT, is_end BOOLEAN"
)
PATH_SCHEMA = f"{KEY_SCHEMA}, start INT, stop INT, first_edge BIGINT, digest BINARY"


def find_duplicate_spans(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least `window_size` words that also occur in a document with a smaller id.

    Returns one row per span with the document key, the word range [`start`, `stop`), and the
    location of the first occurrence (`source_id`, `source_start`). Spans may overlap. Words are
    split on ASCII whitespace and compared exactly.

    Null, empty and short texts produce no spans. Duplicates within a document, or between rows
    with the same id, are ignored. Rows with a null id are neither deduplicated nor used as sources.
    """
    if window_size < 2:
        raise ValueError("a window has at least two words")
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with workspace(docs.sparkSession) as ws:
        candidates = ws.stage(
            texts.join(_find_candidate_windows(texts, window_size, ws), DOCUMENT_KEY)
        )
        with_junctions = candidates.join(
            _find_junction_positions(candidates, window_size, ws), DOCUMENT_KEY
        )
        paths = ws.stage(_map_chunks(with_junctions, _paths, window_size, PATH_SCHEMA))

        first_occurrence = F.min(struct("doc_id", "start", "digest")).alias("source")
        sources = ws.stage(paths.groupBy("first_edge").agg(first_occurrence))
        is_later = col("doc_id") > col("source.doc_id")
        digest_matches = col("digest") == col("source.digest")
        duplicates = paths.join(sources, "first_edge").filter(is_later & digest_matches)
        source_cols = expr("source.doc_id AS source_id"), expr(
            "source.start AS source_start"
        )
        return stage(duplicates.select(*DOCUMENT_KEY, "start", "stop", *source_cols))


def compute_span_removals(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document as a `row` struct, with `kept_text` and the word count `n_removed`.

    `kept_text` is the text without the words in `spans`. Whitespace between the remaining words is
    preserved, and texts without spans are unchanged.
    """
    # Marked nondeterministic so that filtering on the result does not evaluate the UDF twice.
    remove_udf = arrow_udf(
        _remove_spans_from_texts, "text BINARY, n_removed BIGINT"
    ).asNondeterministic()
    with_spans = select_keyed_rows(docs).join(
        stage(_collect_spans_per_document(spans, "spans")), DOCUMENT_KEY, "left"
    )
    affected_text = when(col("spans").isNotNull(), col("row.text").cast("binary"))
    return with_spans.select(
        "row", remove_udf(affected_text, "spans").alias("cut")
    ).select(
        "row",
        coalesce(col("cut.text").cast("string"), "row.text").alias("kept_text"),
        col("cut.n_removed").alias("n_removed"),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from `text`, update `n_chars` if present, and drop rows that lose all words."""
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = char_length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    cleaned = compute_span_removals(docs, spans).filter(
        is_unchanged | (col("kept_text") != "")
    )
    return cleaned.select(row.alias("row")).select("row.*")


def _find_candidate_windows(
    texts: DataFrame, window_size: int, ws: Workspace
) -> DataFrame:
    """Return `windows` per document: ranges of window starts whose anchor is in another document."""
    anchors = ws.stage(_map_chunks(texts, _find_anchors, window_size, ANCHOR_SCHEMA))
    anchor_flags = anchors.groupBy("anchor").agg(
        _has_multiple_values("doc_id").alias("is_shared")
    )
    shared_anchors = ws.stage(anchor_flags.filter("is_shared").select("anchor"))
    return _collect_spans_per_document(
        anchors.join(shared_anchors, "anchor", "left_semi"), "windows"
    )


def _find_junction_positions(
    candidates: DataFrame, window_size: int, ws: Workspace
) -> DataFrame:
    """Return `cuts` per document: the sorted word positions where its walks visit a junction."""
    nodes = _map_chunks(candidates, _extract_nodes, window_size, NODE_SCHEMA)
    is_junction = (_has_multiple_values("neighbors") | bool_or("is_end")).alias(
        "is_junction"
    )
    junctions = (
        nodes.groupBy("node").agg(is_junction).filter("is_junction").select("node")
    )
    junction_visits = nodes.join(ws.stage(junctions), "node", "left_semi")
    return junction_visits.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("position")).alias("cuts")
    )


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _collect_spans_per_document(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "stop")).alias(output_col)
    )


def _map_chunks(
    texts: DataFrame, extract_fn: Callable, window_size: int, schema: str
) -> DataFrame:
    """Run `extract_fn` per chunk to get (row indices, columns), and prepend the document key."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row_indices, columns = extract_fn(
                chunk, Words.of(chunk["text"]), window_size
            )
            yield pa.record_batch(
                {key: chunk[key].take(row_indices) for key in DOCUMENT_KEY} | columns
            )

    return texts.mapInArrow(process_batches, schema)


def _find_anchors(
    chunk: pa.RecordBatch, words: Words, window_size: int
) -> tuple[np.ndarray, dict]:
    """Find runs of consecutive windows that share a minimizer (about one run per 16 words)."""
    ngram_size = max(window_size * 2 // 5, 1)
    min_hashes = compute_ngram_hashes(words.hashes(), ngram_size)
    covered = 1
    n_ngrams = window_size - ngram_size + 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    row_indices, window_starts = words.windows(window_size)
    anchors = min_hashes[window_starts].view(np.int64)
    is_text_start = np.diff(row_indices, prepend=-1) != 0
    run_starts = np.flatnonzero(is_text_start | (np.diff(anchors, prepend=0) != 0))
    starts = (window_starts - words.bounds[row_indices])[run_starts].astype(np.int32)
    lengths = np.diff(run_starts, append=len(anchors)).astype(np.int32)
    runs = {"anchor": anchors[run_starts], "start": starts, "stop": starts + lengths}
    return row_indices[run_starts], runs


def _is_edge(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return a mask of the words in the chunk that start a window included in the graph."""
    starts, stops = (field.to_numpy() for field in chunk["windows"].flatten().flatten())
    text_starts = np.repeat(
        words.bounds[:-1], pc.list_value_length(chunk["windows"]).to_numpy()
    )
    is_edge = np.zeros(words.bounds[-1], bool)
    is_edge[concat_ranges(text_starts + starts, stops - starts)] = True
    return is_edge


def _extract_nodes(
    chunk: pa.RecordBatch, words: Words, window_size: int
) -> tuple[np.ndarray, dict]:
    """Return one row per node visit, with a hash of the words before and after the node."""
    hashes = words.hashes()
    has_out_edge = _is_edge(chunk, words)
    has_in_edge = np.roll(has_out_edge, 1)
    positions = np.flatnonzero(has_in_edge | has_out_edge)
    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
    neighbors = hashes[positions - 1] * HASH_MULTIPLIER + hashes.take(
        positions + window_size - 1, mode="clip"
    )
    return row_indices, {
        "position": (positions - words.bounds[row_indices]).astype(np.int32),
        "node": compute_ngram_hashes(hashes, window_size - 1)[positions].view(np.int64),
        "neighbors": neighbors.view(np.int64),
        "is_end": ~(has_in_edge[positions] & has_out_edge[positions]),
    }


def _paths(
    chunk: pa.RecordBatch, words: Words, window_size: int
) -> tuple[np.ndarray, dict]:
    """Extract the non-branching paths between junctions, each identified by its first edge."""
    row_indices = np.repeat(
        np.arange(len(chunk)), pc.list_value_length(chunk["cuts"]).to_numpy()
    )
    junctions = words.bounds[row_indices] + chunk["cuts"].flatten().to_numpy()
    start_idx = np.flatnonzero(_is_edge(chunk, words)[junctions])
    row_indices = row_indices[start_idx]
    starts = junctions[start_idx]
    stops = junctions[start_idx + 1] + window_size - 1

    buffer, offsets = words.spaced()
    first_edges = [
        buffer[a:b] for a, b in zip(offsets[starts], offsets[starts + window_size])
    ]
    digests = [
        hashlib.sha256(buffer[a:b]).digest()
        for a, b in zip(offsets[starts], offsets[stops])
    ]
    return row_indices, {
        "start": (starts - words.bounds[row_indices]).astype(np.int32),
        "stop": (stops - words.bounds[row_indices]).astype(np.int32),
        "first_edge": np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, first_edges)), np.int64
        ),
        "digest": pa.array(digests, pa.binary()),
    }


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, removed_counts = [], []
    for text, doc_spans in zip(texts, spans):
        cleaned, n_removed = (
            _remove_spans_from_text(text.as_py(), doc_spans.values)
            if doc_spans.is_valid
            else (None, 0)
        )
        cleaned_texts.append(cleaned)
        removed_counts.append(n_removed)
    fields = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_removed"])


def _remove_spans_from_text(text: bytes, spans: pa.StructArray) -> tuple[bytes, int]:
    """Remove every word covered by a span, along with its trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(
        np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1])), len(text)
    )
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(word_offsets))
        for endpoints in spans.flatten()
    )
    is_covered = np.cumsum(start_counts - stop_counts) > 0
    boundaries = [
        0,
        *word_offsets[np.flatnonzero(np.diff(is_covered, prepend=False))],
        len(text),
    ]
    retained_ranges = list(pairwise(boundaries))[::2]
    return b"".join(text[start:stop] for start, stop in retained_ranges).rstrip(), int(
        is_covered.sum()
    )
