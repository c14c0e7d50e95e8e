"""Vectorized word splitting and n-gram hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Regex for Spark's built-in functions that matches the same words as `Words.of`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 * 2**20
# The multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunk_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about 2 MB to limit task memory usage."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from chunk_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    _, offset_buffer, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, large_values.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying `data`. Inverts `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, in O(log ngram_size) array passes.

    Returns one hash per word. Hashes of n-grams that extend past the end of a text are not valid.
    """
    padded = np.concatenate([hashes, np.zeros(ngram_size - 1, np.uint64)])
    combined, covered = padded, 1
    for bit in f"{ngram_size:b}"[1:]:
        shift = np.uint64(pow(int(HASH_MULTIPLIER), covered, 2**64))
        combined = combined[:-covered] * shift + combined[covered:]
        covered = 2 * covered
        if bit == "1":
            combined = combined[:-1] * HASH_MULTIPLIER + padded[covered:]
            covered = covered + 1
    return mix64(combined)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        values = parts.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        offsets = parts.offsets.to_numpy().astype(np.int64)
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(values.filter(is_word), offsets - n_empty_before)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window within a text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return a buffer of all words, each followed by a space, and the words' byte offsets."""
        space, empty = (pa.scalar(text, self.values.type) for text in (" ", ""))
        buffer, offsets = flatten_bytes(
            pc.binary_join_element_wise(self.values, empty, space)
        )
        return memoryview(buffer), offsets
