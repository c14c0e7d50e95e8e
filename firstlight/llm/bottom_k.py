"""Bottom-k sketches for estimating the Jaccard similarity of shingle sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, least, lit

from firstlight.llm.words import Words, compute_ngram_hashes

NO_LIMIT = np.iinfo(np.int64).max
PARITY_BITS_PER_SHINGLE = 8
MAX_PARITY_BITS = 2**17
PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class BottomK:
    """Keeps a text's `k` smallest shingle hashes to find pairs at a Jaccard threshold of `percent`.

    The filters have a false negative rate of about `miss_rate` for pairs exactly at the threshold,
    and a much lower rate for more similar pairs. Short texts have no false negatives.
    """

    k: int = 128
    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-7

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's `n_shingles`, `sketch` and full-set `digest` (null if empty)."""
        hash_sets = list(self._hashed_sets(texts))
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in hash_sets
        ]
        return {
            "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "sketch": pa.array(
                [hashes[: self.k] for hashes in hash_sets], pa.list_(pa.int64())
            ),
        }

    def parities(self, texts: pa.Array) -> pa.Array:
        """Build a bitmap per text, where a bit is set if an odd number of shingles hash to it."""
        bitmaps = []
        for hashes in self._hashed_sets(texts):
            target_bits = 1 << (PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length()
            n_bits = np.clip(target_bits, 64, MAX_PARITY_BITS)
            bitmaps.append(
                np.packbits(
                    np.bincount(hashes % n_bits, minlength=n_bits) % 2
                ).tobytes()
            )
        return pa.array(bitmaps, pa.binary())

    def least_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum overlap between a set's sketch and that of any similar set."""
        max_difference = floor(n_shingles * (100 - self.percent) / self.percent)
        sampled_overlap = self.k - least(
            max_difference, lit(int(self._tolerance[self.k]))
        )
        return least(ceil(n_shingles * self.percent / 100), sampled_overlap).cast("int")

    def may_be_similar(
        self,
        sketches: Sequence[np.ndarray],
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a candidate mask and Jaccard estimates for all `left` and `right` index pairs.

        Up to the lower of their maximum hashes, two sketches contain the full union of their sets.
        That union sketch is a random sample, and the fraction present in both is the estimate.
        """
        hash_cutoffs = np.where(
            sizes > self.k, [sketch[-1] for sketch in sketches], NO_LIMIT
        )

        def count_within_cutoff(
            indices: np.ndarray, other_indices: np.ndarray
        ) -> np.ndarray:
            counts = [
                sketches[i].searchsorted(hash_cutoffs[other_indices], "right")
                for i in indices
            ]
            return np.array(counts, np.int64).reshape(len(indices), len(other_indices))

        overlap = _count_overlaps(sketches, left, right)
        sample_size = (
            count_within_cutoff(left, right)
            + count_within_cutoff(right, left).T
            - overlap
        )
        size_a = sizes[left, None]
        size_b = sizes[None, right]
        passes_size_filter = 100 * np.minimum(
            size_a, size_b
        ) >= self.percent * np.maximum(size_a, size_b)
        max_mismatches = np.minimum(
            self._tolerance[sample_size], self._most_different(size_a, size_b)
        )
        passes_sample_filter = sample_size - overlap <= max_mismatches
        return passes_size_filter & passes_sample_filter, overlap / sample_size

    def parities_fit(
        self, parities: Sequence[bytes], sizes: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair `(a, b)` passes the parity bitmap filter.

        Every differing bit implies a shingle that is in only one of the sets (Sandes, Teodoro and
        Melo, 2020), so this has no false negatives and rejects near misses that sampling cannot.
        """
        bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
        lengths = np.array([len(bitmap) for bitmap in bitmaps])
        min_lengths = np.minimum(lengths[a], lengths[b])
        hamming_distances = np.zeros(len(a), np.int64)
        for length in np.unique(min_lengths):
            folded = np.zeros((len(bitmaps), length), np.uint64)
            for i in np.flatnonzero(lengths >= length):
                folded[i] = np.bitwise_xor.reduce(bitmaps[i].reshape(-1, length))
            pairs = np.flatnonzero(min_lengths == length)
            for batch in np.split(
                pairs, range(PAIR_BATCH_SIZE, len(pairs), PAIR_BATCH_SIZE)
            ):
                hamming_distances[batch] = np.bitwise_count(
                    folded[a[batch]] ^ folded[b[batch]]
                ).sum(axis=1)
        return hamming_distances <= self._most_different(sizes[a], sizes[b])

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of `text`."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_similar(self, a: set, b: set) -> bool:
        overlap = len(a & b)
        return 100 * overlap >= self.percent * (len(a) + len(b) - overlap)

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text, in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = compute_ngram_hashes(word_hashes, self.shingle_words).view(
            np.int64
        )
        for start, stop in pairwise(words.bounds):
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                text_digest = (
                    xxhash.xxh3_64_digest(word_hashes[start:stop])
                    if stop > start
                    else b""
                )
                yield np.frombuffer(text_digest, np.int64)

    def _most_different(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return (size_a + size_b) * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def _tolerance(self) -> np.ndarray:
        """The maximum number of mismatches allowed for a similar pair, indexed by sample size."""
        mismatch_rate = 1 - self.percent / 100
        binomial_pmf, limits = np.ones(1), []
        for _ in range(2 * self.k + 1):
            tail_probs = np.cumsum(binomial_pmf[::-1])[::-1]
            limits.append(np.flatnonzero(tail_probs > self.miss_rate)[-1])
            binomial_pmf = np.convolve(binomial_pmf, [1 - mismatch_rate, mismatch_rate])
        return np.array(limits)


def _count_overlaps(
    sketches: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shared hashes for all pairs of different sketches using a matrix product."""
    sketch_ids = np.repeat(
        np.arange(len(sketches)), [len(sketch) for sketch in sketches]
    )
    _, hash_ids, counts = np.unique(
        np.concatenate(sketches), return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    column_indices = np.cumsum(is_repeated) - 1
    shared_mask = is_repeated[hash_ids]
    incidence_matrix = np.zeros((len(sketches), is_repeated.sum()), np.float32)
    incidence_matrix[sketch_ids[shared_mask], column_indices[hash_ids[shared_mask]]] = 1
    return (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int64)
