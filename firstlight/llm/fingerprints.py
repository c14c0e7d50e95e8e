"""Compact MinHash fingerprints for estimating text similarity, built as column expressions.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once: the top bits select a
bin, and each bin keeps its minimum hash. An empty bin is filled from the first non-empty bin in its
own random probe sequence, which is the same for all texts (optimal densification; Shrivastava,
2017). Only the lowest bits of each value are stored (b-bit MinHash; Li and König, 2010).

All computation is per row, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    bit_count,
    coalesce,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from firstlight.llm.words import WORD_PATTERN

PROBES = 8
HEX_DIGITS_PER_LONG = 16


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` values with `bits` bits each."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self._longs < 1
        ):
            raise ValueError(
                "bins and bits must be powers of two, with 64 bits or more in all"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a hexadecimal fingerprint of the full text, normalized for case and whitespace.

        A text shorter than `shingle_words` words is a single shingle, so null, empty and blank
        texts all share one fingerprint, dissimilar to any other. The result is never null.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        steps = (
            self._sorted_hashes,
            self._bin_minima,
            self._binned,
            self._densified,
            self._packed,
        )
        return reduce(
            _evaluate_once, steps, transform(words, lambda word: xxhash64(word))
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity from two fingerprints, or return null if either is null.

        Different values collide in their stored bits with probability 2 ** -bits. The estimate is
        corrected for this bias and clamped to a minimum of 0.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        field_mask = lit(
            int.from_bytes(lowest_bits.to_bytes(8, "big"), "big", signed=True)
        )

        def long_at(fingerprint: Column | str, index: Column) -> Column:
            digits = substring(
                fingerprint, index * HEX_DIGITS_PER_LONG + 1, HEX_DIGITS_PER_LONG
            )
            return conv(digits, 16, -10).cast("long")

        def count_mismatches(bit_diff: Column) -> Column:
            shifted = (
                shiftrightunsigned(bit_diff, shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(field_mask)
            )

        def estimate_jaccard(pair: Column) -> Column:
            bit_diffs = transform(
                _indices(self._longs),
                lambda i: long_at(pair[0], i).bitwiseXOR(long_at(pair[1], i)),
            )
            mismatches = aggregate(
                bit_diffs, lit(0), lambda acc, x: acc + count_mismatches(x)
            )
            corrected = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
            return _evaluate_once(
                corrected, lambda score: when(score < 0, 0.0).otherwise(score)
            )

        return _evaluate_once(array(left, right), estimate_jaccard)

    @property
    def _longs(self) -> int:
        return self.bins * self.bits // 64

    def _bin_of(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _sorted_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        hashes = transform(
            starts, lambda i: xxhash64(F.slice(words, i, self.shingle_words))
        )
        return sort_array(hashes)

    def _bin_minima(self, hashes: Column) -> Column:
        def is_first_in_bin(value: Column, index: Column) -> Column:
            return ~self._bin_of(value).eqNullSafe(self._bin_of(get(hashes, index - 1)))

        return F.filter(hashes, is_first_in_bin)

    def _binned(self, minima: Column) -> Column:
        """Return an array with one value per bin, using null for empty bins."""
        return _evaluate_once(
            map_from_arrays(
                transform(minima, lambda value: self._bin_of(value)), minima
            ),
            lambda by_bin: transform(
                _indices(self.bins), lambda i: try_element_at(by_bin, i)
            ),
        )

    def _densified(self, values: Column) -> Column:
        """Fill the empty bins from non-empty ones.

        A column expression cannot loop until a probe succeeds. After `PROBES` attempts, the search
        falls back to all bins in hash order, where the first hit is a minimum over the non-empty
        bins. Either way, every non-empty bin is equally likely to be chosen.

        A copied value is rehashed with its new bin index. Otherwise a chance collision in the
        stored bits of two values would repeat in every bin they are copied to.
        """

        def get_fill_value(bin_index: Column, non_empty: Column) -> Column:
            def probe(acc: Column, attempt: Column) -> Column:
                return coalesce(
                    acc, get(values, self._bin_of(xxhash64(bin_index, attempt)))
                )

            def with_sort_key(value: Column) -> Column:
                return array(xxhash64(bin_index, self._bin_of(value) + PROBES), value)

            probed = aggregate(_indices(PROBES), lit(None).cast("long"), probe)
            source_value = coalesce(
                probed, array_min(transform(non_empty, with_sort_key))[1]
            )
            return xxhash64(bin_index, source_value)

        def fill_empty_bins(non_empty: Column) -> Column:
            return transform(
                values, lambda x, i: coalesce(x, get_fill_value(i, non_empty))
            )

        return _evaluate_once(array_compact(values), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        fields_per_long = 64 // self.bits

        def append_field(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_to_hex(index: Column) -> Column:
            fields = F.slice(values, index * fields_per_long + 1, fields_per_long)
            packed = aggregate(fields, lit(0).cast("long"), append_field)
            return lpad(F.hex(packed), HEX_DIGITS_PER_LONG, "0")

        return lower(array_join(transform(_indices(self._longs), pack_to_hex), ""))


def _indices(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a variable for `func`, so lambdas do not recompute it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]
