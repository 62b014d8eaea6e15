"""One-permutation MinHash fingerprints, computed with built-in SQL functions and no shuffle.

Each shingle is hashed once. The leading bits of the hash select a bin, which keeps its minimum
value (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only
the low bits of each bin are stored, and `likeness` corrects for their random collisions (Li and
König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandflow.errors import ConfigError
from demandflow.llm.columns import bind, text_or_empty

_DIRECT_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprint generator. Fingerprints are comparable only if their settings match."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bins < 2 or self.bins.bit_count() != 1:
            raise ConfigError(
                "shingles need a word, and the bins must be a power of two"
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits < 64:
            raise ConfigError(
                "a bin keeps 1, 2, 4, 8 or 16 bits, and all bins at least 64"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint of `text`, with all bins bit-packed into an array of longs.

        Text is lowercased and split on ASCII whitespace. A text shorter than `shingle_words` forms
        a single shingle, so null, empty and blank texts share a fingerprint.
        """
        words = array_remove(split(lower(text_or_empty(text)), r"\s"), "")
        hashed_words = transform(words, lambda word: xxhash64(word))
        minima = self._minima(bind(hashed_words, self._shingles))
        return bind(bind(minima, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            )
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(mismatch_bits.bitwiseAND(_to_signed_int64(low_bit_mask)))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        return 64 - (self.bins.bit_length() - 1)

    def _shingles(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                lit(self.seed), F.slice(words, start + 1, self.shingle_words)
            ),
        )

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. Sentinels ensure every bin appears."""
        bin_width = 1 << self._value_bits
        sentinels = np.array(
            range(-(2**63) + bin_width - 1, 2**63, bin_width), np.int64
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(bin_width - 1) == bin_width - 1

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, index: Column) -> Column:
                differing_bits = value.bitwiseXOR(get(sorted_hashes, index - 1))
                return (index == 0) | (
                    shiftrightunsigned(differing_bits, self._value_bits) != 0
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = bind(sort_array(concat(hashes, lit(sentinels))), take_first_per_bin)
        return transform(minima, lambda value: when(~is_sentinel(value), value))

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin using a probe sequence that depends only on its index.

        After a fixed number of direct probes, the sequence covers all bins in hash order. This lets
        the fallback find the first non-empty bin without probing the empty ones.
        """

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def fill_bin(bin_min: Column, index: Column) -> Column:
                probes = (
                    get(minima, F.hash(index, lit(attempt)).bitwiseAND(self.bins - 1))
                    for attempt in range(_DIRECT_PROBES)
                )
                ranked_donors = transform(
                    non_empty_bins,
                    lambda donor: struct(xxhash64(index, donor), donor.alias("donor")),
                )
                fallback = get(minima, array_min(ranked_donors)["donor"])
                # Rehash with the bin index so bins filled from the same donor collide independently.
                return coalesce(bin_min, xxhash64(index, coalesce(*probes, fallback)))

            return transform(minima, fill_bin)

        bin_indices = transform(
            minima, lambda value, index: when(value.isNotNull(), index)
        )
        return bind(
            F.filter(bin_indices, lambda index: index.isNotNull()), fill_empty_bins
        )

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_long), lit(0).cast("long"), append_bits
            ),
        )


def fingerprint_documents(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of each row's full text.

    Rows are processed independently, so duplicate rows, null ids and empty input pass through.
    Null text is treated as empty.
    """
    return docs.withColumn(output_col, minhash.fingerprint(text_col))


def fingerprint_to_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
