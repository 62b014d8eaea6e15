"""A counting quotient filter with bulk construction and lossless merging.

The layout follows Pandey et al., "A General-Purpose Counting Filter" (2017). A fingerprint's high
bits (the quotient) select a home slot, and only the remainder is stored. Remainders with the same
quotient form a sorted run at or after their home slot. Counts above one use extra slots after the
remainder, which this implementation flags in a third bit vector.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from demandflow.llm.arrays import expand_row_indices

_HEADER = "<BBQ"
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """An exact, non-empty multiset of fingerprints that are `bits` bits wide (at most 63)."""

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> Self:
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Sequence[Self]) -> Self:
        """Sum the counts of filters of any size, moving remainder bits to the quotient as needed."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # The stable sort detects each filter's presorted entries and merges them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        totals = np.add.reduceat(counts[order], group_starts)
        return cls._from_sorted(
            fingerprints[order[group_starts]], totals, filters[0].bits
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        min_slots = int((len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD)
        remainder_bits = max(1, bits - min_slots.bit_length())
        n_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        entry_idx, offsets = expand_row_indices(1 + n_digits)
        home_slots = fingerprints[entry_idx] >> remainder_bits
        digits = (counts[entry_idx] - 1) >> (
            np.maximum(offsets - 1, 0) * remainder_bits
        )
        values = np.where(offsets > 0, digits, fingerprints[entry_idx]) & (
            (1 << remainder_bits) - 1
        )
        # Place each value in its home slot or right after the previous value, whichever is later.
        indices = np.arange(len(entry_idx))
        positions = indices + np.maximum.accumulate(home_slots - indices)
        n_slots = max(1 << (bits - remainder_bits), positions[-1] + 1)
        occupied, run_ends, counters = np.zeros((3, n_slots), bool)
        slots = np.zeros(n_slots, "<i8")
        occupied[home_slots] = True
        run_ends[positions] = np.diff(home_slots, append=-1) != 0
        counters[positions] = offsets > 0
        slots[positions] = values
        return cls(bits, remainder_bits, occupied, run_ends, counters, slots)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The run of the nth occupied quotient stops at the nth run end.
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.append(0, ends[:-1]))
        run_idx, offsets = expand_row_indices(ends - starts)
        values = self.slots[starts[run_idx] + offsets]
        is_counter = self.counters[starts[run_idx] + offsets]
        entry_starts = np.flatnonzero(~is_counter)
        entry_idx, digit_idx = expand_row_indices(
            np.diff(entry_starts, append=len(values)) - 1
        )
        counts = np.ones(len(entry_starts), np.int64)
        np.add.at(
            counts, entry_idx, values[is_counter] << (digit_idx * self.remainder_bits)
        )
        return (
            home_slots[run_idx[entry_starts]] << self.remainder_bits
            | values[entry_starts],
            counts,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.bits, self.remainder_bits, len(self.slots))
        packed_flags = np.packbits([self.occupied, self.run_ends, self.counters])
        packed_slots = self.slots.view(np.uint8).reshape(-1, 8)[
            :, : -(-self.remainder_bits // 8)
        ]
        return header + packed_flags.tobytes() + packed_slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        bits, remainder_bits, n_slots = struct.unpack_from(_HEADER, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        packed_flags, packed_slots = np.split(body, [-(-3 * n_slots // 8)])
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, : len(packed_slots) // n_slots] = packed_slots.reshape(n_slots, -1)
        bit_vectors = (
            np.unpackbits(packed_flags, count=3 * n_slots)
            .view(bool)
            .reshape(3, n_slots)
        )
        return cls(bits, remainder_bits, *bit_vectors, slots.view("<i8").ravel())
