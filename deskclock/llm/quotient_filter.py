"""A counting quotient filter (Pandey et al., "A General-Purpose Counting Filter", 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or right after the
previous run. A remainder that occurs more than once is followed by a counter slot. Fingerprints
are stored losslessly, so filters of any size can be merged exactly by merging their sorted entries.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_LOAD_FACTOR = 0.9

_HEADER = struct.Struct("<BBBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide."""

    bits: int
    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    """Whether each slot is the home slot of a run."""
    run_end: np.ndarray
    """Whether each slot is the last slot of a run."""
    counter: np.ndarray
    """Whether each slot holds the count of the preceding remainder."""

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "CountingQuotientFilter":
        """Build a filter from one or more fingerprints, which may be unsorted or duplicated."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters with the same fingerprint width, summing their counts."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        order = np.argsort(
            fingerprints, kind="stable"
        )  # Merges the already sorted runs
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(
            np.r_[True, fingerprints[1:] != fingerprints[:-1]]
        )
        totals = np.add.reduceat(counts, group_starts)
        return cls._of_sorted(fingerprints[group_starts], totals, filters[0].bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        run_ends = np.flatnonzero(self.run_end) + 1
        run_lengths = run_ends - np.maximum(home_slots, np.r_[0, run_ends[:-1]])
        used_slots = np.repeat(
            run_ends - np.cumsum(run_lengths), run_lengths
        ) + np.arange(run_lengths.sum())
        values = self.slots[used_slots]
        is_counter = self.counter[used_slots]
        counts = np.ones(len(used_slots), np.int64)
        counts[np.flatnonzero(is_counter) - 1] = values[is_counter]
        quotients = np.repeat(home_slots, run_lengths).astype(np.uint64)
        fingerprints = quotients << np.uint64(self.bits - self.quotient_bits) | values
        return fingerprints[~is_counter], counts[~is_counter]

    def to_bytes(self) -> bytes:
        """Serialize each slot as three flag bits plus as many bytes as the largest value needs."""
        width = (int(self.slots.max()).bit_length() + 7) // 8
        header = _HEADER.pack(self.bits, self.quotient_bits, width, len(self.slots))
        values = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        flags = np.packbits([self.occupied, self.run_end, self.counter])
        return header + values.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        bits, quotient_bits, width, num_slots = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        values = np.zeros((num_slots, 8), np.uint8)
        values[:, :width] = body[: num_slots * width].reshape(num_slots, width)
        flags = (
            np.unpackbits(body[num_slots * width :], count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        return cls(bits, quotient_bits, values.view("<u8").ravel(), *flags)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "CountingQuotientFilter":
        entry_indices = np.repeat(np.arange(len(counts)), np.where(counts > 1, 2, 1))
        is_counter = np.r_[False, entry_indices[1:] == entry_indices[:-1]]
        quotient_bits = min(
            bits, int(len(entry_indices) / MAX_LOAD_FACTOR).bit_length()
        )
        quotients, remainders = np.divmod(
            fingerprints[entry_indices], np.uint64(1 << bits - quotient_bits)
        )
        home_slots = quotients.astype(np.int64)
        rank = np.arange(len(entry_indices))
        positions = rank + np.maximum.accumulate(home_slots - rank)

        slots = np.zeros(positions[-1] + 1, np.uint64)
        slots[positions] = np.where(
            is_counter, counts[entry_indices].astype(np.uint64), remainders
        )
        occupied, run_end, counter = np.zeros((3, len(slots)), bool)
        occupied[home_slots] = True
        run_end[positions[np.r_[home_slots[1:] != home_slots[:-1], True]]] = True
        counter[positions[is_counter]] = True
        return cls(bits, quotient_bits, slots, occupied, run_end, counter)
