"""A count table indexed by a minimal perfect hash, using 12 bytes plus about 3 bits per entry.

Implements Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Each level is a
bit array. Entries that hash to a slot without a collision set its bit, and colliding entries move to the next level.
An entry's array index is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.bits import BitVector, mix64

SLOTS_PER_ENTRY = 2
MAX_COUNT = 2**32 - 1


class CountTable(NamedTuple):
    """Maps 128-bit hashes to counts. Each hash is split into a key and a fingerprint; the key is not stored."""

    level_sizes: list[int]
    bits: bytes
    fingerprints: bytes
    counts: bytes

    @classmethod
    def of(
        cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountTable:
        """Build a table from one or more distinct entries. Counts are capped at ``MAX_COUNT``."""
        levels = []
        level_indices = []
        pending = np.arange(len(keys))
        while pending.size:
            size = SLOTS_PER_ENTRY * len(pending)
            slots = _hash_to_slots(
                keys[pending], fingerprints[pending], len(levels), size
            )
            levels.append(np.bincount(slots, minlength=size) == 1)
            is_unique = levels[-1][slots]
            level_indices.append(pending[is_unique][slots[is_unique].argsort()])
            pending = pending[~is_unique]
        order = np.concatenate(level_indices)
        return cls(
            [len(level) for level in levels],
            BitVector.of(np.concatenate(levels)).blocks.tobytes(),
            fingerprints[order].astype("<i8").tobytes(),
            np.minimum(counts[order], MAX_COUNT).astype("<u4").tobytes(),
        )

    def probe(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each entry's count. A missing entry may hit a set bit, but fails the fingerprint check and gets 0."""
        bits = BitVector(np.frombuffer(self.bits, "<i8"))
        stored = np.frombuffer(self.fingerprints, "<i8")
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, size in enumerate(self.level_sizes):
            slots = bit_offset + _hash_to_slots(
                keys[pending], fingerprints[pending], level, size
            )
            is_occupied = bits[slots]
            hits = pending[is_occupied]
            ranks = bits.rank(slots[is_occupied])
            counts[hits] = np.frombuffer(self.counts, "<u4")[ranks] * (
                stored[ranks] == fingerprints[hits]
            )
            pending = pending[~is_occupied]
            bit_offset = bit_offset + size
        return counts


def _hash_to_slots(
    keys: np.ndarray, fingerprints: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (
        mix64(mix64(keys.astype(np.uint64) + level) ^ fingerprints.astype(np.uint64))
        % size
    ).astype(np.int64)
