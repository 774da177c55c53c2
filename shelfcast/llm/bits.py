"""Hash mixing and bit vectors with rank queries, vectorized with NumPy."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.words import lengths_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class BitVector:
    """Bit vector packed into 64-bit blocks, with a prefix popcount per block for rank queries."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks
        self._ones_before = lengths_to_offsets(np.bitwise_count(blocks.view(np.uint64)))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(np.frombuffer(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), "<i8"))

    @property
    def n_ones(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self.blocks[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        block_indices = positions >> 6
        return self._ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & ~(-1 << (positions & 63))
        )
