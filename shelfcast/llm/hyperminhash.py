"""HyperMinHash sketches of a text's word shingles, based on Yu and Weber, "MinHash in LogLog Space" (2017).

The leading bits of a shingle's hash select a bucket. Each bucket encodes its minimum hash in a 16-bit register: the
position of the first set bit among the remaining bits, followed by the next ten bits. An empty bucket's register is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfcast.llm.bits import mix64
from shelfcast.llm.chunks import per_text
from shelfcast.llm.words import hash_words, split_words

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
PARITY_WORDS = 16

# The maximum probability that LSH banding misses a pair exactly at the threshold, and the number of standard errors
# an estimate may fall below the threshold before the pair is pruned without verification.
MAX_FALSE_NEGATIVE_RATE = 1e-8
MAX_STANDARD_ERRORS = 6.5

_VALUE_BITS = 52
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "registers": pa.binary()}
)


def sketch(text: Column | str, shingle_size: int) -> Column:
    """Return a struct of the text's ``n_shingles``, a 128-bit ``fingerprint`` of its shingle set, and ``registers``."""

    def build_sketches(texts: list[bytes]) -> list[tuple]:
        sets = list(_shingle_sets(texts, shingle_size))
        return [
            (len(hashes), xxh3_128_digest(hashes), row.tobytes())
            for hashes, row in zip(sets, _build_registers(sets))
        ]

    return per_text(build_sketches, _SKETCH_TYPE, text)


def shingle_hashes(text: Column | str, shingle_size: int) -> Column:
    """Return the hashes of the text's distinct shingles."""

    def hash_shingles(texts: list[bytes]) -> list[np.ndarray]:
        return [hashes.view(np.int64) for hashes in _shingle_sets(texts, shingle_size)]

    return per_text(hash_shingles, pa.list_(pa.int64()), text)


def shingle_parities(text: Column | str, shingle_size: int) -> Column:
    """Return a parity bitmap of ``PARITY_WORDS`` integers, in which each distinct shingle flips one bit."""
    n_bits = 64 * PARITY_WORDS

    def compute_parities(texts: list[bytes]) -> list[np.ndarray]:
        bit_indices = (
            hashes.view(np.int64) % n_bits
            for hashes in _shingle_sets(texts, shingle_size)
        )
        return [
            np.packbits(np.bincount(indices, minlength=n_bits) % 2).view(np.int64)
            for indices in bit_indices
        ]

    return per_text(compute_parities, pa.list_(pa.int64()), text)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Lower-bound two sets' symmetric difference size by the Hamming distance of their :func:`shingle_parities`."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in range(PARITY_WORDS)
    )


def registers_per_band(threshold: float) -> int:
    """Return the widest band (fewest false positives) that meets ``MAX_FALSE_NEGATIVE_RATE`` at the threshold."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: Column | str, threshold: float) -> Column:
    """Return one LSH key per band of a non-empty sketch.

    Sets with a similarity of at least ``threshold`` share a key with high probability.
    """
    width = registers_per_band(threshold)
    n_bands = BUCKETS // width

    def hash_bands(sketches: list[bytes]) -> pa.Array:
        dense = _densify_registers(_unpack_sketches(sketches))
        keys = mix64(np.arange(n_bands, dtype=np.uint64))
        for start in range(0, width * n_bands, n_bands):
            keys = mix64(keys ^ dense[:, start : start + n_bands])
        return pa.ListArray.from_arrays(
            np.arange(len(sketches) + 1) * n_bands, keys.view(np.int64).ravel()
        )

    return per_text(hash_bands, pa.list_(pa.int64()), registers)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return a struct of the estimated ``jaccard`` similarity of two non-empty sketches and the ``n_buckets`` used."""

    def estimate_jaccard(
        left_sketches: list[bytes],
        right_sketches: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        left_regs = _unpack_sketches(left_sketches)
        right_regs = _unpack_sketches(right_sketches.to_pylist())
        both_filled = (left_regs != 0) & (right_regs != 0)
        n_buckets = np.count_nonzero(left_regs | right_regs, axis=1)
        left_fraction = left_sizes.to_numpy() / (
            left_sizes.to_numpy() + right_sizes.to_numpy()
        )
        # Probability that the minimum hashes of two unrelated sets of these sizes round to the same register value.
        p_collision = (
            left_fraction * (1 - left_fraction) / (2 * math.log(2) * 2**MANTISSA_BITS)
        )
        matches = (both_filled & (left_regs == right_regs)).sum(
            axis=1
        ) - p_collision * both_filled.sum(axis=1)
        return pa.StructArray.from_arrays(
            [matches / (1 - p_collision) / n_buckets, n_buckets],
            ["jaccard", "n_buckets"],
        )

    columns = (
        left.registers,
        right.registers.alias("others"),
        left.n_shingles,
        right.n_shingles.alias("other_sizes"),
    )
    return per_text(
        estimate_jaccard,
        pa.struct({"jaccard": pa.float64(), "n_buckets": pa.int64()}),
        *columns,
    )


def may_meet_threshold(threshold: float, jaccard: Column, n_buckets: Column) -> Column:
    """Check whether the Jaccard estimate is at most ``MAX_STANDARD_ERRORS`` standard errors below the threshold."""
    return jaccard >= threshold - MAX_STANDARD_ERRORS * F.sqrt(
        max(threshold * (1 - threshold), 0.05) / n_buckets
    )


def _shingle_sets(texts: list[bytes], shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_size`` words is a single shingle. A text with no words has no shingles.
    """
    words = split_words(texts)
    word_hashes = hash_words(words.values)
    by_width = [word_hashes[:0], word_hashes]
    for offset in range(1, shingle_size):
        by_width.append(mix64(by_width[-1][:-1]) + word_hashes[offset:])
    by_width = [mix64(shingles) for shingles in by_width]
    for start, end in pairwise(words.offsets.to_pylist()):
        width = min(shingle_size, end - start)
        hashes = np.sort(by_width[width][start : end - width + 1])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _build_registers(sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    bucket_starts = np.arange(BUCKETS, dtype=np.uint64) << (64 - BUCKET_BITS)
    min_hashes = np.array(
        [
            (
                hashes.take(hashes.searchsorted(bucket_starts), mode="clip")
                if hashes.size
                else ~bucket_starts
            )
            for hashes in sets
        ]
    )
    values = (min_hashes ^ bucket_starts) >> (64 - BUCKET_BITS - _VALUE_BITS)
    fraction, exponent = np.frexp((values | 1).astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return np.where(
        values < 2**_VALUE_BITS,
        (_VALUE_BITS + 1 - exponent) << MANTISSA_BITS | mantissa,
        0,
    ).astype("<u2")


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index, and fill each empty bucket from the first non-empty one it probes.

    Each bucket has a fixed random probe order, so two sketches are as likely to match on a copied register as on any
    other (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    tagged = (registers | np.arange(BUCKETS, dtype=np.uint32) << 16) * (registers != 0)
    dense, (rows, buckets) = tagged.copy(), np.nonzero(registers == 0)
    for source_buckets in (
        mix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    ):
        dense[rows, buckets] = fill_values = tagged[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def _unpack_sketches(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, BUCKETS)
