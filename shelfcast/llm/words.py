"""Vectorized word tokenization for batches of text, without allocating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE_BYTES = string.whitespace.encode()


def split_words(
    texts: list[bytes], separators: bytes = WHITESPACE_BYTES
) -> pa.ListArray:
    """Split each text into words, lowercasing A-Z. ``separators`` must be ASCII and include the space."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != ord(" ")))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.ListArray.from_arrays(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts])),
        words,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word. Each distinct word is hashed only once."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
