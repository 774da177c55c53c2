"""Benchmark decontamination: find and remove passages that a corpus shares with benchmark items.

Each task builds an FM-index per shard (a few megabytes of document text) and searches it for all benchmark n-grams.
Matching is exact. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
differences in punctuation and whitespace do not prevent a match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.chunks import ROW_BYTES, decoded, per_text
from shelfcast.llm.expressions import replace_spans
from shelfcast.llm.fm_index import FMIndex
from shelfcast.llm.rows import (
    MAX_BROADCAST_KEYS,
    add_struct_fields,
    join_row_results,
    row_key,
)
from shelfcast.llm.words import lengths_to_offsets, split_words
from shelfcast.session import broadcast_if_small

NGRAM_SIZE = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 16 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")
_END_OF_TEXT, _FIRST_WORD = 1, 2

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "start_word", "end_word"), pa.int32())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of ``ngram_size`` consecutive words from a benchmark item (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (merged matches, as code point and word
    offsets), ``item_ids`` (matched ids, as sorted strings) and ``contaminated`` (at least ``percent`` percent of the
    words matched).

    Items shorter than ``ngram_size`` are matched in full, and items without words are skipped. Items with a null id
    still match but are omitted from ``item_ids``; duplicate items count once. Null or empty text has no words and is
    not contaminated. Rows are evaluated independently, regardless of id. Input columns that share a name with an
    output column are overwritten, and empty input produces empty output.

    Tasks receive at most ``block_bytes`` of the benchmark at a time; each additional block requires another pass.
    """
    flagged_df = None
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):
        compute_overlap = partial(
            per_text, _NgramIndex.of(items, ngram_size).overlaps, _OVERLAP_TYPE, "text"
        )
        if flagged_df is None:
            flagged_df = add_struct_fields(
                docs, compute_overlap(F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE)))
            )
        else:
            matches_df = (
                flagged_df.where("n_hit > 0")
                .select(row_key(), F.struct(*_OVERLAP_TYPE.names).alias("hit"))
                .distinct()
            )
            row_size = F.size("hit.spans") + F.size("hit.item_ids")
            flagged_df = join_row_results(
                docs,
                broadcast_if_small(matches_df, MAX_BROADCAST_KEYS, row_size),
                compute_overlap,
            )
    n_hit = F.col("n_hit")
    return flagged_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    )


def remove_contamination(flagged_df: DataFrame) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and remove matched spans from the remaining texts."""
    cleaned_text = replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(""))
    return flagged_df.where(~F.col("contaminated")).withColumn("text", cleaned_text)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield items in size-bounded blocks, or one empty block if there are none. Oversized items get their own block."""
    items_df = benchmark_df.where("text != ''").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, current_bytes = [], 0
    for item in items_df.toLocalIterator():
        if block and current_bytes + len(item.text) > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += len(item.text) + ROW_BYTES
    yield block


@dataclass(frozen=True)
class _NgramIndex:
    """N-grams of a benchmark block. ``words`` holds the items' concatenated words as indices into ``vocabulary``."""

    item_ids: list[str | None]
    item_starts: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: list[Row], ngram_size: int) -> _NgramIndex:
        words = split_words([item.text for item in items], _SEPARATORS)
        encoded = words.values.dictionary_encode()
        starts = words.offsets.to_numpy()
        word_counts = np.diff(starts)
        lengths = np.minimum(word_counts, ngram_size).repeat(word_counts)
        ends = np.arange(1, len(encoded) + 1, dtype=np.int32)
        is_within_item = ends - lengths >= starts[:-1].repeat(word_counts)
        ids = [item.item_id for item in items]
        return cls(
            ids,
            starts,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ends[is_within_item],
            lengths[is_within_item],
        )

    def overlaps(self, texts: list[bytes], previous_overlaps: pa.Array) -> list[dict]:
        """Compute each text's overlap with these n-grams and merge it with the results from previous blocks."""
        words = split_words(texts, _SEPARATORS)
        word_spans = defaultdict(list)
        item_ids = defaultdict(set)
        for text_indices, starts, length, ids in self._occurrences(words):
            for text_idx, start in zip(text_indices, starts):
                word_spans[text_idx].append((start, start + length))
            for text_idx in set(text_indices):
                item_ids[text_idx] |= ids
        for text_idx, previous in enumerate(previous_overlaps.to_pylist()):
            if previous:
                word_spans[text_idx] += [
                    (span["start_word"], span["end_word"]) for span in previous["spans"]
                ]
                item_ids[text_idx].update(previous["item_ids"])
        word_counts = np.diff(words.offsets).tolist()
        return [
            _summarise_overlap(text, word_counts[i], word_spans[i], item_ids[i])
            for i, text in enumerate(texts)
        ]

    def _occurrences(
        self, words: pa.ListArray
    ) -> Iterator[tuple[list[int], list[int], int, set[str | None]]]:
        """Yield (text indices, start word offsets, length, item ids) for each distinct n-gram matched in a shard."""
        encoded = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD, offsets[1:], _END_OF_TEXT
            )
        )
        matches = self._search(index, encoded.dictionary)
        if not matches:
            return
        positions = index.locate(
            np.concatenate([np.arange(low, high) for low, high, _ in matches])
        )
        text_starts = offsets + np.arange(len(offsets))
        text_indices = text_starts.searchsorted(positions, "right") - 1
        text_indices, starts = (
            text_indices.tolist(),
            (positions - text_starts[text_indices]).tolist(),
        )
        bounds = lengths_to_offsets([high - low for low, high, _ in matches])
        for (*_, length), ids, begin, end in zip(
            matches, matches.values(), bounds, bounds[1:]
        ):
            yield text_indices[begin:end], starts[begin:end], length, ids

    def _search(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> dict[tuple[int, int, int], set[str | None]]:
        """Search the FM-index and return the matching item ids, keyed by suffix array range and n-gram length."""
        symbols = (
            pc.add(pc.index_in(self.vocabulary, vocabulary), _FIRST_WORD)
            .fill_null(0)
            .to_numpy()[self.words]
        )
        oov_prefix_counts = lengths_to_offsets(symbols == 0)
        is_in_vocabulary = (
            oov_prefix_counts[self.ends] == oov_prefix_counts[self.ends - self.lengths]
        )
        ends = self.ends[is_in_vocabulary]
        lengths = self.lengths[is_in_vocabulary]
        lows, highs = index.search(symbols, ends, lengths)
        item_indices = self.item_starts.searchsorted(ends) - 1
        matches = defaultdict(set)
        for low, high, length, item_idx in np.column_stack(
            [lows, highs, lengths, item_indices]
        )[lows < highs].tolist():
            matches[low, high, length].add(self.item_ids[item_idx])
        return matches


def _summarise_overlap(
    text: bytes,
    n_words: int,
    word_spans: list[tuple[int, int]],
    item_ids: set[str | None],
) -> dict:
    """Build the overlap result for one text, merging overlapping or adjacent word spans."""
    merged_spans: list[list[int]] = []
    for start, end in sorted(word_spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    char_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(decoded(text))]
        if merged_spans
        else []
    )
    return {
        "n_words": n_words,
        "n_hit": sum(end - start for start, end in merged_spans),
        "item_ids": sorted(item_ids - {None}),
        "spans": [
            (char_offsets[start][0], char_offsets[end - 1][1], start, end)
            for start, end in merged_spans
        ],
    }
