"""Optimal segmentation of words into vocabulary pieces.

An Aho-Corasick automaton built from the pieces scans each word once. At each position, its output links list the pieces
that end there, longest first, and each is used to update that position's best score, as in the Viterbi algorithm.

Unigram scores are log probabilities. BPE scores are merge priorities and cannot be summed, so for BPE a piece may
follow another only if running the merges on their characters yields exactly those two pieces. Exactly one path
satisfies this constraint, and it equals the result of running the merges on the whole word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Container, Mapping, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

# An edge key packs the input code point into this many low bits, and the source state into the bits above.
_CHAR_BITS = 21
_MAX_CACHED_PAIRS = 300_000


class PieceSegmenter:
    """Segments words whose characters are all in the vocabulary. States are piece prefixes; 0 is the empty prefix."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float], is_bpe: bool):
        self._no_piece, self._is_bpe = len(scores), is_bpe
        self._priorities = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        self._scores = np.zeros(len(scores)) if is_bpe else np.array(scores, float)
        self._pieces = [""] * (len(scores) + 1)
        states = {"": 0}
        for piece, piece_id in ids.items():
            self._pieces[piece_id] = piece
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))

        def find_longest_piece(text: str) -> int:
            return ids.get(_longest_suffix(text, ids), self._no_piece)

        self._edges = pd.Index(
            [
                states[prefix[:-1]] << _CHAR_BITS | ord(prefix[-1])
                for prefix in states
                if prefix
            ]
        )
        self._failures = np.array(
            [states[_longest_suffix(prefix[1:], states)] for prefix in states]
        )
        self._outputs = np.array([find_longest_piece(prefix) for prefix in states])
        self._output_links = np.array(
            [find_longest_piece(piece[1:]) for piece in self._pieces]
        )
        self._lengths = np.array([len(piece) for piece in self._pieces])

    def of_words(self, words: list[str]) -> pa.ListArray:
        """Return the piece ids for a batch of short words, vectorised across words one character at a time.

        ``best_score`` and ``last_piece`` are indexed by a path's end position. A sentinel entry before each word
        represents its empty path.
        """
        chars = np.frombuffer(" ".join(["", *words]).encode("utf-32-le"), "<u4")
        sizes = np.fromiter(map(len, words), np.int64)
        ends = np.cumsum(sizes + 1) - 1
        best_score = np.full(len(chars), -math.inf)
        last_piece = np.full(len(chars), self._no_piece)
        best_score[ends - sizes] = 0.0
        pos = ends - sizes + 1
        end_pos = ends
        states = np.zeros(len(words), np.int64)
        while len(pos):
            states = self._step(states, chars[pos])
            self._relax(best_score, last_piece, pos, self._outputs[states])
            unfinished = pos < end_pos
            pos = pos[unfinished] + 1
            end_pos = end_pos[unfinished]
            states = states[unfinished]

        on_path, pos = np.zeros(len(chars), bool), ends
        while len(pos):
            on_path[pos] = True
            pos = pos - self._lengths[last_piece[pos]]
            pos = pos[last_piece[pos] != self._no_piece]
        offsets = np.append(0, np.cumsum(on_path)[ends])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), last_piece[on_path].astype(np.int32)
        )

    def of_long_word(self, word: str) -> list[int]:
        """Return the piece ids for one word, avoiding per-step array overhead. Index -1 holds the empty path."""
        edges, failures, outputs, output_links, lengths, scores = self._plain_tables
        best_score = [-math.inf] * len(word) + [0.0]
        last_piece = [self._no_piece] * (len(word) + 1)
        state = 0
        for pos, char in enumerate(map(ord, word)):
            while state and state << _CHAR_BITS | char not in edges:
                state = failures[state]
            state = edges[state << _CHAR_BITS | char]
            piece = outputs[state]
            while piece != self._no_piece:
                prev_pos = pos - lengths[piece]
                score = best_score[prev_pos] + scores[piece]
                if score > best_score[pos] and self._is_allowed(
                    self._pair(last_piece[prev_pos], piece)
                ):
                    best_score[pos], last_piece[pos] = score, piece
                piece = output_links[piece]
        path, pos = [], len(word) - 1
        while pos >= 0:
            path.append(last_piece[pos])
            pos -= lengths[last_piece[pos]]
        return path[::-1]

    def _step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Advance each state one character, following failure links as needed. Edge ``n`` leads to state ``n + 1``."""
        next_states = self._edges.get_indexer(states << _CHAR_BITS | chars) + 1
        unmatched = np.flatnonzero((next_states == 0) & (states != 0))
        if len(unmatched):
            next_states[unmatched] = self._step(
                self._failures[states[unmatched]], chars[unmatched]
            )
        return next_states

    def _relax(
        self,
        best_score: np.ndarray,
        last_piece: np.ndarray,
        pos: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Update each position's best path, trying the longest piece that ends there and then its output links."""
        while len(pos):
            prev_pos = pos - self._lengths[pieces]
            scores = best_score[prev_pos] + self._scores[pieces]
            improved = np.flatnonzero(scores > best_score[pos])
            pair_indices, pairs = pd.factorize(
                self._pair(last_piece[prev_pos[improved]], pieces[improved])
            )
            improved = improved[
                np.fromiter(map(self._is_allowed, pairs.tolist()), bool)[pair_indices]
            ]
            best_score[pos[improved]], last_piece[pos[improved]] = (
                scores[improved],
                pieces[improved],
            )
            pieces = self._output_links[pieces]
            has_link = pieces != self._no_piece
            pos, pieces = pos[has_link], pieces[has_link]

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * len(self._pieces) + right

    @cached_property
    def _plain_tables(self) -> tuple:
        tables = (
            self._failures,
            self._outputs,
            self._output_links,
            self._lengths,
            self._scores,
        )
        return {key: state for state, key in enumerate(self._edges.tolist(), 1)}, *(
            table.tolist() for table in tables
        )

    @cached_property
    def _is_allowed(self) -> Callable[[int], bool]:
        return (
            lru_cache(_MAX_CACHED_PAIRS)(self._survives_merging)
            if self._is_bpe
            else lambda _: True
        )

    def _survives_merging(self, pair_key: int) -> bool:
        """Return whether BPE merges on two pieces' characters reproduce those pieces. The left piece may be absent."""
        left, right = map(self._pieces.__getitem__, divmod(pair_key, len(self._pieces)))
        get_priority = self._priorities.get
        symbols = list(left + right)
        priorities = [
            get_priority(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        while priorities and (max_priority := max(priorities)) > -math.inf:
            pos = priorities.index(max_priority)
            symbols[pos] += symbols.pop(pos + 1)
            del priorities[pos]
            if pos:
                priorities[pos - 1] = get_priority(
                    symbols[pos - 1] + symbols[pos], -math.inf
                )
            if pos < len(priorities):
                priorities[pos] = get_priority(
                    symbols[pos] + symbols[pos + 1], -math.inf
                )
        return symbols[-1] == right


def _longest_suffix(text: str, candidates: Container[str]) -> str:
    while text and text not in candidates:
        text = text[1:]
    return text
