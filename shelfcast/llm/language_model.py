"""Document scoring with a prediction by partial matching (PPM) model and a unigram baseline.

PPM predicts each byte from the longest preceding context seen in training. If the byte never followed that context,
the model applies an *escape* probability and backs off to the next shorter one, *excluding* bytes already ruled out.
Escape probabilities use method D (Howard, 1993): each distinct byte in a context gives half a count to the escape.

The context trie is stored as one DataFrame per depth and grows with the corpus. A node has at most 256 siblings and is
the suffix of at most 256 nodes at the next depth, so joins and windows cannot be skewed. The log probability of each
distinct (context, byte) pair is computed once, then summed per document.

Both models split a text into words, lowercase A-Z, and append an end marker.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.key_tables import count_keys, sum_over_keys
from shelfcast.llm.words import hash_words, lengths_to_offsets, split_words
from shelfcast.session import materialize

ORDER = 4
MAX_ORDER = 6
MAX_BROADCAST_KEYS = 500_000

# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
_END_MARKER = b"\xff"


def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    max_sent_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each text using contexts of up to ``order`` bytes, trained on the rows where ``is_training`` is true.

    Replaces ``text`` with ``score`` (log10 probability), ``n_bytes`` (including the end marker) and ``bits_per_byte``.

    A null or empty text is scored as just the end marker. Every row counts separately in training and scoring,
    including duplicates and rows without an id. With no training rows, each byte costs 8 bits. Existing columns with
    an output column's name are overwritten. Empty input produces empty output.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    key_fn = partial(_byte_ngram_keys, order=order)
    log_probs = materialize(
        _with_log_probabilities(count_keys(docs, key_fn, is_training), order),
        "ppm-prices",
    )
    log_probs = log_probs.withColumn("n_bytes", F.lit(1).cast("long"))
    scored = sum_over_keys(docs, key_fn, log_probs, ["score", "n_bytes"], max_sent_keys)
    return scored.withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes")
    )


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    max_sent_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each text with a baseline unigram model using additive ``smoothing``.

    Replaces ``text`` with ``base_score`` (log10 probability), ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens`` (total training tokens). The end marker counts as a token, and unseen words share one pseudocount.
    Words are keyed by a 64-bit hash to bound the key size. Edge cases are handled as in :func:`ppm_scores`.
    """
    counts = count_keys(docs, _hashed_words, is_training)
    n_train = F.col("n_train")
    total, vocab_size = counts.agg(
        F.coalesce(F.sum(n_train), F.lit(0)), F.count_if(n_train > 0)
    ).first()
    value_exprs = {
        "n_tokens": F.lit(1).cast("long"),
        "n_known": (n_train > 0).cast("long"),
        "base_score": F.log10(
            (n_train + smoothing) / (total + smoothing * (vocab_size + 1))
        ),
    }
    scored = sum_over_keys(
        docs,
        _hashed_words,
        counts.withColumns(value_exprs),
        list(value_exprs),
        max_sent_keys,
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _with_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add ``score``, the log10 probability of each key's last byte given its context.

    Traverses the trie top-down. Each node gets its count ``n``, its context's ``total`` count and distinct byte count
    ``kinds``, and ``beyond``, the byte's backoff log probability after an escape from that context.
    """
    levels = [counts.withColumnRenamed("n_train", "n")]
    for depth in reversed(range(order)):
        levels.insert(
            0,
            levels[0]
            .groupBy(_truncate_context(depth).alias("key"))
            .agg(F.sum("n").alias("n")),
        )

    context_window = Window.partitionBy(F.shiftright("key", 8))
    n = F.col("n")
    context_stats = {
        "total": F.sum(n).over(context_window),
        "kinds": F.count_if(n > 0).over(context_window),
    }
    nodes = (
        levels[0]
        .withColumns(context_stats)
        .withColumn("beyond", -F.log10(256 - F.col("kinds")))
    )
    for depth, level in enumerate(levels[1:]):
        suffixes = nodes.select(
            F.col("key").alias("suffix"),
            F.struct(n, *context_stats, "beyond").alias("shorter"),
        )
        lower_order = F.col("shorter")
        excluded = F.sum(F.when(n > 0, lower_order.n).otherwise(0)).over(context_window)
        nodes = level.join(
            suffixes, _truncate_context(depth) == F.col("suffix")
        ).withColumns(context_stats | {"excluded": excluded})
        backoff = _log_probability(
            lower_order.n,
            lower_order.total - F.col("excluded"),
            lower_order.kinds - F.col("kinds"),
            lower_order.beyond,
        )
        nodes = nodes.withColumn("beyond", F.when(n == 0, backoff))
    return nodes.select(
        "key",
        "n_all",
        _log_probability(n, F.col("total"), F.col("kinds"), F.col("beyond")).alias(
            "score"
        ),
    )


def _log_probability(
    n: Column, total: Column, n_distinct: Column, backoff: Column
) -> Column:
    """Return a byte's log10 probability in one context. A context with no remaining bytes has no escape penalty."""
    seen = F.when(n > 0, F.log10((n - 0.5) / total))
    return seen.when(total > 0, F.log10(0.5 * n_distinct / total) + backoff).otherwise(
        backoff
    )


def _truncate_context(depth: int) -> Column:
    """Return the key with its context truncated to the last ``depth`` bytes."""
    return F.col("key").bitwiseAND(256 ** (depth + 1) - 1)


def _byte_ngram_keys(texts: list[bytes], order: int) -> pa.ListArray:
    """Pack each byte and its ``order`` preceding bytes into an integer key, with the current byte least significant."""
    padded = (
        _END_MARKER * 7 + b" ".join(text.lower().split()) + _END_MARKER
        for text in texts
    )
    windows = [np.ndarray(len(text) - 7, ">i8", text, strides=1) for text in padded]
    keys = np.concatenate(windows, dtype=np.int64)
    keys &= 256 ** (order + 1) - 1
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(text_windows) for text_windows in windows]), keys
    )


def _hashed_words(texts: list[bytes]) -> pa.ListArray:
    words = split_words([text + b" " + _END_MARKER for text in texts])
    return pa.ListArray.from_arrays(
        words.offsets, hash_words(words.values).view(np.int64)
    )
