"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Cumulative sums then give the total, every quantile
and the tokens retained or lost at any context limit, without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.pieces import PieceModel, encoded_length
from shelfcast.session import materialize

# Token counts stay below 2**31, so this block size bounds both the rows per block and the number of blocks.
BLOCK_LENGTHS = 2**15


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``n_tokens`` column. Null or empty text has 0 tokens."""
    return docs.withColumn("n_tokens", encoded_length("text", model))


def length_histogram(counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its ``n_docs`` and the ``next_shorter`` observed length.

    With the length as a context limit, ``longer_docs`` counts the documents that exceed it, ``longer_tokens`` is their
    token total, and ``truncated_tokens`` is the corpus total after truncation. ``quantile`` is the fraction of
    documents of at most this length. ``total_docs`` and ``total_tokens`` are the same on every row.

    All rows are counted, including duplicates and rows without an id, and a null length is treated as 0. Other columns
    are ignored. Empty input gives an empty result.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    lengths_df = (
        counts_df.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    lengths_df = materialize(lengths_df, "lengths").withColumns(
        {
            "block": F.floor(F.col("n_tokens") / BLOCK_LENGTHS),
            "tokens": F.col("n_tokens") * F.col("n_docs"),
        }
    )

    block_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    blocks_df = lengths_df.groupBy("block").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    blocks_df = blocks_df.select(
        "block",
        (F.sum("n_docs").over(block_window) - F.col("n_docs")).alias("later_docs"),
        (F.sum("tokens").over(block_window) - F.col("tokens")).alias("later_tokens"),
        F.lag("longest").over(Window.orderBy("block")).alias("before_block"),
        F.sum("n_docs").over(Window.partitionBy()).alias("total_docs"),
        F.sum("tokens").over(Window.partitionBy()).alias("total_tokens"),
    )

    length_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    cumulative_df = lengths_df.join(F.broadcast(blocks_df), "block").select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.lead("n_tokens").over(length_window), "before_block").alias(
            "next_shorter"
        ),
        (
            F.col("later_docs") + F.sum("n_docs").over(length_window) - F.col("n_docs")
        ).alias("longer_docs"),
        (
            F.col("later_tokens")
            + F.sum("tokens").over(length_window)
            - F.col("tokens")
        ).alias("longer_tokens"),
        "total_docs",
        "total_tokens",
    )
    return cumulative_df.selectExpr(
        "*",
        "total_tokens - longer_tokens + n_tokens * longer_docs AS truncated_tokens",
        "(total_docs - longer_docs) / total_docs AS quantile",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``longer_docs``, the retained ``truncated_tokens`` and ``lost_tokens`` for each ``context_limit``."""
    limits_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    # For each limit, use the row with the shortest length above it, or the longest length if none exceeds it.
    is_boundary = (F.coalesce("next_shorter", limit) <= limit) & (
        (length > limit) | (F.col("longer_docs") == 0)
    )
    boundary_docs = F.when(length > limit, F.col("n_docs")).otherwise(0)
    lost_tokens = (
        F.col("longer_tokens")
        - limit * F.col("longer_docs")
        + (length - limit) * boundary_docs
    )
    return limits_df.filter(is_boundary).select(
        limit,
        (F.col("longer_docs") + boundary_docs).alias("longer_docs"),
        (F.col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the exact nearest-rank quantile of ``n_tokens`` for each ``share`` from 0 to 1."""
    decimals = F.lit([Decimal(str(share)) for share in sorted(set(shares))]).cast(
        "array<decimal(13, 12)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    upper = F.col("total_docs") - F.col("longer_docs")
    df = histogram.withColumn("share", F.explode(decimals)).filter(
        rank.between(upper - F.col("n_docs") + 1, upper)
    )
    return df.select(F.col("share").cast("double"), "n_tokens")
