"""Corpus-wide counts of keys (words or byte n-grams), and per-document sums of values looked up by key.

A *key function* maps a chunk of texts to one non-empty Arrow list of keys per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chunks import map_texts, per_text
from shelfcast.llm.rows import unused_column_name
from shelfcast.session import materialize

KeyFunction = Callable[[list[bytes]], pa.ListArray]


def count_keys(docs: DataFrame, key_fn: KeyFunction, is_training: Column) -> DataFrame:
    """Count each ``key`` across all documents (``n_all``) and those where ``is_training`` is true (``n_train``)."""

    def count_chunk_keys(texts: list[bytes], flags: pa.Array) -> Iterator[list]:
        flags = flags.to_numpy(zero_copy_only=False)
        for flag in set(flags.tolist()):
            keys, counts = pc.value_counts(
                key_fn(list(compress(texts, flags == flag))).values
            ).flatten()
            yield [keys, counts, pc.multiply(counts, int(flag))]

    schema = pa.schema(
        {
            "key": key_fn([b""]).type.value_type,
            "n_all": pa.int64(),
            "n_train": pa.int64(),
        }
    )
    counts = map_texts(
        docs.select("text", is_training.eqNullSafe(True).alias("training")),
        count_chunk_keys,
        schema,
    )
    sums = (F.sum(name).alias(name) for name in ("n_all", "n_train"))
    return materialize(counts.groupBy("key").agg(*sums), "key-counts")


def sum_over_keys(
    docs: DataFrame,
    key_fn: KeyFunction,
    lookup: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Replace ``text`` with the sums of ``value_cols`` over its keys.

    ``lookup`` must contain every ``key`` with its ``n_all`` count, and can be any size. Up to ``max_broadcast_keys`` of
    the most frequent keys are broadcast. The rest are joined: they make up a small share of all occurrences, and none
    is frequent enough to skew the join.
    """
    hot_table = (
        _most_frequent_keys(lookup, max_broadcast_keys)
        .select("key", *value_cols)
        .toArrow()
    )
    hot_keys = hot_table["key"].combine_chunks()
    columns = [np.append(hot_table[name].to_numpy(), 0) for name in value_cols]
    return_type = pa.struct(
        [*list(hot_table.schema)[1:], pa.field("rare", pa.list_(hot_keys.type))]
    )

    def sum_hot_keys(texts: list[bytes]) -> pa.Array:
        keys = key_fn(texts)
        indices = pc.index_in(keys.values, hot_keys).fill_null(len(hot_keys)).to_numpy()
        offsets = keys.offsets.to_numpy()
        rare_positions = np.flatnonzero(indices == len(hot_keys))
        sums = [np.add.reduceat(column[indices], offsets[:-1]) for column in columns]
        rare_keys = pa.ListArray.from_arrays(
            rare_positions.searchsorted(offsets), keys.values.take(rare_positions)
        )
        return pa.StructArray.from_arrays([*sums, rare_keys], return_type.names)

    row_id_col, hot_col, rare_col = (
        unused_column_name(docs, base_name) for base_name in ("row", "common", "rest")
    )
    partial_sums = docs.withColumns(
        {
            hot_col: per_text(sum_hot_keys, return_type, "text"),
            row_id_col: F.monotonically_increasing_id(),
        }
    )
    partial_sums = materialize(partial_sums.drop("text"), "partial-sums")
    rare_values = partial_sums.select(
        row_id_col, F.explode(F.col(hot_col).rare).alias("key")
    ).join(lookup, "key")
    rare_values = rare_values.groupBy(row_id_col).agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias(rare_col)
    )
    totals = {
        name: F.col(hot_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in value_cols
    }
    return (
        partial_sums.join(rare_values, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, hot_col, rare_col)
    )


def _most_frequent_keys(lookup: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent keys, using a log-scale histogram of the counts to avoid a sort."""
    bucket = F.floor(4 * F.log2("n_all"))
    histogram = sorted(lookup.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= limit
    ]
    return lookup.filter(bucket >= F.lit(min(top_buckets, default=None)))
