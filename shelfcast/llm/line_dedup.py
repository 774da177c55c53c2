"""Line deduplication: removes boilerplate lines shared by many documents, such as menus, notices and licences.

Lines are compared by a normalized key: the line with surrounding ASCII whitespace stripped and A-Z lowercased. Spark
computes the document frequency of each key's 128-bit hash and stores the counts in a sharded minimal perfect hash
table. Documents then probe these shards, so individual lines are never shuffled or joined as text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from shelfcast.llm.chunks import map_texts, per_text
from shelfcast.llm.perfect_hash import CountTable
from shelfcast.llm.rows import add_struct_fields, join_row_results, row_key
from shelfcast.llm.words import lengths_to_offsets
from shelfcast.session import broadcast_if_small, materialize

MIN_DOCS = 10
SHARD_LINES = 1_000_000
# About 60 MB of arrays.
MAX_BROADCAST_LINES = 5_000_000

_HASH_SCHEMA = pa.schema({"key": pa.int64(), "fingerprint": pa.int64()})
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "level_sizes": pa.list_(pa.int64())}
    | dict.fromkeys(CountTable._fields[1:], pa.binary())
)
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of ``n_lines`` distinct lines. ``shards`` has one row per count table.

    Lines found in fewer than ``least_docs`` documents are omitted.
    """

    shards: DataFrame
    n_shards: int
    n_lines: int
    least_docs: int


def build_line_index(
    docs: DataFrame, least_docs: int = 2, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Index the lines found in at least ``least_docs`` rows, in shards of about ``shard_lines`` lines.

    Most lines occur in only one document. These are omitted by default, since a lookup miss for a line from the same
    corpus implies a count of one.
    """

    def hash_distinct_lines(texts: list[bytes]) -> Iterator[list]:
        yield _hash_keys(
            [key for text in texts for key in set(_line_keys(text)) if key]
        )

    def build_shard(
        group_key: tuple[pa.Scalar, ...], line_counts: pa.Table
    ) -> pa.Table:
        table = CountTable.of(
            *(line_counts[name].to_numpy() for name in (*_HASH_SCHEMA.names, "count"))
        )
        return pa.Table.from_pylist(
            [{"shard": group_key[0].as_py(), **table._asdict()}], _SHARD_SCHEMA
        )

    counts = (
        map_texts(docs.select("text"), hash_distinct_lines, _HASH_SCHEMA)
        .groupBy(*_HASH_SCHEMA.names)
        .count()
    )
    counts = materialize(counts.where(F.col("count") >= least_docs), "line-counts")
    n_lines = counts.count()
    n_shards = max(1, math.ceil(n_lines / shard_lines))
    by_shard = counts.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
        "shard"
    )
    shards = materialize(
        by_shard.applyInArrow(build_shard, from_arrow_schema(_SHARD_SCHEMA)),
        "line-index",
    )
    return LineIndex(shards, n_shards, n_lines, least_docs)


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    index: LineIndex | None = None,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Document frequencies come from ``docs`` unless an ``index`` of another corpus is given. An index of up to
    ``max_broadcast_lines`` lines is broadcast; a larger one stays distributed and probes are shuffled to its shards.
    Raises ``ValueError`` if ``min_docs`` is below ``index.least_docs``, since some common lines would be missed.

    Lines are split on line feeds, and blank lines are always kept. A null or empty text counts as one blank line and
    is returned unchanged; a text with every line removed becomes empty. Every row counts as a document, including
    duplicates and rows without an id, but at most once per key. Existing columns with an output column's name are
    overwritten. Empty input produces empty output.
    """
    if min_docs < 1:
        raise ValueError("min_docs must be at least 1")
    if index and min_docs < index.least_docs:
        raise ValueError(
            f"min_docs is {min_docs}, but the index lacks lines of under {index.least_docs} documents"
        )
    index = index or build_line_index(docs, min(min_docs, 2))
    drop_lines = (
        _drop_lines_broadcast
        if index.n_lines <= max_broadcast_lines
        else _drop_lines_sharded
    )
    return drop_lines(docs, index, min_docs).withColumn(
        "text", F.col("text").cast("string")
    )


def _drop_lines_broadcast(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    tables = _load_count_tables(index.shards.toArrow())
    n_shards = index.n_shards

    def filter_lines(texts: list[bytes], missing: pa.Array) -> list[dict]:
        keys_by_doc = [_line_keys(text) for text in texts]
        keys, fingerprints = _hash_keys(
            [key for doc_keys in keys_by_doc for key in doc_keys]
        )
        shard_ids = keys % n_shards
        is_rare = np.ones(len(keys), bool)
        for shard_id, table in tables.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            is_rare[indices] = (
                table.probe(keys[indices], fingerprints[indices]) < min_docs
            )
        keep_masks = np.split(
            is_rare,
            lengths_to_offsets([len(doc_keys) for doc_keys in keys_by_doc])[1:-1],
        )
        return list(
            map(
                _build_dedup_result,
                texts,
                (mask.tolist() for mask in keep_masks),
                missing.to_pylist(),
            )
        )

    return add_struct_fields(
        docs, per_text(filter_lines, _DEDUP_RESULT_TYPE, "text", F.isnull("text"))
    )


def _drop_lines_sharded(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    def hash_distinct_lines(texts: list[bytes]) -> pa.Array:
        keys_by_doc = [_distinct_line_keys(text) for text in texts]
        hashes = pa.StructArray.from_arrays(
            _hash_keys([key for doc_keys in keys_by_doc for key in doc_keys]),
            _HASH_SCHEMA.names,
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(doc_keys) for doc_keys in keys_by_doc]), hashes
        )

    def find_common_lines(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_common = np.zeros(len(probes), bool)
        for table in _load_count_tables(shard).values():
            is_common = (
                table.probe(*(probes[name].to_numpy() for name in _HASH_SCHEMA.names))
                >= min_docs
            )
        return probes.filter(is_common).select(["row", "place"])

    def filter_lines(
        texts: list[bytes], missing: pa.Array, positions: pa.Array
    ) -> list[dict]:
        def build_keep_mask(
            text: bytes, drop_positions: list[int] | None
        ) -> list[bool]:
            common_keys = set(
                map(_distinct_line_keys(text).__getitem__, drop_positions or ())
            )
            return [key not in common_keys for key in _line_keys(text)]

        return list(
            map(
                _build_dedup_result,
                texts,
                map(build_keep_mask, texts, positions.to_pylist()),
                missing.to_pylist(),
            )
        )

    hashes = per_text(hash_distinct_lines, pa.list_(pa.struct(_HASH_SCHEMA)), "text")
    probes = docs.select(row_key().alias("row"), hashes.alias("hashes"))
    probes = probes.select(
        "row", F.posexplode_outer("hashes").alias("place", "hash")
    ).dropna(subset="hash")
    probes = materialize(probes.select("row", "place", "hash.*"), "line-probes")
    probes = probes.withColumn("shard", F.pmod("key", F.lit(index.n_shards)))

    # Salt the probes and replicate shards to avoid hot-key skew: each replica handles at most about SHARD_LINES probes.
    replica_counts = broadcast_if_small(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / SHARD_LINES).alias("n_copies")
        )
    )
    probes = probes.join(replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("row"), "n_copies")
    )
    shards = index.shards.join(replica_counts, "shard").withColumn(
        "copy", F.expr("explode(sequence(0, n_copies - 1))")
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        shards.drop("n_copies").groupBy("shard", "copy")
    )
    common_lines = cogrouped.applyInArrow(
        find_common_lines, probes.select("row", "place").schema
    )
    positions = common_lines.groupBy("row").agg(F.collect_set("place"))
    return join_row_results(
        docs,
        positions,
        partial(per_text, filter_lines, _DEDUP_RESULT_TYPE, "text", F.isnull("text")),
    )


def _load_count_tables(shards: pa.Table) -> dict[int, CountTable]:
    return {
        row["shard"]: CountTable(*(row[field] for field in CountTable._fields))
        for row in shards.to_pylist()
    }


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _distinct_line_keys(text: bytes) -> list[bytes]:
    return [key for key in dict.fromkeys(_line_keys(text)) if key]


def _hash_keys(keys: list[bytes]) -> list[np.ndarray]:
    return list(
        np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8").reshape(-1, 2).T
    )


def _build_dedup_result(text: bytes, stays: list[bool], missing: bool) -> dict:
    filtered_text = b"\n".join(compress(text.split(b"\n"), stays))
    return {
        "text": None if missing else filtered_text,
        "n_lines": len(stays),
        "n_dropped": stays.count(False),
    }
