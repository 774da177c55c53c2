"""Running Python over texts in chunks of bounded size.

A chunk function takes a list of texts as UTF-8 bytes, null being empty, and an Arrow array for each further column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

# Working arrays take some tens of bytes for each byte of text, and a few for each row however short it is.
CHUNK_BYTES = 2 << 20
ROW_BYTES = 256


def per_text(
    compute: Callable[..., pa.Array | list],
    returns: pa.DataType,
    *columns: Column | str,
) -> Column:
    """The column of values that ``compute`` gives, one for each text. The first of ``columns`` is the text."""

    def over_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(*batch.flatten()):
                yield pa.array(compute(*chunk), returns)

    over_chunks.__name__ = compute.__name__
    return F.arrow_udf(over_chunks, from_arrow_type(returns))(F.struct(*columns))


def map_texts(
    rows: DataFrame, compute: Callable[..., Iterator[list]], returns: pa.Schema
) -> DataFrame:
    """The rows that ``compute`` yields, as lists of columns. The first column of ``rows`` is the text."""

    def over_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(*batch.columns):
                yield from (
                    pa.record_batch(columns, schema=returns)
                    for columns in compute(*chunk)
                )

    over_chunks.__name__ = compute.__name__
    return rows.mapInArrow(over_chunks, from_arrow_schema(returns))


def decoded(text: bytes) -> str:
    """Spark lets strings hold invalid UTF-8; such bytes become U+FFFD."""
    return text.decode(errors="replace")


def _iter_chunks(texts: pa.Array, *others: pa.Array) -> Iterator[tuple]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    numbers = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES) // CHUNK_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(texts)]
    ):
        yield texts[start:end].to_pylist(), *(other[start:end] for other in others)
