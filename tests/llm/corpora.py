"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()
FUNCTION_WORDS = "the of and to in".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *("_result0", "_key0", "_value0", "_row0", "_common0", "_label0", "_leaf0", "a.b"),
    *("row", "id", "key", "count", "shard", "term", "size", "toxic", "shape", "hits"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß 😀 中文\u00a0text\u2028line\x85end\x00\x1c",
    "tabs\tand\r\nline ends\r\n\r\n  padded  \n",
)


def generate_prose(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate text that passes the quality rules and has almost no overlap with text from other seeds."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if position % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "".join(
        generate_word(i) + (" " if (i + 1) % words_per_line else "\n")
        for i in range(n_words)
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame. IDs default to a sequence starting at 0; ``lang`` and ``source`` are null."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and the given ``output_cols``."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in dict.fromkeys((*CONFLICTING_COLUMNS, *output_cols))
        ),
    )


def make_edge_case_documents(
    spark: SparkSession, texts: Sequence[str | None], *output_cols: str
) -> tuple[DataFrame, list]:
    """Create documents from ``texts`` and the edge cases, plus a duplicate and a null-ID copy of the first row.

    Returns the DataFrame, with conflicting columns and a row index ``n``, and its texts ordered by ``n``.
    """
    texts = [*texts, *EDGE_CASE_TEXTS, texts[0], texts[0]]
    table = documents(spark, texts, [*range(len(texts) - 2), 0, None]).toArrow()
    indexed_df = spark.createDataFrame(
        table.append_column("n", pa.array(range(len(texts))))
    )
    return with_conflicting_columns(indexed_df, *output_cols), texts


def collect_in_order(df: DataFrame) -> list[dict]:
    """Collect rows derived from :func:`make_edge_case_documents` in order, asserting conflicting columns are unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["n"])
    assert len(df.columns) == len(set(df.columns))
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert [row["n"] for row in rows] == list(range(len(rows)))
    return rows


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
