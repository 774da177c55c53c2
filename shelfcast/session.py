"""Spark session setup and helpers for persisting intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
MAX_BROADCAST_ROWS = 100_000
ACTIONS_AT_ONCE = 8


def build_session(name: str = "shelfcast") -> SparkSession:
    """Build the Spark session for the CLI. Cluster size and the checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(NANOSECONDS_SETTING, "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if there is none.

    Local sessions fall back to a temporary directory; all other sessions must configure one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ShelfcastError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back, for column pruning and filter pushdown."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame,
    threshold: int | None = None,
    size: Column | None = None,
    *,
    otherwise: str | None = None,
) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it is small enough, avoiding a shuffle.

    ``threshold`` caps the row count, which suits narrow rows. For variable-width rows, it caps the sum of ``size``.
    ``otherwise`` is the join hint to use when the threshold is exceeded.
    """
    rows = checkpoint(rows)
    total_size = rows.count() if size is None else rows.agg(F.sum(size)).first()[0] or 0
    hint = "broadcast" if total_size <= (threshold or MAX_BROADCAST_ROWS) else otherwise
    return rows.hint(hint) if hint else rows


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions.

    Use this for work that is expensive per row, where Spark would otherwise coalesce a small input into too few tasks.
    """
    return (
        rows.repartition(int(rows.sparkSession.conf.get(PARTITIONS_SETTING)), *keys)
        if keys
        else rows
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = ACTIONS_AT_ONCE
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Actions start in order. If one fails, pending actions are cancelled once all earlier ones have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(
            pool.map(
                call, [inheritable_thread_target(spark)(action) for action in actions]
            )
        )
