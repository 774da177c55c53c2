"""Model catalog for saving, validating, selecting and loading models.

A saved model consists of a metadata record and a table of tree nodes. Both are read either from the shared
``saved_models`` and ``model_nodes`` tables or from a model folder written by the training job.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError, SchemaError, ShelfcastError
from shelfcast.models.ensemble import (
    EARLY_STOPPED_MODEL_TYPE,
    PLAIN_MODEL_TYPE,
    BoostedModel,
)
from shelfcast.models.trees import LEAF, NODE, Tree
from shelfcast.schema import FEATURES, MODEL_NODES, SAVED_MODELS, to_ddl
from shelfcast.sources import files
from shelfcast.sources.tables import scan, table_path

log = logging.getLogger(__name__)

MODEL_TYPE_PRIORITY = (EARLY_STOPPED_MODEL_TYPE, PLAIN_MODEL_TYPE)

# Loaded models are sent to every task. The deepest configuration gives 400 trees of 511 nodes, a tenth of this limit.
# Models that together exceed the limit are loaded in batches.
MAX_LOADED_NODES = 2_000_000

METADATA_SCHEMA = {
    name: dtype for name, dtype in SAVED_MODELS.items() if name != "folder"
} | {"created_at": "string"}


@dataclass(frozen=True)
class ModelCatalog:
    """Model metadata (one row per model) and the corresponding tree nodes."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_folder: str) -> ModelCatalog:
        """Read the catalog from the shared tables in a data folder."""
        return cls(
            scan(spark, table_path(data_folder, "saved_models"), SAVED_MODELS),
            scan(spark, table_path(data_folder, "model_nodes"), MODEL_NODES),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ModelCatalog:
        """Read the models :func:`save_model` wrote to ``folder``, ignoring missing, uncommitted or corrupt files."""
        models = read_metadata(spark, folder).withColumns(
            {
                "folder": F.lit(folder),
                "created_at": F.col("created_at").try_cast("timestamp"),
            }
        )
        reader = spark.read.schema(to_ddl(MODEL_NODES)).option(
            "ignoreCorruptFiles", True
        )
        return cls(
            models.select(*SAVED_MODELS).dropna(),
            reader.parquet(*_latest_committed_paths(spark, folder, "nodes")),
        )

    @classmethod
    def of(
        cls, spark: SparkSession, model: BoostedModel, name: str = "unsaved"
    ) -> ModelCatalog:
        """Build a single-model catalog with ``created_at`` set to the current time."""
        now = datetime.datetime.now(datetime.UTC)
        record = (
            name,
            "",
            model.model_type,
            now,
            model.cutoff_date,
            model.features,
            len(model.trees),
            model.base_score,
        )
        return cls(
            spark.createDataFrame(
                pa.Table.from_pylist([dict(zip(SAVED_MODELS, record))]),
                to_ddl(SAVED_MODELS),
            ),
            spark.createDataFrame(_build_node_table(model, name), to_ddl(MODEL_NODES)),
        )

    def in_folder(self, folder: str) -> ModelCatalog:
        """Filter the catalog to the models in ``folder``."""
        return ModelCatalog(self.models.where(F.col("folder") == folder), self.nodes)

    def only(self, name: str) -> ModelCatalog:
        """Filter the catalog to the model with the given name."""
        return ModelCatalog(self.models.where(F.col("model_name") == name), self.nodes)

    def checked(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Return the models with ``n_nodes`` and a ``usable`` flag (all trees are present and the features match)."""
        counts_df = self.nodes.groupBy("model_name").agg(
            F.size(F.collect_set("tree_no")).alias("stored_trees"),
            F.count("*").alias("n_nodes"),
        )
        models = self.models.join(counts_df, "model_name", "left").fillna(
            0, ["stored_trees", "n_nodes"]
        )
        is_usable = (F.col("stored_trees") == F.col("n_trees")) & (
            F.col("features") == F.lit(list(features))
        )
        return models.withColumn("usable", is_usable)

    def resolve(self) -> DataFrame:
        """Select a model to ``load`` per folder, or ``train`` if none qualifies. Rank by type and age, not accuracy."""
        preferred = F.min_by(
            F.struct("model_name", "model_type", "cutoff_date"), _model_priority()
        )
        by_folder = self.checked().groupBy("folder")
        selected_df = by_folder.agg(
            preferred.alias("choice"), F.count_if(~F.col("usable")).alias("n_unusable")
        )
        action = F.when(F.col("choice").isNull(), "train").otherwise("load")
        return selected_df.select(
            "folder", action.alias("action"), "choice.*", "n_unusable"
        )

    def load(self, name: str, features: Sequence[str] = FEATURES) -> BoostedModel:
        """Load a model by name. Raise if it is not found, has missing trees or expects different features."""
        record = self.checked(features).where(F.col("model_name") == name).first()
        if record is None:
            raise MissingInputError(f"there is no saved model named {name}")
        if record.features != list(features):
            raise SchemaError(
                f"the model {name} expects the features {record.features}, not {list(features)}"
            )
        if not record.usable:
            raise MissingInputError(
                f"the model {name} has {record.stored_trees} of its {record.n_trees} trees"
            )
        return self._load([record])[name]

    def usable_groups(self) -> Iterator[dict[str, BoostedModel]]:
        """Yield usable models by name in batches small enough to send to every task, or one empty batch if none."""
        batch: list[Row] = []
        for record in (
            self.checked().where("usable").orderBy("model_name").toLocalIterator()
        ):
            if (
                batch
                and sum(row.n_nodes for row in (*batch, record)) > MAX_LOADED_NODES
            ):
                yield self._load(batch)
                batch = []
            batch.append(record)
        yield self._load(batch)

    def load_preferred(self) -> BoostedModel | None:
        """Return the first usable model that loads, by type priority then recency, or None if training is needed."""
        for record in (
            self.checked()
            .where(_model_priority().isNotNull())
            .orderBy(_model_priority())
            .toLocalIterator()
        ):
            log.info("Loading the model %s.", record.model_name)
            try:
                return self._load([record])[record.model_name]
            except ShelfcastError as error:
                log.warning(
                    "The model %s cannot be loaded: %s.", record.model_name, error
                )
        log.warning("No usable saved model was found; one has to be trained instead.")
        return None

    def _load(self, records: list[Row]) -> dict[str, BoostedModel]:
        if sum(record.n_nodes for record in records) > MAX_LOADED_NODES:
            raise ShelfcastError(
                f"models of more than {MAX_LOADED_NODES:,} nodes cannot be loaded at once"
            )
        is_requested = F.col("model_name").isin(
            [record.model_name for record in records]
        )
        nodes = (
            self.nodes.where(is_requested)
            .toArrow()
            .to_pandas()
            .sort_values(["tree_no", "node_no"])
        )
        return {
            record.model_name: BoostedModel(
                record.model_type,
                tuple(record.features),
                record.base_score,
                _nodes_to_trees(
                    nodes[nodes.model_name == record.model_name], record.features
                ),
                record.cutoff_date,
            )
            for record in records
        }


def save_model(spark: SparkSession, model: BoostedModel, folder: str) -> str:
    """Save the model as the latest version of its type in ``folder``, writing the nodes before the JSON metadata.

    Returns the model name, which includes the save timestamp.
    """
    created_at = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
    name = f"{model.model_type}@{created_at}"
    path = files.next_version_path(spark, f"{folder}/{model.model_type}")
    catalog = ModelCatalog.of(spark, model, name)
    catalog.nodes.write.parquet(f"{path}/nodes")
    catalog.models.withColumn("created_at", F.lit(created_at)).select(
        *METADATA_SCHEMA
    ).write.json(f"{path}/metadata")
    return name


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw JSON metadata of the latest committed model of each type in ``folder``."""
    return spark.read.schema(to_ddl(METADATA_SCHEMA)).json(
        _latest_committed_paths(spark, folder, "metadata")
    )


def _latest_committed_paths(
    spark: SparkSession, folder: str, subfolder: str
) -> list[str]:
    """Return the ``subfolder`` path of each model type's latest version whose metadata (written last) is committed."""
    paths = []
    for model_type in files.list_folder(spark, folder):
        version_paths = (
            version.path
            for version in reversed(files.list_versions(spark, model_type.path))
        )
        if latest := next(
            (
                path
                for path in version_paths
                if files.is_committed(spark, f"{path}/metadata")
            ),
            None,
        ):
            paths.append(f"{latest}/{subfolder}")
    return [path for path in paths if files.is_committed(spark, path)]


def _model_priority() -> Column:
    """Return a sort key that puts the preferred model first. It is null for ineligible models."""
    rank = F.array_position(F.lit(list(MODEL_TYPE_PRIORITY)), F.col("model_type"))
    return F.when(
        F.col("usable") & (rank > 0),
        F.struct(rank, -F.unix_micros("created_at"), "model_name"),
    )


def _nodes_to_trees(nodes: pd.DataFrame, features: Sequence[str]) -> list[Tree]:
    """Build trees from nodes sorted by tree and node number. Splits reference features by name or by index (``fN``)."""
    feature_indices = {f"f{index}": index for index in range(len(features))}
    feature_indices |= {name: index for index, name in enumerate(features)} | {"": 0}
    if unknown_features := set(nodes.feature) - feature_indices.keys():
        raise SchemaError(
            f"a tree splits on unknown features: {', '.join(sorted(map(str, unknown_features)))}"
        )
    if nodes.isna().any(axis=None):
        raise SchemaError("a node has missing values")
    columns = [
        nodes.feature.map(feature_indices).astype(int),
        nodes.threshold,
        nodes.missing_left,
    ]
    node_array = np.rec.fromarrays(
        [*columns, nodes.left_no, nodes.right_no, nodes.leaf_value, nodes.gain],
        dtype=NODE,
    )
    tree_offsets = np.unique(nodes.tree_no, return_index=True)[1]
    trees = np.split(np.asarray(node_array).view(NODE), tree_offsets)[1:]
    for tree, node_ids in zip(
        trees, np.split(nodes.node_no.to_numpy(), tree_offsets)[1:]
    ):
        splits = tree[tree["left"] != LEAF]
        if sorted([0, *splits["left"], *splits["right"]]) != node_ids.tolist() or len(
            set(node_ids)
        ) < len(node_ids):
            raise SchemaError("a tree has lost a node, or has one twice")
        for side in ("left", "right"):
            tree[side] = np.where(
                tree[side] == LEAF, LEAF, node_ids.searchsorted(tree[side])
            )
    return trees


def _build_node_table(model: BoostedModel, name: str) -> pa.Table:
    nodes = np.concatenate(model.trees)
    columns = [
        np.full(len(nodes), name),
        np.repeat(
            np.arange(len(model.trees), dtype=np.int32),
            [len(tree) for tree in model.trees],
        ),
        np.concatenate([np.arange(len(tree), dtype=np.int32) for tree in model.trees]),
        np.where(nodes["left"] == LEAF, "", np.take(model.features, nodes["feature"])),
        *(
            nodes[field]
            for field in ("threshold", "left", "right", "missing_left", "gain", "value")
        ),
    ]
    return pa.table(columns, names=list(MODEL_NODES))
