"""A fitted boosted-tree model and functions for scoring DataFrames with it."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models import trees
from shelfcast.models.trees import Tree, to_numpy_columns
from shelfcast.schema import FEATURES

PLAIN_MODEL_TYPE = "boosted"
EARLY_STOPPED_MODEL_TYPE = "boosted_early_stop"


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A boosted-tree ensemble that predicts ``base_score`` plus one leaf value from each tree.

    Model size is bounded by the number and depth of the trees, not the training data, so it is sent to every task.
    """

    model_type: str
    features: tuple[str, ...]
    base_score: float
    trees: Sequence[Tree]
    cutoff_date: datetime.date

    def stages(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each boosting round."""
        predictions = np.full(columns.shape[1], self.base_score)
        for tree in self.trees:
            predictions = predictions + trees.predict(tree, columns)
            yield predictions

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return sum(
            (trees.predict(tree, columns) for tree in self.trees),
            np.full(columns.shape[1], self.base_score),
        )


def feature_struct(features: Sequence[str] = FEATURES) -> Column:
    """Pack the features into an Arrow-friendly struct of doubles."""
    return F.expr(
        f"struct({', '.join(f'double({name}) AS {name}' for name in features)})"
    )


def score(
    df: DataFrame, model: BoostedModel, prediction_col: str = "pred"
) -> DataFrame:
    """Add the model's unclipped prediction. Supports null features and streaming DataFrames."""

    @F.arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_numpy_columns(features.flatten())))

    return df.withColumn(prediction_col, predict(feature_struct(model.features)))


def score_with_models(df: DataFrame, models: Mapping[str, BoostedModel]) -> DataFrame:
    """Return each row once per model, with the ``model`` name and ``pred``. Models must use the standard features."""

    @F.arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        columns = to_numpy_columns(features.flatten())
        predictions = np.array([model.predict(columns) for model in models.values()])
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(models), predictions.T.ravel()
        )

    scored = df.select(
        "*", F.posexplode(predict(feature_struct())).alias("model", "pred")
    )
    return scored.withColumn(
        "model", F.get(F.lit(list(models)).cast("array<string>"), "model")
    )
