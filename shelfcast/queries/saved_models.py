"""Queries that select, score and explain the saved boosted-tree models."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import curves, importance
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.ensemble import BoostedModel, score, score_with_models
from shelfcast.operators import accuracy
from shelfcast.operators.baselines import baseline_forecasts, baseline_scores
from shelfcast.operators.splits import FeatureMatrix, feature_matrix, filter_labelled
from shelfcast.plans import dashboard
from shelfcast.queries import sql
from shelfcast.queries.baselines import BASELINE_SCORES
from shelfcast.queries.features import FEATURE_MATRIX_SQL
from shelfcast.queries.published import ITEM_SCORES
from shelfcast.schema import FEATURES, KEY, TARGET
from shelfcast.session import checkpoint, run_concurrently, new_scratch_path
from shelfcast.sources.tables import panel_path, read_panel

CURRENT_FOLDER = "current"
DEEP_MODEL = "current/deep"
PLAIN_MODEL = "current/plain"


def load_matrix_and_model(
    spark: SparkSession, data_dir: str, model_name: str = DEEP_MODEL
) -> tuple[FeatureMatrix, BoostedModel]:
    """Build the panel's feature matrix and load a saved model concurrently."""
    matrix, model = run_concurrently(
        spark,
        lambda: feature_matrix(read_panel(spark, data_dir)),
        lambda: ModelCatalog.from_tables(spark, data_dir).load(model_name),
    )
    return matrix, model


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each folder's preferred model or its fallback, flagging the folder for training if neither is usable."""
    return ModelCatalog.from_tables(spark, data_dir).resolve()


_CHECKED_MODELS = f"""(
    SELECT *, features = {list(FEATURES)} AND n_trees = (
        SELECT count(DISTINCT tree_no) FROM model_nodes WHERE model_name = saved_models.model_name) AS usable
    FROM saved_models)"""
_USABLE_MODELS = f"SELECT model_name FROM {_CHECKED_MODELS} WHERE usable"

RESOLVE_MODEL_SQL = f"""
SELECT folder, if(model_name IS NULL, 'train', 'load') AS action, model_name, model_type, cutoff_date, n_unusable
FROM (SELECT folder, count(*) FILTER (NOT usable) AS n_unusable FROM {_CHECKED_MODELS} GROUP BY folder)
LEFT JOIN (
    FROM {_CHECKED_MODELS} WHERE usable AND model_type IN ('boosted_early_stop', 'boosted')
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY model_type = 'boosted', created_at DESC, model_name) = 1)
USING (folder)"""

CURRENT_MODEL = f"SELECT model_name FROM ({RESOLVE_MODEL_SQL}) WHERE folder = 'current'"
_HOLDOUT = (
    f"holdout AS MATERIALIZED (FROM ({FEATURE_MATRIX_SQL}) WHERE split = 'valid')"
)


def _leaves_sql(table_name: str, models_sql: str) -> str:
    """Build SQL that finds the leaf each row of ``table_name`` reaches in every tree of the selected models."""
    feature_value = f"x[coalesce(list_position({list(FEATURES)}, feature), try_cast(feature[2:] AS INT) + 1)]"
    return f"""
        WITH RECURSIVE walk AS (
            SELECT {sql.KEY}, [{sql.FEATURE_LIST}]::DOUBLE[] AS x, 0 AS node_no, unnest(
                (SELECT list({{model_name: model_name, tree_no: tree_no}}) FROM model_nodes
                 WHERE node_no = 0 AND model_name IN ({models_sql})), recursive := true)
            FROM {table_name}
            UNION ALL
            SELECT {sql.KEY}, x, if(coalesce({feature_value} < threshold, missing_left), left_no, right_no), model_name, tree_no
            FROM walk JOIN model_nodes USING (model_name, tree_no, node_no) WHERE left_no <> -1)
        SELECT {sql.KEY}, model_name, tree_no, base_score, leaf_value
        FROM walk JOIN model_nodes USING (model_name, tree_no, node_no) JOIN saved_models USING (model_name)
        WHERE left_no = -1"""


def scored_sql(table_name: str, models_sql: str = f"'{DEEP_MODEL}'") -> str:
    """Build SQL that scores ``table_name`` with each model selected by ``models_sql``, adding a ``pred`` column."""
    return f"""(
        FROM {table_name}
        JOIN (SELECT {sql.KEY}, model_name, any_value(base_score) + sum(leaf_value) AS pred
              FROM ({_leaves_sql(table_name, models_sql)}) GROUP BY 1, 2, 3, 4)
        USING ({sql.KEY}))"""


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout row with the saved deep model."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    return score(matrix.valid, model).select(*KEY, TARGET, "pred")


SCORE_HOLDOUT_SQL = (
    f"WITH {_HOLDOUT} SELECT {sql.KEY}, sale_amount, pred FROM {scored_sql('holdout')}"
)


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-level holdout error metrics for every usable saved model."""
    return _evaluate_models(
        spark,
        data_dir,
        lambda *args: accuracy.item_scores(score_with_models(*args), ["model"]),
    )


HOLDOUT_SCORES_SQL = f"""
WITH {_HOLDOUT}
SELECT model_name AS model, {ITEM_SCORES}
FROM {scored_sql("holdout", _USABLE_MODELS)} WHERE sale_amount IS NOT NULL GROUP BY model_name"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank usable saved models (evaluated on the holdout) and the baselines by their error on daily totals."""
    daily_df = _evaluate_models(
        spark,
        data_dir,
        lambda *args: accuracy.daily_actual_vs_pred(
            score_with_models(*args), ["model"]
        ),
    )
    baseline_scores_df = baseline_scores(
        baseline_forecasts(read_panel(spark, data_dir))
    )
    return accuracy.ranked(
        accuracy.daily_scores(daily_df, ["model"]).unionByName(baseline_scores_df),
        "model",
    )


MODEL_LEADERBOARD_SQL = f"""
WITH {_HOLDOUT}
SELECT *, row_number() OVER (ORDER BY round(rmse, 6) NULLS LAST, model)::INT AS rank
FROM (FROM ({BASELINE_SCORES})
      UNION ALL
      SELECT model_name, count(*), {sql.errors("y", "p")}
      FROM (SELECT model_name, dt, sum(sale_amount) AS y, sum(pred) AS p
            FROM {scored_sql("holdout", _USABLE_MODELS)} WHERE sale_amount IS NOT NULL GROUP BY ALL)
      GROUP BY model_name)"""


def dashboard_validation_view(
    spark: SparkSession, data_dir: str, start_offset: int = 7, end_offset: int = 21
) -> DataFrame:
    """Build the dashboard's validation page for holdout days ``start_offset`` through ``end_offset``."""
    catalog = ModelCatalog.from_tables(spark, data_dir).in_folder(CURRENT_FOLDER)
    return dashboard.validation_page(
        spark,
        panel_path(data_dir),
        catalog,
        new_scratch_path(spark, "dashboard"),
        start_offset,
        end_offset,
    )


DASHBOARD_VALIDATION_VIEW_SQL = f"""
WITH {_HOLDOUT}, scored AS MATERIALIZED (FROM {scored_sql("holdout", CURRENT_MODEL)} WHERE sale_amount IS NOT NULL)
SELECT dt, sum(sale_amount) AS actual, sum(pred) AS pred,
       (SELECT {sql.rmse("sale_amount", "pred")} FROM scored) AS rmse,
       (SELECT {sql.mape("sale_amount", "pred", floor=sql.EPSILON)} FROM scored) AS mape,
       (SELECT model_type FROM saved_models WHERE model_name IN ({CURRENT_MODEL})) AS model_type
FROM scored WHERE dt - (SELECT max(dt) - 30 FROM holdout) BETWEEN 7 AND 21 GROUP BY dt"""


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features of each saved model by mean split gain."""
    return importance.top_features(
        importance.gain_importance(ModelCatalog.from_tables(spark, data_dir))
    )


GAIN_IMPORTANCE_SQL = """
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature)::INT AS rank
FROM (SELECT inputs.model_name, name AS feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS importance
      FROM (SELECT model_name, unnest(features) AS name, generate_subscripts(features, 1) - 1 AS place
            FROM saved_models SEMI JOIN model_nodes USING (model_name)) AS inputs
      LEFT JOIN model_nodes AS nodes
        ON nodes.model_name = inputs.model_name AND left_no <> -1 AND nodes.feature IN (name, 'f' || place)
      GROUP BY 1, 2)
QUALIFY rank <= 15"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the saved plain model's holdout fit degrades when each feature is permuted."""
    matrix, model = load_matrix_and_model(spark, data_dir, PLAIN_MODEL)
    return importance.permutation_importance(matrix.valid, model)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable model's holdout error per boosting round, up to where early stopping would trigger."""
    return curves.until_early_stop(
        _evaluate_models(spark, data_dir, curves.error_curves)
    )


EARLY_STOPPING_CURVE_SQL = f"""
WITH {_HOLDOUT},
curves AS (
    SELECT model_name, round_no, {sql.rmse("sale_amount", "pred")} AS rmse
    FROM (SELECT *, row_number() OVER trees::INT AS round_no, base_score + sum(leaf_value) OVER trees AS pred
          FROM ({_leaves_sql("holdout", _USABLE_MODELS)}) JOIN holdout USING ({sql.KEY})
          WHERE sale_amount IS NOT NULL WINDOW trees AS (PARTITION BY model_name, {sql.KEY} ORDER BY tree_no))
    GROUP BY 1, 2),
judged AS (
    SELECT *, arg_min(round_no, [rmse, round_no]) OVER (PARTITION BY model_name ORDER BY round_no) AS best FROM curves)
SELECT model_name, round_no, rmse, round_no = max(best) OVER (PARTITION BY model_name) AS is_best
FROM judged
WHERE NOT EXISTS (FROM judged AS earlier WHERE earlier.model_name = judged.model_name
                  AND earlier.round_no < judged.round_no AND earlier.round_no = earlier.best + 30)"""


def _evaluate_models(
    spark: SparkSession, data_dir: str, evaluate: Callable[[DataFrame, dict], DataFrame]
) -> DataFrame:
    """Run ``evaluate`` on the labelled holdout for all usable models, loading one group of models at a time."""
    holdout_df = filter_labelled(feature_matrix(read_panel(spark, data_dir)).valid)
    model_groups = ModelCatalog.from_tables(spark, data_dir).usable_groups()
    return reduce(
        DataFrame.union,
        (checkpoint(evaluate(holdout_df, models)) for models in model_groups),
    )
