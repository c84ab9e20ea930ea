"""Train, save and apply the models that predict low coverage.

Each training run saves a new version, so scoring never loads a partially written model.
"""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from vaxlake import layout
from vaxlake.models import risk
from vaxlake.models.evaluation import (
    TEST_YEAR,
    compute_holdout_auc,
    grid_search_forests,
)
from vaxlake.models.explanation import compute_shapley_values
from vaxlake.sources.folders import Folder
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import run_concurrently

FORECAST_MODEL = "forecast"
TUNED_MODEL = "tuned_forest"

_log = logging.getLogger(__name__)


def train_and_test(
    lake: Lake, examples: DataFrame, classifier_name: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train on the years before `test_year`, save the model, and return predictions for that year."""
    model = risk.train(examples, risk.CLASSIFIERS[classifier_name](), test_year)
    _save_model(lake, classifier_name, model, examples, test_year)
    scored = risk.score(model, examples.filter(col("ano") == test_year))
    return scored.select(*risk.KEY_COLUMNS, "label", "probability", "prediction")


def tune_forest(
    lake: Lake, examples: DataFrame, test_year: int = TEST_YEAR
) -> DataFrame:
    """Tune tree count and depth on the year before `test_year`, then test and save the best forest.

    Only the selected model is evaluated on the test year, so `test_auc` is free of selection bias.
    """
    validation_year = test_year - 1
    results = grid_search_forests(examples, validation_year)
    best_params = results[0][:2]
    model = risk.train(examples, risk.forest(*best_params), test_year)
    test_auc = _save_model(lake, TUNED_MODEL, model, examples, test_year)

    year = col("ano")
    split_sizes = (
        risk.filter_labelled(examples)
        .agg(count_if(year < validation_year), count_if(year == validation_year))
        .first()
    )
    rows = [
        (n_trees, depth, *split_sizes, auc, rank == 0, test_auc if rank == 0 else None)
        for rank, (n_trees, depth, auc) in enumerate(results)
    ]
    schema = """n_trees int, max_depth int, n_train bigint, n_validation bigint,
        validation_auc double, chosen boolean, test_auc double"""
    return create_literal_table(lake.spark, rows, schema)


def train_forecaster(
    lake: Lake, examples: DataFrame, classifier_name: str = "forest"
) -> bool:
    """Train on all history and save the model. Return False if either class is missing."""
    model = risk.train(examples, risk.CLASSIFIERS[classifier_name]())
    _save_model(lake, FORECAST_MODEL, model, examples)
    return model is not None


def publish_watch_list(lake: Lake, examples: DataFrame) -> DataFrame:
    """Score the latest year with the saved model, then write and return the next year's watch list.

    Other years' partitions are preserved. The result is empty if there is no saved model or no
    examples to score.
    """
    model = load_model(lake, FORECAST_MODEL)
    latest_examples = risk.get_latest_examples(examples)
    first_row = latest_examples.select("forecast_year").first()
    if model is None or first_row is None:
        _log.warning("no watch list: there is no stored model, or nothing to score")
        return create_literal_table(lake.spark, [], layout.WATCH_LIST.schema)
    ranked = risk.rank_by_people_at_risk(risk.score(model, latest_examples))
    lake.write_partition(layout.WATCH_LIST, first_row.forecast_year, ranked)
    return lake.read_partition(layout.WATCH_LIST, first_row.forecast_year)


def explain_watch_list(lake: Lake, examples: DataFrame) -> DataFrame:
    """Return per-feature Shapley values for each municipality on the latest watch list."""
    join_keys = ["mun_code", "forecast_year"]
    watch_list = lake.read(layout.WATCH_LIST).select(*join_keys, "priority")
    listed_examples = risk.get_latest_examples(examples).join(watch_list, join_keys)
    return compute_shapley_values(
        load_model(lake, FORECAST_MODEL), listed_examples, [*join_keys, "priority"]
    )


def load_model(lake: Lake, name: str) -> PipelineModel | None:
    """Load the latest version of a model, including its imputation values, or None if none exists."""
    version = lake.last_partition(layout.model_versions(name))
    return (
        PipelineModel.load(f"{_get_model_folder(lake, name).uri}/{version}")
        if version
        else None
    )


def _get_model_folder(lake: Lake, name: str) -> Folder:
    return lake.root / f"{layout.RISK_MODELS}/{name}/fitted"


def _save_model(
    lake: Lake,
    name: str,
    model: PipelineModel | None,
    examples: DataFrame,
    test_year: int | None = None,
) -> float | None:
    """Save a new model version with its hyperparameters and ROC AUC on `test_year`; return the AUC."""
    if model is None:
        _log.warning(
            "model %s was not trained: its examples lack one of the labels", name
        )
        return None
    versions_table = layout.model_versions(name)
    model_dir = _get_model_folder(lake, name)
    version = max(map(int, model_dir.names()), default=0) + 1

    def save() -> None:
        model.save(f"{model_dir.uri}/{version}")

    def evaluate() -> float | None:
        return (
            None
            if test_year is None
            else compute_holdout_auc(model, examples, test_year)
        )

    _, auc = run_concurrently(lake.spark, [save, evaluate])
    classifier = model.stages[-1]
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    version_row = (
        version,
        type(classifier).__name__,
        json.dumps(params, sort_keys=True),
        test_year,
        auc,
    )
    lake.write_partition(
        versions_table,
        version,
        create_literal_table(lake.spark, [version_row], versions_table.schema),
    )
    _log.info("stored %s version %d; area under the ROC curve: %s", name, version, auc)
    return auc
