"""Queries that train, evaluate and explain models predicting next year's low coverage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vaxlake.models import evaluation, explanation
from vaxlake.models.evaluation import TEST_YEAR
from vaxlake.models.risk import CLASSIFIERS, build_examples, forest, score, train
from vaxlake.plans import risk
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake
from vaxlake.workspace import run_concurrently


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per municipality and year, labelled with the next year's outcome."""
    inputs = Inputs(spark, data_dir)
    return build_examples(inputs.coverage(), inputs.municipalities)


def risk_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the years before 2024 and score the 2024 holdout set."""
    return risk.train_and_test(
        Lake.scratch(spark), Inputs(spark, data_dir).examples(), "forest"
    )


def risk_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the years before 2024 and score the 2024 holdout set."""
    return risk.train_and_test(
        Lake.scratch(spark), Inputs(spark, data_dir).examples(), "boosted"
    )


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-year walk-forward backtest of both models against a no-change baseline."""
    return evaluation.backtest(Inputs(spark, data_dir).examples())


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's calibration curve on the 2024 holdout set."""
    examples = Inputs(spark, data_dir).examples()
    model = train(examples, forest(), TEST_YEAR)
    return evaluation.compute_calibration_curve(
        score(model, evaluation.get_holdout_set(examples, TEST_YEAR))
    )


def risk_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth on 2023, and test the best model on 2024."""
    return risk.tune_forest(Lake.scratch(spark), Inputs(spark, data_dir).examples())


def risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all history and publish the coming year's watch list."""
    examples = Inputs(spark, data_dir).examples()
    lake = Lake.scratch(spark)
    risk.train_forecaster(lake, examples)
    return risk.publish_watch_list(lake, examples)


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the risk of every municipality on the watch list."""
    examples = Inputs(spark, data_dir).examples()
    lake = Lake.scratch(spark)
    risk.train_forecaster(lake, examples)
    risk.publish_watch_list(lake, examples)
    return risk.explain_watch_list(lake, examples)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the random forest and the gradient-boosted trees."""
    examples = Inputs(spark, data_dir).examples()
    training_tasks = [
        partial(train, examples, make_classifier(), TEST_YEAR)
        for make_classifier in CLASSIFIERS.values()
    ]
    models = dict(zip(CLASSIFIERS, run_concurrently(spark, training_tasks)))
    return explanation.compute_split_importance(spark, models)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's permutation feature importance on the 2024 holdout set."""
    examples = Inputs(spark, data_dir).examples()
    model = train(examples, forest(), TEST_YEAR)
    return explanation.compute_permutation_importance(
        model, evaluation.get_holdout_set(examples, TEST_YEAR)
    )
