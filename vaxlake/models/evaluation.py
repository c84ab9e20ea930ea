"""Evaluate the risk models on holdout years."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, floor, least, lit

from vaxlake.analysis.coverage import COVERAGE_TARGET
from vaxlake.functions.numbers import safe_divide
from vaxlake.models.risk import CLASSIFIERS, forest, filter_labelled, score, train
from vaxlake.operators.statistics import area_under_roc
from vaxlake.workspace import materialize, run_concurrently

TEST_YEAR = 2024
BACKTEST_YEARS = (2022, 2023, 2024)
TREE_COUNTS = (20, 60)
DEPTHS = (3, 5, 8)


def get_holdout_set(examples: DataFrame, year: int) -> DataFrame:
    return filter_labelled(examples).filter(col("ano") == year)


def compute_holdout_auc(
    model: PipelineModel | None, examples: DataFrame, year: int
) -> float | None:
    """Return the ROC AUC for `year`, or None if there is no model or either class is missing."""
    if model is None:
        return None
    scored_df = score(model, get_holdout_set(examples, year))
    return area_under_roc(scored_df, [], "probability", "label").first().auc


def compute_calibration_curve(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed positive rate per probability `bin`.

    The watch list multiplies probabilities by populations, so they must be well calibrated.
    ROC AUC only measures ranking quality.
    """
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        scored_df.dropna(subset=["probability", "label"])
        .groupBy(bin_index.alias("bin"))
        .agg(
            count("*").alias("n"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("observed_share"),
        )
    )


def backtest(
    examples: DataFrame,
    years: Sequence[int] = BACKTEST_YEARS,
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Evaluate each classifier on each of `years`, training on all earlier years.

    The 'baseline' is a persistence forecast: municipalities below target stay below target. A model
    is only useful if it beats this. Years whose training or test set lacks a class are skipped.
    """
    trials = list(product(years, CLASSIFIERS))
    fit_tasks = [
        partial(train, examples, CLASSIFIERS[name](), year) for year, name in trials
    ]
    models = dict(zip(trials, run_concurrently(examples.sparkSession, fit_tasks)))
    models = {trial: model for trial, model in models.items() if model is not None}

    trial_keys = ["test_year", "model"]
    baseline_df = filter_labelled(examples).filter(
        col("ano").isin([year for year, _ in models])
    )
    prediction_dfs = [
        baseline_df.select(
            col("ano").alias("test_year"),
            lit("baseline").alias("model"),
            "label",
            (-col("coverage")).alias("score"),
            (col("coverage") < target).cast("int").alias("prediction"),
        )
    ]
    for (year, name), model in models.items():
        scored_df = score(model, get_holdout_set(examples, year))
        prediction_dfs.append(
            scored_df.select("ano", lit(name), "label", "probability", "prediction")
        )
    predictions_df = materialize(reduce(DataFrame.union, prediction_dfs))

    training_sizes_df = (
        filter_labelled(examples)
        .groupBy("ano")
        .count()
        .withColumn("test_year", explode(lit(list(years))))
        .filter(col("ano") < col("test_year"))
        .groupBy("test_year")
        .agg(F.sum("count").alias("n_train"))
    )
    true_positives = F.sum(col("label") * col("prediction"))
    return (
        predictions_df.groupBy(*trial_keys)
        .agg(
            count("*").alias("n_test"),
            F.sum("label").alias("n_positive"),
            safe_divide(true_positives, F.sum("prediction")).alias("precision"),
            safe_divide(true_positives, F.sum("label")).alias("recall"),
        )
        .join(
            area_under_roc(predictions_df, trial_keys, "score", "label").dropna(),
            trial_keys,
        )
        .join(training_sizes_df, "test_year")
        .select(
            *trial_keys, "n_train", "n_test", "n_positive", "auc", "precision", "recall"
        )
    )


def grid_search_forests(
    examples: DataFrame,
    year: int,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
) -> list[tuple[int, int, float | None]]:
    """Return (n_trees, depth, AUC for `year`) tuples, best first; ties favour the simpler model."""

    def evaluate_params(n_trees: int, depth: int) -> tuple[int, int, float | None]:
        model = train(examples, forest(n_trees, depth), year)
        return n_trees, depth, compute_holdout_auc(model, examples, year)

    def sort_key(result: tuple[int, int, float | None]) -> tuple:
        n_trees, depth, auc = result
        return auc is None, -(auc or 0.0), depth, n_trees

    trials = [
        partial(evaluate_params, *params) for params in product(tree_counts, depths)
    ]
    return sorted(run_concurrently(examples.sparkSession, trials), key=sort_key)
