"""Risk model tests: accuracy on the sample tables and behaviour on synthetic data."""

import json
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.brute_force import area_under_roc, group_by_key
from tests.helpers import assert_same_rows, run_reference_sql
from vaxlake import layout, queries
from vaxlake.models import evaluation, explanation, risk
from vaxlake.plans.risk import (
    TUNED_MODEL,
    load_model,
    publish_watch_list,
    train_and_test,
    train_forecaster,
    tune_forest,
)
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import run_concurrently

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in risk.FEATURES)


@pytest.fixture(scope="module")
def sample(medium_dir):
    return run_reference_sql(medium_dir, "risk_features").to_pandas()


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic history labelled by coverage and HDI, with one constant and one null feature."""
    rng = np.random.default_rng(6)
    rows = []
    for ano in range(2021, 2026):
        for i, (coverage, hdi, income) in enumerate(rng.random((200, 3)).tolist()):
            label = None if ano == 2025 else int(coverage + 0.5 * hdi < 0.75)
            features = coverage, None, 100 + i, income if i % 9 else None, hdi, 0.5
            rows.append((f"{i:07d}", ano, *features, label))
    return create_literal_table(
        spark, rows, f"mun_code string, ano int, {FEATURE_SCHEMA}, label int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return risk.train(examples, risk.forest(), 2024)


@pytest.mark.parametrize(
    "query", [queries.risk.risk_random_forest, queries.risk.risk_boosted_trees]
)
def test_models_beat_baseline_on_holdout_year(spark, medium_dir, sample, query):
    predictions = query(spark, medium_dir).toPandas()
    rows = predictions.merge(sample[sample.ano == 2024], validate="1:1")
    assert len(rows) == len(predictions) == (sample.ano == 2024).sum()
    assert (rows.prediction == (rows.probability > 0.5)).all()
    assert rows.probability.between(0, 1).all()
    assert area_under_roc(rows.probability, rows.label) > area_under_roc(
        -rows.coverage, rows.label
    )


def test_models_meet_quality_thresholds_on_large_sample(spark, large_dir):
    query_names = [
        "risk_random_forest",
        "risk_boosted_trees",
        "feature_importance",
        "permutation_importance",
    ]
    tasks = [
        lambda name=name: getattr(queries.risk, name)(spark, large_dir).toPandas()
        for name in query_names
    ]
    forest, boosted, importance, permuted = run_concurrently(spark, tasks)
    labelled = (
        run_reference_sql(large_dir, "risk_features").to_pandas().dropna(subset="label")
    )
    assert (labelled.ano < 2024).sum() >= 2000 and (labelled.ano == 2024).sum() >= 500
    for rows in (boosted.merge(labelled), forest.merge(labelled)):
        auc = area_under_roc(rows.probability, rows.label)
        assert auc >= area_under_roc(-rows.coverage, rows.label) - 0.03
    forest_importance = (
        importance[importance.model == "forest"].set_index("feature").importance
    )
    assert forest_importance["coverage"] > forest_importance["population"]
    assert set(permuted.feature) == set(risk.FEATURES) and set(permuted.n_test) == {
        len(rows)
    }
    assert np.allclose(permuted.base_auc, auc) and permuted.auc_drop.max() > 0.01
    assert np.allclose(permuted.auc_drop, auc - permuted.shuffled_auc)


def test_tuning_and_calibration_use_expected_year_splits(spark, medium_dir, sample):
    labelled = sample.dropna(subset="label")
    trials = queries.risk.risk_model_tuning(spark, medium_dir).collect()
    assert {row[2:4] for row in trials} == {
        ((labelled.ano < 2023).sum(), (labelled.ano == 2023).sum())
    }
    (chosen,) = [row for row in trials if row.chosen]
    assert chosen.validation_auc == max(row.validation_auc for row in trials)
    assert chosen.test_auc > 0.7
    bins = queries.risk.risk_calibration(spark, medium_dir).collect()
    holdout = labelled[labelled.ano == 2024]
    assert sum(count for _, count, _, _ in bins) == len(holdout)
    assert sum(count * rate for _, count, _, rate in bins) == pytest.approx(
        holdout.label.sum()
    )


def test_backtest(spark, medium_dir, sample):
    results = {
        row[:2]: row for row in queries.risk.risk_backtest(spark, medium_dir).collect()
    }
    labelled = sample.dropna(subset="label")
    assert len(results) == 9
    for year in evaluation.BACKTEST_YEARS:
        rows = labelled[labelled.ano == year]
        counts = (labelled.ano < year).sum(), len(rows), rows.label.sum()
        flagged = rows.label[rows.coverage < 0.9]
        auc = area_under_roc(-rows.coverage, rows.label)
        metrics = auc, flagged.mean(), flagged.sum() / rows.label.sum()
        assert results[year, "baseline"][2:] == pytest.approx((*counts, *metrics))
        for name in risk.CLASSIFIERS:
            assert (
                results[year, name][2:5] == counts
                and results[year, name].auc > auc - 0.05
            )


def test_feature_importance_is_normalised_and_ranked(spark, medium_dir):
    rows_by_model = group_by_key(
        queries.risk.feature_importance(spark, medium_dir).collect(), lambda r: r.model
    )
    assert rows_by_model.keys() == risk.CLASSIFIERS.keys()
    for rows in rows_by_model.values():
        rows.sort(key=lambda row: (-row.importance, row.feature))
        assert [row.importance_rank for row in rows] == [1, 2, 3, 4, 5, 6]
        assert sum(row.importance for row in rows) == pytest.approx(1)


def test_contributions_sum_to_watch_list_probabilities(spark, medium_dir, sample):
    watch_list = queries.risk.risk_forecast(spark, medium_dir).collect()
    assert sorted(row.mun_code for row in watch_list) == sorted(
        sample.mun_code[sample.ano == 2025]
    )
    explanations = group_by_key(
        queries.risk.risk_explanations(spark, medium_dir).collect(), lambda r: r[:3]
    )
    assert len(explanations) == len(watch_list)
    for row in watch_list:
        factors = explanations[row.mun_code, 2026, row.priority]
        assert sorted(factor.factor_rank for factor in factors) == [1, 2, 3, 4, 5, 6]
        total = factors[0].typical_probability + sum(
            factor.contribution for factor in factors
        )
        assert total == pytest.approx(row.probability)


def test_training_is_independent_of_future_data_and_row_order(examples, model):
    is_future = col("ano") >= 2024
    label = when(is_future, 1 - col("label")).otherwise(col("label"))
    income = when(is_future, 1e6).otherwise(col("income"))
    perturbed = examples.withColumns({"label": label, "income": income}).repartition(
        3, "hdi"
    )
    retrained = risk.train(perturbed, risk.forest(), 2024)
    assert_same_rows(risk.score(retrained, examples), risk.score(model, examples))


def test_single_class_data_produces_no_model(lake, examples):
    single_class = examples.withColumn("label", lit(1))
    predictions = train_and_test(lake, single_class, "forest")
    assert_same_rows(
        predictions.select("probability", "prediction"), [(None, None)] * 200
    )
    assert not train_forecaster(lake, single_class)
    assert publish_watch_list(lake, single_class).isEmpty()
    assert evaluation.backtest(single_class).isEmpty()
    chosen = tune_forest(lake, single_class).where("chosen")
    assert_same_rows(chosen, [(20, 3, 400, 200, None, True, None)])


def test_tuning_saves_and_tests_only_best_model(lake, examples):
    results = tune_forest(lake, examples).collect()
    best = min(
        results, key=lambda row: (-row.validation_auc, row.max_depth, row.n_trees)
    )
    assert len(results) == 6 and [
        row for row in results if row.chosen or row.test_auc
    ] == [best]
    scored = risk.score(
        load_model(lake, TUNED_MODEL), examples.where("ano = 2024")
    ).toPandas()
    assert best.test_auc == pytest.approx(
        area_under_roc(scored.probability, scored.label)
    )
    saved_params = json.loads(
        lake.read(layout.model_versions(TUNED_MODEL)).first().settings
    )
    assert (saved_params["numTrees"], saved_params["maxDepth"]) == best[:2]


def test_watch_list_uses_saved_model_and_overwrites_forecast_year(lake, examples):
    train_forecaster(lake, examples)
    publish_watch_list(lake, examples.where("ano < 2025"))
    publish_watch_list(lake, examples.where("population < 110"))
    watch_list = publish_watch_list(lake, examples)
    counts_by_year = lake.read(layout.WATCH_LIST).groupBy("forecast_year").count()
    assert_same_rows(counts_by_year, [(2025, 200), (2026, 200)])
    rescored = risk.score(
        risk.train(examples, risk.forest()), examples.where("ano = 2025")
    ).collect()
    rescored.sort(key=lambda row: (-row.probability * row.population, row.mun_code))
    expected = [
        (row.mun_code, row.probability, priority)
        for priority, row in enumerate(rescored, 1)
    ]
    assert_same_rows(watch_list.select("mun_code", "probability", "priority"), expected)


def test_permutation_importance_identifies_informative_features(examples, model):
    rows = explanation.compute_permutation_importance(
        model, evaluation.get_holdout_set(examples, 2024)
    ).collect()
    auc_drops = {
        row.feature: row.auc_drop
        for row in sorted(rows, key=lambda row: row.importance_rank)
    }
    assert list(auc_drops)[:2] == ["coverage", "hdi"] and auc_drops["coverage"] > 0.25
    assert auc_drops["urban_share"] == auc_drops["previous_coverage"] == 0
    assert {row.base_auc for row in rows} == {
        evaluation.compute_holdout_auc(model, examples, 2024)
    }


def test_shapley_values_equal_mean_marginal_contributions(spark, examples, model):
    example = examples.where("ano = 2024 and mun_code = '0000001'")
    values = example.select(*risk.FEATURES).first()
    masked_rows = [
        (
            subset,
            *(value if subset >> bit & 1 else None for bit, value in enumerate(values)),
        )
        for subset in range(64)
    ]
    scored = risk.score(
        model, create_literal_table(spark, masked_rows, f"subset int, {FEATURE_SCHEMA}")
    )
    probabilities = dict(scored.select("subset", "probability").collect())
    contributions = [0.0] * 6
    for order in permutations(range(6)):
        for step, bit in enumerate(order):
            mask = sum(1 << prior_bit for prior_bit in order[:step])
            contributions[bit] += (
                probabilities[mask | 1 << bit] - probabilities[mask]
            ) / 720
    result = explanation.compute_shapley_values(model, example, ["mun_code"])
    assert_same_rows(
        result.select("feature", "value", "contribution"),
        zip(risk.FEATURES, values, contributions),
    )


def test_calibration(spark):
    rows = [(0.0, 0), (0.08, 1), (0.9, 1), (1.0, 1), (None, 1), (0.5, None)]
    scored = create_literal_table(spark, rows, "probability double, label int")
    assert_same_rows(
        evaluation.compute_calibration_curve(scored),
        [(0, 2, 0.04, 0.5), (9, 2, 0.95, 1.0)],
    )
