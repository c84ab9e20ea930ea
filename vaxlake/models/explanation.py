"""Global feature importance and per-municipality explanations for the risk models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    getbit,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vaxlake.models.risk import FEATURES, KEY_COLUMNS, score
from vaxlake.models.training import SEED
from vaxlake.operators.ordering import with_row_numbers
from vaxlake.operators.statistics import area_under_roc
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import materialize

N_PERMUTATIONS = 5


def compute_split_importance(
    spark: SparkSession, models: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Return the normalised impurity-based feature importances of each model."""
    rows = []
    for name, model in models.items():
        if model is not None:
            importances = model.stages[-1].featureImportances.toArray().tolist()
            rows += [
                (name, *entry)
                for entry in _rank_features(dict(zip(FEATURES, importances)))
            ]
    schema = "model string, feature string, importance double, importance_rank int"
    return create_literal_table(spark, rows, schema)


def compute_permutation_importance(
    model: PipelineModel | None,
    df: DataFrame,
    n_permutations: int = N_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean drop in ROC AUC on the labelled `df` when each feature is permuted.

    Unlike split importance, this measures how much a feature helps on unseen data. The result is
    empty if there is no model or either class is missing.
    """
    schema = """feature string, n_test bigint, base_auc double, shuffled_auc double,
        auc_drop double, importance_rank int"""
    scored_df = score(model, _build_permuted_variants(df, n_permutations, seed))
    auc_df = area_under_roc(scored_df, ["feature", "shuffle"], "probability", "label")
    aucs = {(row.feature, row.shuffle): row.auc for row in auc_df.collect()}
    base_auc = aucs.get((None, 0))
    if model is None or base_auc is None:
        return create_literal_table(df.sparkSession, [], schema)
    auc_drops = {
        name: sum(base_auc - aucs[name, i] for i in range(1, n_permutations + 1))
        / n_permutations
        for name in FEATURES
    }
    n_test = df.count()
    results = [
        (name, n_test, base_auc, base_auc - drop, drop, rank)
        for name, drop, rank in _rank_features(auc_drops)
    ]
    return create_literal_table(df.sparkSession, results, schema)


def compute_shapley_values(
    model: PipelineModel | None, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Decompose each row's `probability` into a `contribution` per feature.

    Contributions are exact Shapley values relative to a baseline with every feature at its training
    median, so they sum to `probability` minus `typical_probability`. Each row is scored once per
    feature subset, with the other features set to null so that the model imputes their medians.
    """
    n_features = len(FEATURES)
    subset_mask = col("subset")
    masked_features = {
        name: when(getbit(subset_mask, lit(i)) == 1, col(name))
        for i, name in enumerate(FEATURES)
    }
    variants_df = (
        df.withColumn("values", array(*(col(name).cast("double") for name in FEATURES)))
        .withColumn("subset", explode(sequence(lit(0), lit(2**n_features - 1))))
        .withColumns(masked_features)
    )
    weights = lit(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    feature_bit = expr("shiftleft(1, position)")

    def add_marginal_contribution(acc: Column, coalition: Column) -> Column:
        marginal = get("chances", coalition + feature_bit) - get("chances", coalition)
        return acc + get(weights, bit_count(coalition)) * marginal

    coalitions = F.filter(
        lit(list(range(2**n_features))), lambda mask: mask.bitwiseAND(feature_bit) == 0
    )
    contribution = col("contribution")
    effect = (
        when(contribution > 0, "raises")
        .when(contribution < 0, "lowers")
        .otherwise("none")
    )
    rank_window = Window.partitionBy(*key_columns).orderBy(
        F.abs(contribution).desc(), "feature"
    )
    probabilities = sort_array(collect_list(struct("subset", "probability")))[
        "probability"
    ]
    return (
        score(model, variants_df)
        .groupBy(*key_columns, "values")
        .agg(probabilities.alias("chances"))
        .filter(col("chances")[0].isNotNull())
        .select(
            *key_columns, "chances", posexplode("values").alias("position", "value")
        )
        .select(
            *key_columns,
            element_at("chances", -1).alias("probability"),
            col("chances")[0].alias("typical_probability"),
            get(lit(list(FEATURES)), "position").alias("feature"),
            "value",
            aggregate(coalitions, lit(0.0), add_marginal_contribution).alias(
                "contribution"
            ),
        )
        .withColumns({"effect": effect, "factor_rank": row_number().over(rank_window)})
    )


def _rank_features(importances: Mapping[str, float]) -> list[tuple[str, float, int]]:
    sorted_items = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    return [(name, value, rank) for rank, (name, value) in enumerate(sorted_items, 1)]


def _build_permuted_variants(
    df: DataFrame, n_permutations: int, seed: int
) -> DataFrame:
    """Return the original rows (`shuffle` 0) plus a copy per permutation and permuted `feature`.

    Rows are numbered in several random orders. Joining the first order to another on row number
    gives a uniform permutation of all rows using only an equi-join.
    """
    permutation_id = col("shuffle")
    replicated_df = df.withColumn(
        "shuffle", explode(sequence(lit(0), lit(n_permutations)))
    )
    sort_hash = xxhash64(lit(seed), permutation_id, *KEY_COLUMNS)
    numbered_df = materialize(
        with_row_numbers(replicated_df, ["shuffle"], [sort_hash, *KEY_COLUMNS], "place")
    )
    donors_df = numbered_df.select("shuffle", "place", struct(*FEATURES).alias("donor"))
    permuted_features = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in FEATURES
    }
    return (
        numbered_df.filter(permutation_id == 0)
        .select("place", "label", *FEATURES)
        .join(donors_df, "place")
        .withColumn(
            "feature", explode_outer(when(permutation_id > 0, lit(list(FEATURES))))
        )
        .withColumns(permuted_features)
    )
