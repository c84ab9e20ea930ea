"""Predict which municipalities will be below the coverage target next year."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, percentile_approx

from vaxlake.analysis.coverage import COVERAGE_TARGET, filter_valid_coverage
from vaxlake.analysis.inequality import with_indicators
from vaxlake.analysis.trends import coverage_at_year_offset
from vaxlake.models.training import SEED, repartition_deterministically
from vaxlake.operators.ordering import with_row_numbers

KEY_COLUMNS = ("mun_code", "ano")
FEATURES = (
    "coverage",
    "previous_coverage",
    "population",
    "income",
    "hdi",
    "urban_share",
)

Classifier = RandomForestClassifier | GBTClassifier


def forest(n_trees: int = 100, max_depth: int = 5, seed: int = SEED) -> Classifier:
    """Create a random forest with leaves large enough for stable probability estimates."""
    return RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        maxBins=64,
        seed=seed,
    )


def boosted(n_trees: int = 20, max_depth: int = 3, seed: int = SEED) -> Classifier:
    """Create a GBT classifier, kept shallow as coverage in small municipalities is mostly noise."""
    return GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        maxBins=64,
        seed=seed,
    )


CLASSIFIERS = {"forest": forest, "boosted": boosted}


def build_examples(
    coverage: DataFrame, municipalities: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Build features per municipality and year, with `label` 1 if the next year is below target.

    Only the label uses future data. It is null when the next year's coverage is unknown.
    """
    history_df = filter_valid_coverage(coverage).withColumns(
        {
            "previous_coverage": coverage_at_year_offset(-1),
            "label": (coverage_at_year_offset(1) < target).cast("int"),
        }
    )
    return with_indicators(history_df, municipalities).select(
        *KEY_COLUMNS, *FEATURES, "label"
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter(col("label").isNotNull())


def train(
    examples: DataFrame, classifier: Classifier, before_year: int | None = None
) -> PipelineModel | None:
    """Fit a pipeline on the labelled examples, limited to years before `before_year` if given.

    Returns None unless both classes are present. The split is time-based because a random split
    would leak the test years into training. Missing features are imputed with the training
    medians, which are stored in the model.
    """
    training_df = filter_labelled(examples)
    if before_year is not None:
        training_df = training_df.filter(col("ano") < before_year)
    median_exprs = [
        percentile_approx(col(name).cast("double"), 0.5) for name in FEATURES
    ]
    n_rows, n_positive, *medians = training_df.agg(
        count("*"), F.sum("label"), *median_exprs
    ).first()
    if not n_rows or n_positive in (0, n_rows):
        return None
    imputation_sql = ", ".join(
        f"coalesce(double({name}), double('{median or 0.0!r}')) AS filled_{name}"
        for name, median in zip(FEATURES, medians)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in FEATURES], outputCol="features"
        ),
        classifier,
    ]
    return Pipeline(stages=stages).fit(
        repartition_deterministically(training_df, KEY_COLUMNS, n_rows)
    )


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the positive-class `probability` and `prediction`; both are null if `model` is None."""
    if model is None:
        scored_df = df.withColumn("probability", lit(None).cast("double"))
    else:
        probability = vector_to_array(col("probability"))[1]
        scored_df = model.transform(df).select(
            *df.columns, probability.alias("probability")
        )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def get_latest_examples(examples: DataFrame) -> DataFrame:
    """Return the latest year's examples, with the following year as `forecast_year`."""
    latest_df = examples.filter(col("ano") == examples.agg(F.max("ano")).scalar())
    return latest_df.select(
        "mun_code", (col("ano") + 1).alias("forecast_year"), *FEATURES
    )


def rank_by_people_at_risk(scored_df: DataFrame) -> DataFrame:
    """Add a `priority` rank, ordered by descending expected population at risk."""
    weighted_df = scored_df.withColumn(
        "people_at_risk", col("probability") * col("population")
    )
    ranked_df = with_row_numbers(
        weighted_df, [], [desc("people_at_risk"), "mun_code"], "priority"
    )
    return ranked_df.select(*weighted_df.columns, col("priority").cast("int"))
