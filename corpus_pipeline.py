"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns. Handling of nulls, empty texts and duplicate rows
is documented on each stage's operator. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vaxlake.llm import queries
from vaxlake.llm.decontamination import flag_contamination
from vaxlake.llm.jaccard_join import drop_near_duplicates
from vaxlake.llm.mixing import mix_sources, explode_copies
from vaxlake.llm.quality import assess_quality
from vaxlake.llm.sharding import assign_shards, write_shards
from vaxlake.llm.storage import enclosed
from vaxlake.session import build_session
from vaxlake.sources.folders import Folder

_READ_COLUMNS = ("doc_id", "text", "source")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty or repetitive documents, and sources that consist mostly of them."""
    return _select_rows_preserving_schema(
        docs, lambda df: assess_quality(df).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, using 80% Jaccard similarity on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return _select_rows_preserving_schema(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, emitting each at most twice with its original ID."""

    def resample(df: DataFrame) -> DataFrame:
        return explode_copies(
            mix_sources(
                df, queries.mix_weights, queries.MIX_BUDGET, queries.MIX_MAX_COPIES
            )
        )

    return _select_rows_preserving_schema(docs, resample)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns."""
    return assign_shards(docs, queries.N_SHARDS, ties=["text"])


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are
    deleted. The shared folder therefore holds only the current stage's data, and finally the result.
    """
    return _run_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of documents into training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of `documents` and `benchmark`"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the shards, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    # Fail fast: the writer also rejects an existing path, but only after the pipeline has run.
    if Folder(spark, args.out).exists():
        parser.error(f"{args.out} already exists")
    write_shards(run(spark, args.data), args.out)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return queries.read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    with enclosed(spark) as materialize_result:
        return materialize_result(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def _select_rows_preserving_schema(
    docs: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `select_rows`, aliasing pass-through columns so its output cannot overwrite them."""
    aliases = [
        name if name in _READ_COLUMNS else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return select_rows(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    main()
