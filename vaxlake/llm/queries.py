"""Queries that run each corpus operator on a full input table with its production settings."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from vaxlake.llm.columns import text_or_empty
from vaxlake.llm.decontamination import flag_contamination
from vaxlake.llm.jaccard_join import cluster_near_duplicates
from vaxlake.llm.main_text import extract_main_text, fit_block_labeller
from vaxlake.llm.mixing import Source, mix_sources
from vaxlake.llm.personal_data import PII_RULES
from vaxlake.llm.quality import METRIC_COLUMNS, assess_quality
from vaxlake.llm.repeated_passages import remove_repeated_passages
from vaxlake.llm.sanitisation import sanitise
from vaxlake.llm.sharding import assign_shards, shard_for_key
from vaxlake.llm.token_counts import count_tokens
from vaxlake.llm.token_files import read_token_files, write_token_files
from vaxlake.workspace import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
ENCODING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_weights(sources: Sequence[Source]) -> list[float]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, redacted spans and sanitised text."""
    spans = col("spans")
    pii_kinds = [rule.name for rule in PII_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir), COUNTING_TOKENIZER)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(records, N_SHARDS, ties=["text_crc32", "size"])
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), N_SHARDS + 1)
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, and list the documents in the written files."""
    output_path = create_scratch_folder(spark, "tokens").uri
    write_token_files(
        read_corpus_table(spark, data_dir), output_path, ENCODING_TOKENIZER, END_ID
    )
    return read_token_files(spark, output_path, with_ids=False)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words; return word counts and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_words=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    mixed_df = mix_sources(
        read_corpus_table(spark, data_dir), mix_weights, MIX_BUDGET, MIX_MAX_COPIES
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the rules."""
    quality_df = assess_quality(read_corpus_table(spark, data_dir), carry=["doc_id"])
    return quality_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_failure_rate"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    n_items = size("leaks").cast("long").alias("n_leaked_items")
    flagged_df = flag_contamination(docs, benchmark)
    return flagged_df.select(
        "doc_id", "contaminated", n_items, to_json("leaks").alias("leaks")
    )
