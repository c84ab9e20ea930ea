"""Extract the main text of web pages with a recurrent block labeller.

Following BoilerNet (Leonhardt, Anand and Khosla, 2020), a page is modelled as a sequence of leaf
blocks. Each block is encoded as a feature vector of its tag path and hashed words, and a
bidirectional LSTM over the whole page classifies it as article content or boilerplate. Predictions
depend on context: the same paragraph is kept on an otherwise empty page but dropped when it appears
next to a marked-up article.
"""

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from vaxlake.llm import lstm
from vaxlake.llm.arrays import iter_batch_slices
from vaxlake.llm.columns import text_or_empty
from vaxlake.llm.html_blocks import extract_block_features, parse_leaf_blocks
from vaxlake.llm.page_layouts import LabelledPage, generate_synthetic_pages
from vaxlake.sources.tables import create_literal_table

# Larger pages are excluded from the training sample, but are still extracted in full.
MAX_SAMPLE_PAGE_BYTES = 2**17


def fit_block_labeller(
    pages_df: DataFrame,
    known_text_col: str | None = None,
    max_sample_pages: int = 200,
    layouts: int = 2000,
    seed: int = 0,
) -> lstm.Weights:
    """Train the block labeller on up to `max_sample_pages` pages, sampled by the hash of `html`.

    The sampled words are used to generate `layouts` labelled synthetic pages. If `known_text_col`
    names a column of ground-truth main text (blocks separated by blank lines), only pages where it
    is non-null are sampled, and they are also used as training examples. Empty input is supported.
    """
    known_text = col(known_text_col) if known_text_col else lit("")
    eligible_df = pages_df.select("html", known_text.alias("known")).filter(
        (octet_length("html") <= MAX_SAMPLE_PAGE_BYTES) & col("known").isNotNull()
    )
    hashed_df = eligible_df.withColumn("draw", xxhash64(lit(seed), "html", "known"))

    def fit(sample: pa.Table) -> pa.Table:
        rows = sample.sort_by("draw").to_pylist()
        parsed_pages = [parse_leaf_blocks(row["html"]) for row in rows]
        examples = generate_synthetic_pages(
            [block.text for page in parsed_pages for block in page], layouts, seed
        )
        for page, row in zip(parsed_pages, rows if known_text_col else []):
            main_blocks = set(row["known"].split("\n\n"))
            examples.append((page, [block.text in main_blocks for block in page]))
        np.savez(buffer := io.BytesIO(), **train_labeller(examples, seed))
        return pa.table({"weights": [buffer.getvalue()]})

    # The sample is bounded, so train in one task. A placeholder row makes it run on empty input.
    placeholder_df = create_literal_table(
        pages_df.sparkSession, [("", "", 0)], "html string, known string, draw long"
    )
    sample_df = hashed_df.orderBy("draw").limit(max_sample_pages).union(placeholder_df)
    model_row = sample_df.groupBy().applyInArrow(fit, "weights binary").first()
    return dict(np.load(io.BytesIO(model_row.weights)))


def extract_main_text(pages_df: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Add or replace the `text` column with each page's article blocks, separated by blank lines.

    `html` is parsed without truncation. Null, empty or malformed markup does not raise, and a page
    with no article yields an empty string. Rows are processed independently with no shuffle, so
    duplicate rows and other columns don't affect the result. Empty input returns no rows.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            for batch_slice in iter_batch_slices(html_batch):
                html_bytes = html_batch[batch_slice].cast(pa.large_binary()).to_pylist()
                html_docs = [page.decode(errors="replace") for page in html_bytes]
                yield pa.array(
                    extract_main_text_batch(html_docs, labeller), pa.string()
                )

    return pages_df.withColumn("text", main_text(text_or_empty("html")))


def extract_main_text_batch(
    html_docs: Sequence[str], labeller: lstm.Weights
) -> list[str]:
    """Return the main text of each HTML document in a batch."""
    pages = [parse_leaf_blocks(html) for html in html_docs]
    lengths = np.array([len(page) for page in pages], np.int64)
    predictions = iter(
        (
            lstm.predict_logits(labeller, extract_block_features(pages), lengths) > 0
        ).tolist()
    )
    return [
        "\n\n".join([block.text for block in page if next(predictions)])
        for page in pages
    ]


def train_labeller(examples: Sequence[LabelledPage], seed: int = 0) -> lstm.Weights:
    """Train the LSTM on pages with block-level labels."""
    pages, labels = zip(
        *((page, page_labels) for page, page_labels in examples if page)
    )
    lengths = np.array([len(page) for page in pages])
    flat_labels = np.concatenate(labels)
    return lstm.train(
        extract_block_features(pages),
        lengths,
        flat_labels.astype(np.float32),
        seed=seed,
    )
