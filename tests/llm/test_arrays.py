import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import split_into_words
from vaxlake.llm.arrays import (
    merge_spans,
    ngram_hashes,
    iter_batch_slices,
    split_words,
    to_utf8_buffer,
)
from vaxlake.llm.columns import exclusive_prefix_sum

FRAGMENTS = st.sampled_from(
    ["a", "b", "é", " ", "\n", "\x00", " ", "abcdefgh", "z" * 70]
)
TEXTS = st.lists(st.none() | st.lists(FRAGMENTS, max_size=12).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    words = split_words(*to_utf8_buffer(pa.array(["skipped", *texts], pa.string())[1:]))
    expected_words = [split_into_words(text) for text in texts]
    ngrams = [
        tuple(w[i : i + width])
        for w in expected_words
        for i in range(len(w) - width + 1)
    ]
    hashes = ngram_hashes(words.hashes(), width)[words.windows(width)[0]].tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))
    joined = words.joined(np.arange(len(words.starts)), np.diff(words.bounds))
    assert joined.to_pylist() == [" ".join(w).encode() for w in expected_words]


@settings(deadline=None)
@given(TEXTS)
def test_batch_slices_cover_each_row_exactly_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text
        for batch_slice in iter_batch_slices(array, 20)
        for text in array[batch_slice].to_pylist()
    ] == texts


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_exclusive_prefix_sum_across_block_boundaries(spark):
    arrays = [list(range(count)) for count in (0, 1, 256, 257, 1000)]
    df = spark.createDataFrame(
        pa.table({"lengths": pa.array(arrays, pa.list_(pa.int32()))})
    )
    for lengths, prefix_sums in df.select(
        "lengths", exclusive_prefix_sum(col("lengths"))
    ).collect():
        assert prefix_sums == [sum(lengths[:i]) for i in range(len(lengths))]
