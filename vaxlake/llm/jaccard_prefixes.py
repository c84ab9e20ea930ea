"""Build frequency-ordered shingle sets and their prefixes for prefix filtering.

Under a global shingle order, two sets with Jaccard similarity of at least t share a shingle among
the first n - ceil(t * n) + 1 of each. Ordering by ascending document frequency makes those prefixes
as selective as possible. Most texts have only unique shingles in their prefix, and so need no
further processing.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.arrays import (
    run_start_mask,
    offsets,
    concat_ranges,
    ngram_hashes,
    split_words,
    to_utf8_buffer,
)
from vaxlake.llm.corpus_counts import plan_blocks, with_corpus_counts

# Number of 64-bit words in a suffix signature. Each bit is the shingle count parity of one hash bucket.
SUFFIX_WORDS = 8
SUFFIX_COLUMNS = tuple(f"suffix_{word}" for word in range(SUFFIX_WORDS))

_PREFIX_ENTRY_FIELDS = ", ".join(
    f"{name}: long" for name in ("shingle", "remaining", *SUFFIX_COLUMNS)
)
_SCHEMA = f"digest string, n_shingles long, shared array<long>, prefix array<struct<{_PREFIX_ENTRY_FIELDS}>>"


class ShingleSets(NamedTuple):
    """Dictionary-encoded sets: text `i` has `shingles[codes[bounds[i]:bounds[i + 1]]]`, in ascending order."""

    shingles: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> ShingleSets:
    """Hash each ASCII-lowercased text into `shingle_words`-word shingles; a shorter text is one shingle."""
    words = split_words(*to_utf8_buffer(pc.ascii_lower(texts)))
    word_hashes = words.hashes()
    n_words = np.diff(words.bounds)
    starts, counts = words.windows(shingle_words)
    shingle_hashes = [ngram_hashes(word_hashes, shingle_words)[starts]]
    text_indices = [np.repeat(np.arange(len(texts)), counts)]
    for length in range(1, shingle_words):
        short_indices = np.flatnonzero(n_words == length)
        short_word_hashes = word_hashes[
            concat_ranges(words.bounds[short_indices], n_words[short_indices])
        ]
        shingle_hashes.append(ngram_hashes(short_word_hashes, length)[::length])
        text_indices.append(short_indices)
    shingles, codes = np.unique(np.concatenate(shingle_hashes), return_inverse=True)
    packed_keys = np.sort(np.concatenate(text_indices) << 32 | codes)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    bounds = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
    return ShingleSets(shingles, packed_keys & (2**32 - 1), bounds)


def build_frequency_ordered_sets(
    texts: DataFrame, doc_digests: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text, with its shared shingles and prefix.

    `texts` has (`doc_id`, `digest`, `text`), and `doc_digests` has its first two columns.

    `prefix` lists the text's prefix shingles that also occur in another text. Each entry includes
    the number of shingles `remaining` after it and the parity signature of that suffix. Unless
    `prefix` is empty, `shared` contains all of the text's shingles that may occur in another text.
    """
    # Duplicates can span many blocks. A marker row with null text selects the one that processes them.
    representatives = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

    def shingle_representatives(block: pa.Table) -> tuple[pa.ChunkedArray, ShingleSets]:
        has_text = pc.is_valid(block["text"])
        digests = block["digest"].filter(pc.invert(has_text))
        text_digests = pc.if_else(has_text, block["digest"], None).combine_chunks()
        return digests, build_shingle_sets(
            block["text"].take(pc.index_in(digests, text_digests)), shingle_words
        )

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, sets = shingle_representatives(block)
        return sets.shingles, np.bincount(sets.codes)

    def build_prefix_table(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        digests, sets = shingle_representatives(block)
        columns = {"digest": digests, "n_shingles": np.diff(sets.bounds)}
        return pa.table(columns | _compute_prefixes(sets, corpus_counts, threshold))

    planned_texts, n_blocks = plan_blocks(texts, doc_digests.columns)
    rows = planned_texts.unionByName(representatives, allowMissingColumns=True)
    return with_corpus_counts(
        rows, doc_digests.columns, n_blocks, count_shingles, build_prefix_table, _SCHEMA
    )


def _compute_prefixes(
    sets: ShingleSets, corpus_counts: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    sizes = np.diff(sets.bounds)
    frequency = corpus_counts[sets.codes]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.diff(offsets(frequency > 1)[sets.bounds])
    n_shared[n_shared < min_overlap] = 0
    n_prefix = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)

    shared_indices = np.flatnonzero((frequency > 1) & np.repeat(n_shared > 0, sizes))
    text_indices = np.repeat(np.arange(len(sizes)), n_shared)
    frequency_order = shared_indices[
        np.argsort(text_indices << 32 | frequency[shared_indices], kind="stable")
    ]
    shared = sets.shingles[sets.codes[frequency_order]]
    bounds = offsets(n_shared)

    positions = concat_ranges(bounds[:-1], n_prefix)
    last_positions = np.repeat(bounds[1:] - 1, n_prefix)
    entries = {
        "shingle": shared[positions].view(np.int64),
        "remaining": last_positions - positions,
    }
    word_indices = (shared >> np.uint64(6)) % np.uint64(SUFFIX_WORDS)
    bit_masks = np.uint64(1) << (shared & np.uint64(63))
    for word_index, name in enumerate(SUFFIX_COLUMNS):
        parities = np.bitwise_xor.accumulate(bit_masks * (word_indices == word_index))
        entries[name] = (parities[last_positions] ^ parities[positions]).view(np.int64)
    prefix = pa.StructArray.from_arrays(list(entries.values()), list(entries))
    return {
        "shared": pa.ListArray.from_arrays(
            bounds.astype(np.int32), shared.view(np.int64)
        ),
        "prefix": pa.ListArray.from_arrays(offsets(n_prefix).astype(np.int32), prefix),
    }
