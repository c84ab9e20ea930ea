"""Detect benchmark contamination in documents, tolerating case, punctuation and small edits.

Every document window with the same length as a benchmark item is a potential leak. Its SimHash is
looked up among the items of that length, in an index that returns all fingerprints within a Hamming
radius. A similar window can fall outside any radius by chance, so it is also looked up by the items'
rarest shingles, which has no false negatives. Candidates are verified by exact weighted Jaccard
similarity. A window is pruned only if too few of its shingles occur in any item to reach the threshold.

Words are lowercased runs of letters, marks and digits. Shingles are weighted by byte length, so
sequences of short, common words contribute little.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from vaxlake.functions.names import unique_column_name
from vaxlake.llm.arrays import (
    run_start_mask,
    merge_spans,
    offsets,
    concat_ranges,
    ngram_hashes,
    iter_batch_slices,
    split_words,
    to_utf8_buffer,
)
from vaxlake.llm.columns import text_digest, text_or_empty
from vaxlake.llm.simhash_index import MAX_RADIUS, HammingIndex, window_fingerprints
from vaxlake.llm.storage import materialise
from vaxlake.operators.joins import skew_join

# The benchmark is broadcast in chunks that each use about this much task memory once indexed.
BENCHMARK_CHUNK_BYTES = 128 * 2**20
_BYTES_PER_ITEM, _BYTES_PER_TEXT_BYTE = 12_000, 24

_MAX_WORD_WEIGHT = 16
_WINDOWS_PER_BATCH = 2**14
_SLICE_BYTES = 2**21

_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "similarity": pa.float64(),
}
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window that reaches `min_similarity` is a leak, even outside the Hamming `radius`."""

    shingle_words: int = 3
    radius: int = 14
    min_similarity: float = 0.7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need a word or more, and the similarity must be in (0, 1]"
            )
        if not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add `contaminated` and `leaks` columns, overwriting existing columns with those names.

    For each benchmark item (`item_id`, `text`) found in the document, `leaks` lists the most similar
    window, the earliest on a tie: its word positions `start` and `end`, and its `similarity`. A
    document shorter than an item is treated as one window. A benchmark that fits in one chunk needs
    no shuffle; a larger one costs one pass per chunk plus a join, and gives the same result.

    Texts and items that are null or shorter than a shingle never match. Rows are processed
    independently, so ids and duplicate rows don't affect the result; a duplicate item is listed once.
    An empty benchmark flags no documents, and an empty `docs` returns no rows.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    index_bytes = F.sum(
        _BYTES_PER_ITEM + _BYTES_PER_TEXT_BYTE * octet_length("text").cast("long")
    )
    n_chunks = max(math.ceil((items.agg(index_bytes).first()[0] or 0) / chunk_bytes), 1)
    chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
    leak_cols = [
        _find_leaks(items.filter(chunk_id == chunk), config)
        for chunk in range(n_chunks)
    ]
    flagged = (
        docs.withColumn("leaks", leak_cols[0])
        if n_chunks == 1
        else _merge_search_results(docs, leak_cols)
    )
    return flagged.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )


def _merge_search_results(docs: DataFrame, leak_cols: list[Column]) -> DataFrame:
    join_key = unique_column_name(docs, "digest")
    match_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(join_key, text_digest(text_or_empty()))
    leaks = keyed.select(join_key, explode(leak_cols[0]).alias(match_col))
    for leak_col in leak_cols[1:]:
        leaks = materialise(
            leaks.union(keyed.select(join_key, explode(leak_col))).distinct()
        )
    leaks_by_digest = materialise(
        leaks.groupBy(join_key).agg(collect_list(match_col).alias(match_col))
    )
    joined = skew_join(keyed, leaks_by_digest, [join_key], "left", spread_by=["doc_id"])
    return joined.withColumn("leaks", coalesce(match_col, array())).drop(
        join_key, match_col
    )


def _find_leaks(items: DataFrame, config: MatchConfig) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(broadcast_items.value, config)
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
                yield index.search(texts[batch_slice])

    return search(make_valid_utf8(text_or_empty()))


class WeightedShingles(NamedTuple):
    """Shingles of a batch of texts, in text order; text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag: Counter = Counter()
        window = slice(start, end)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] = bag.get(shingle, 0) + weight
        return bag


def build_weighted_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> WeightedShingles:
    """Normalise the texts, then hash and weight their shingles of `shingle_words` words."""
    # Fold the sharp s and final sigma too: uppercasing maps the former to SS and merges both sigmas.
    folded = pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")
    folded = pc.replace_substring_regex(folded, "ς", "σ")
    data, text_offsets = to_utf8_buffer(
        pc.replace_substring_regex(folded, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    words = split_words(
        np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8),
        text_offsets,
    )
    starts, counts = words.windows(shingle_words)
    cum_weights = offsets(np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT))
    hashes = ngram_hashes(words.hashes(), shingle_words)[starts]
    return WeightedShingles(
        hashes,
        cum_weights[starts + shingle_words] - cum_weights[starts],
        offsets(counts),
    )


class BenchmarkIndex:
    """Search index over the items in one benchmark chunk."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._items = shingles = build_weighted_shingles(
            items["text"], config.shingle_words
        )
        non_empty = np.flatnonzero(np.diff(shingles.bounds))
        self._ids = items["item_id"].take(non_empty).to_pylist()
        self._starts = shingles.bounds[non_empty]
        self._ends = shingles.bounds[non_empty + 1]
        fingerprints = window_fingerprints(
            shingles.hashes, shingles.weights, self._starts, self._ends
        )
        self._lengths, groups = np.unique(
            self._ends - self._starts, return_inverse=True
        )
        self._index = HammingIndex(fingerprints, groups, config.radius)
        cum_weights = offsets(shingles.weights)
        self._needed = np.full(len(self._lengths), np.inf)
        self._weights = cum_weights[self._ends] - cum_weights[self._starts]
        np.minimum.at(
            self._needed, groups, np.floor(config.min_similarity * self._weights)
        )
        self._known = np.append(np.sort(shingles.hashes), ~np.uint64(0))
        # Prefilter on a small table of hash prefixes so that nearly all shingles skip the binary search.
        self._shift = np.uint64(64 - (64 * len(self._known)).bit_length())
        self._maybe_known = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._maybe_known[self._known >> self._shift] = True
        self._groups = groups
        self._anchors, self._anchor_items = self._rarest_shingles()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        shingles = build_weighted_shingles(texts, self._matching.shingle_words)
        hits, cum_hit_weights = self._known_weights(shingles)
        cum_weights = offsets(shingles.weights)
        # Best (similarity, -start, end) per text and item; the earliest start breaks ties.
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        min_score = self._matching.min_similarity, -math.inf, 0
        for starts, ends, groups in self._windows(shingles, hits, cum_hit_weights):
            windows, items = self._candidates(shingles, starts, ends, groups)
            starts, ends = starts[windows], ends[windows]
            text_indices = np.searchsorted(shingles.bounds, starts, "right") - 1
            # Verify windows by descending similarity upper bound, so most neighbouring ones are pruned.
            max_overlap = np.minimum(
                cum_hit_weights[ends] - cum_hit_weights[starts], self._weights[items]
            )
            upper_bounds = max_overlap / (
                self._weights[items]
                + cum_weights[ends]
                - cum_weights[starts]
                - max_overlap
            )
            order = np.argsort(-upper_bounds, kind="stable")
            columns = (
                values[order].tolist()
                for values in (text_indices, items, starts, ends, upper_bounds)
            )
            for text_index, item, start, end, upper_bound in zip(*columns):
                if (upper_bound, -start, end) > (
                    best_score := best_matches[text_index].get(item, min_score)
                ):
                    score = (
                        self._similarity(item, shingles.bag(start, end)),
                        -start,
                        end,
                    )
                    if score > best_score:
                        best_matches[text_index][item] = score
        trailing_words = self._matching.shingle_words - 1
        leaks = [
            [
                (
                    self._ids[item],
                    -negated_start - text_offset,
                    end - text_offset + trailing_words,
                    similarity,
                )
                for item, (similarity, negated_start, end) in matches.items()
            ]
            for matches, text_offset in zip(best_matches, shingles.bounds.tolist())
        ]
        return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _rarest_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted rare shingle hashes and their items, enough that any match must contain one."""
        hashes, weights, _ = self._items
        items = np.repeat(np.arange(len(self._ids)), self._ends - self._starts)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.lexsort((counts[inverse], items))
        cum_weights = offsets(weights[order])
        # A window that contains none of the rarer shingles overlaps by at most the suffix weight.
        suffix_weights = cum_weights[self._ends[items]] - cum_weights[:-1]
        in_prefix = (
            suffix_weights / self._weights[items] >= self._matching.min_similarity
        )
        hashes = hashes[order[in_prefix]]
        items = items[in_prefix]
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order]) | run_start_mask(items[order])]
        return hashes[order], items[order]

    def _candidates(
        self,
        shingles: WeightedShingles,
        starts: np.ndarray,
        ends: np.ndarray,
        groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (window, item) pairs in one length group with close fingerprints or a shared rare shingle."""
        span_starts, span_ends = merge_spans(starts, ends)
        positions = concat_ranges(span_starts, span_ends - span_starts)
        anchor_starts = np.searchsorted(self._anchors, shingles.hashes[positions])
        counts = (
            np.searchsorted(self._anchors, shingles.hashes[positions], "right")
            - anchor_starts
        )
        positions = np.repeat(positions, counts)
        items = self._anchor_items[concat_ranges(anchor_starts, counts)]
        # Sorted by group and start, the windows of one length that cover a position are contiguous.
        order = np.lexsort((starts, groups))
        stride = len(shingles.hashes) + 1
        keys = self._groups[items] * stride + positions
        range_starts = np.searchsorted((groups * stride + ends)[order], keys, "right")
        range_ends = np.searchsorted((groups * stride + starts)[order], keys, "right")
        span_starts, span_ends = merge_spans(
            items << 32 | range_starts, items << 32 | range_ends
        )

        fingerprints = window_fingerprints(
            shingles.hashes, shingles.weights, starts, ends
        )
        near_windows, near_items, _ = self._index.search(
            fingerprints[order], groups[order]
        )
        pairs = np.union1d(
            concat_ranges(span_starts, span_ends - span_starts),
            near_items << 32 | near_windows,
        )
        items, windows = np.divmod(pairs, 2**32)
        return order[windows], items

    def _known_weights(
        self, shingles: WeightedShingles
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of shingles that occur in any item, and their cumulative weights."""
        hits = np.flatnonzero(
            self._maybe_known[(shingles.hashes >> self._shift).view(np.int64)]
        )
        candidate_hashes = shingles.hashes[hits]
        hits = hits[
            self._known[np.searchsorted(self._known, candidate_hashes)]
            == candidate_hashes
        ]
        weights = np.zeros(len(shingles.hashes), np.int64)
        weights[hits] = shingles.weights[hits]
        return hits, offsets(weights)

    def _windows(
        self, shingles: WeightedShingles, hits: np.ndarray, cum_hit_weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of item-length windows with enough hit weight, as (starts, ends, length groups)."""
        text_indices = np.searchsorted(shingles.bounds, hits, "right") - 1
        text_starts = shingles.bounds[text_indices]
        text_ends = shingles.bounds[text_indices + 1]
        pending, n_pending = [], 0
        for group, (length, min_weight) in enumerate(zip(self._lengths, self._needed)):
            # A window's hit weight is bounded by that of the window starting at its first hit.
            is_dense = (
                cum_hit_weights[np.minimum(hits + length, text_ends)]
                - cum_hit_weights[hits]
                >= min_weight
            )
            min_starts = np.maximum(hits - length + 1, text_starts)[is_dense]
            max_starts = np.minimum(hits, np.maximum(text_ends - length, text_starts))[
                is_dense
            ]
            span_starts, span_ends = merge_spans(min_starts, max_starts + 1)
            starts = concat_ranges(span_starts, span_ends - span_starts)
            max_ends = shingles.bounds[
                np.searchsorted(shingles.bounds, starts, "right")
            ]
            ends = np.minimum(starts + length, max_ends)
            has_min_weight = (
                cum_hit_weights[ends] - cum_hit_weights[starts] >= min_weight
            )
            pending.append(
                np.stack([starts, ends, np.full_like(starts, group)])[:, has_min_weight]
            )
            n_pending += has_min_weight.sum()
            if n_pending >= 32 * _WINDOWS_PER_BATCH or group == len(self._lengths) - 1:
                windows = np.concatenate(pending, axis=1)
                windows = windows[:, np.argsort(windows[0])]
                for batch_start in range(0, n_pending, _WINDOWS_PER_BATCH):
                    yield tuple(
                        windows[:, batch_start : batch_start + _WINDOWS_PER_BATCH]
                    )
                pending, n_pending = [], 0

    def _similarity(self, item: int, window_bag: Counter) -> float:
        item_bag = self._items.bag(self._starts[item], self._ends[item])
        overlap = sum(
            min(weight, window_bag.get(shingle, 0))
            for shingle, weight in item_bag.items()
        )
        return overlap / (item_bag.total() + window_bag.total() - overlap)
