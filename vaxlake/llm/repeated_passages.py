"""Remove every long passage that occurs more than once in a corpus, using suffix automata.

The corpus is matched against itself. Streaming all of it through every shard's automaton would be
quadratic, so it is sharded by content. A window's anchor is the minimum hash of its shorter word
n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a
segment (consecutive windows with the same anchor) can only match within that anchor's shard, which
holds the distinct segments with that anchor. An anchor that occurs once needs no shard.

The automata of the hottest shards are broadcast, up to a size limit, and their segments are matched
map-side. Other segments are shuffled to the task that builds their shard's automaton. Hashes only
select candidates; the automata compare the actual words.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    isnull,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vaxlake.llm.arrays import (
    run_start_mask,
    merge_spans,
    mix64,
    offsets,
    concat_ranges,
    ngram_hashes,
    iter_batch_slices,
    sliding_reduce,
    split_words,
    to_utf8_buffer,
)
from vaxlake.llm.columns import indices, bind_once, text_or_empty
from vaxlake.llm.corpus_counts import plan_blocks, with_corpus_counts
from vaxlake.llm.storage import materialise, steps
from vaxlake.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    compute_matching_statistics,
    find_maximal_spans,
)
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import Materializer

# Size limit on the reference text whose automata are broadcast. They take about 60x this in memory.
BROADCAST_BYTES = 2**18
# Segments whose anchor occurs more often than this are sharded by a hash of their words instead,
# which caps the number of distinct segments per shard at this value.
HOT_ANCHOR_THRESHOLD = 4096

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_SEGMENT_SCHEMA = "anchor long, crowded boolean, words binary, doc_id long, text_hash long, start long"
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = BROADCAST_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that occurs more than once.

    Repeats within one document count too. All occurrences are removed, based on the original input.
    Words are split on ASCII whitespace and compared without normalisation. `broadcast_bytes` and
    `crowded_anchor` are tuning parameters and don't affect the result.

    Returns one row per input row: `doc_id`, the remaining words joined by single spaces as `text`,
    `n_words`, `n_removed`, and the maximal `removed` spans as end-exclusive word positions.

    Null text has no words. Duplicate rows count as repeats of each other. Ids may be null or
    duplicated. Other columns are ignored. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage must have a word or more")
    text = text_or_empty()
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with steps(docs.sparkSession) as store:
        segments = store(_find_candidate_segments(texts, min_words, crowded_anchor))
        segments, reference = _build_shards(segments, min_words, store)
        automata = _build_broadcast_automata(reference, broadcast_bytes)
        broadcast_anchors = broadcast(
            create_literal_table(docs.sparkSession, list(zip(automata)), "anchor long")
        )
        broadcast_matches = _match_broadcast(
            segments.join(broadcast_anchors, "anchor", "left_semi"), automata, min_words
        )
        partitioned_matches = _match_partitioned(
            segments.join(broadcast_anchors, "anchor", "left_anti"),
            reference.join(broadcast_anchors, "anchor", "left_anti"),
            min_words,
        )
        # The size of each collected set is bounded by the document's length.
        span_set = collect_set(struct("start", "end")).alias("spans")
        spans = materialise(
            broadcast_matches.unionByName(partitioned_matches)
            .groupBy(struct(*_ROW_KEY_COLUMNS).alias("row"))
            .agg(span_set)
        )
    joined_df = texts.join(spans, struct(*_ROW_KEY_COLUMNS) == col("row"), "left")
    return joined_df.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _AnchoredWindows(NamedTuple):
    """Each window's start, text index and anchor, plus one entry per occurrence of an anchor."""

    starts: np.ndarray
    owners: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _compute_anchors(texts: pa.ChunkedArray, window_size: int) -> _AnchoredWindows:
    # Longer n-grams would change the anchor more often; shorter ones would match by chance.
    ngram_size = max(2 * window_size // 5, 1)
    ngrams_per_window = window_size - ngram_size + 1
    words = split_words(*to_utf8_buffer(texts))
    hashes = ngram_hashes(words.hashes(), ngram_size)
    starts, counts = words.windows(window_size)
    anchors = sliding_reduce(hashes, ngrams_per_window, np.minimum)[starts]
    padded_anchors = np.zeros(len(hashes) + ngrams_per_window - 1, np.uint64)
    padded_anchors[starts + ngrams_per_window - 1] = anchors
    occurrences = hashes[
        hashes == sliding_reduce(padded_anchors, ngrams_per_window, np.maximum)
    ]
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    # Minimum hashes are biased towards small values, so rehash them for a uniform distribution.
    return _AnchoredWindows(starts, doc_indices, mix64(anchors), mix64(occurrences))


def _find_candidate_segments(
    texts: DataFrame, window_size: int, crowded_anchor: int
) -> DataFrame:
    """Group the windows whose anchor occurs more than once into segments, each window in one."""

    def count_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _compute_anchors(block["text"], window_size).occurrences, return_counts=True
        )

    def locate_segments(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        starts, doc_indices, anchors, occurrences = _compute_anchors(
            block["text"], window_size
        )
        distinct_anchors, _ = np.unique(occurrences, return_counts=True)
        is_run_start = run_start_mask(anchors)
        frequency = corpus_counts[
            np.searchsorted(distinct_anchors, anchors[is_run_start])
        ][np.cumsum(is_run_start) - 1]
        first_windows = np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(doc_indices)
        )
        counts = np.diff(first_windows, append=len(anchors))
        first_windows, counts = (
            first_windows[frequency[first_windows] > 1],
            counts[frequency[first_windows] > 1],
        )
        # Text that repeats one phrase never changes anchor, so split segments to bound their size.
        n_chunks = -(-counts // window_size)
        chunk_offsets = window_size * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        first_windows = np.repeat(first_windows, n_chunks) + chunk_offsets
        counts = np.repeat(counts, n_chunks) - chunk_offsets
        fields = {
            "anchor": anchors[first_windows].view(np.int64),
            "crowded": frequency[first_windows] > crowded_anchor,
            "start": first_windows
            - np.searchsorted(doc_indices, doc_indices[first_windows]),
            "n_words": np.minimum(counts, window_size) + window_size - 1,
        }
        list_offsets = np.searchsorted(
            doc_indices[first_windows], np.arange(len(block) + 1)
        ).astype(np.int32)
        segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        with_segments = block.select([*_ROW_KEY_COLUMNS, "text"]).append_column(
            "places", pa.ListArray.from_arrays(list_offsets, segments)
        )
        return with_segments.filter(np.diff(list_offsets) > 0)

    schema = """doc_id long, text_hash long, text string,
        places array<struct<anchor: long, crowded: boolean, start: long, n_words: long>>"""
    blocked_df, n_blocks = plan_blocks(texts, _ROW_KEY_COLUMNS)
    segmented_df = with_corpus_counts(
        blocked_df, _ROW_KEY_COLUMNS, n_blocks, count_anchors, locate_segments, schema
    )
    shard_key = when(col("crowded"), xxhash64("words")).otherwise(col("anchor"))
    return segmented_df.mapInArrow(_materialise_segments, _SEGMENT_SCHEMA).withColumn(
        "anchor", shard_key
    )


def _build_shards(
    segments: DataFrame, window_size: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the segments to match and a reference of distinct `words` and `occurrences`.

    Both are keyed by `anchor`. A hot (`crowded`) segment shares a shard only with its exact
    duplicates. To find partial overlaps too, each distinct hot segment is exploded into single
    windows, which are also sharded by their words.
    """
    location_aggs = [F.max(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "start")]
    grouped = segments.groupBy("anchor", "crowded", "words")
    distinct_segments = store(
        grouped.agg(count("*").alias("occurrences"), *location_aggs)
    )

    def build_windows(words: Column) -> Column:
        starts = indices(size(words) - window_size + 1)
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start + 1, window_size))
        )

    window_texts = bind_once(split(col("words").cast("string"), " "), build_windows)
    windows = (
        distinct_segments.where("crowded")
        .select("*", posexplode(window_texts).alias("offset", "window"))
        .select(
            xxhash64(lit("window"), "window").alias("anchor"),
            col("window").cast("binary").alias("words"),
            "occurrences",
            *_ROW_KEY_COLUMNS,
            (col("start") + col("offset")).alias("start"),
        )
    )
    window_counts = windows.groupBy("anchor", "words").agg(
        F.sum("occurrences").alias("occurrences")
    )
    unique_segment_windows = windows.where(col("occurrences") == 1).drop("occurrences")
    return (
        segments.drop("crowded").unionByName(unique_segment_windows),
        distinct_segments.select(window_counts.columns).union(store(window_counts)),
    )


def _materialise_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, in small batches since overlap makes them larger than the text."""
    for batch in batches:
        words = split_words(*to_utf8_buffer(batch["text"]))
        all_segments = batch["places"].flatten()
        all_doc_indices = batch["places"].value_parent_indices()
        for offset in range(0, len(all_segments), 8192):
            segments, doc_indices = (
                all_segments[offset : offset + 8192],
                all_doc_indices[offset : offset + 8192],
            )
            starts = segments.field("start").to_numpy()
            counts = segments.field("n_words").to_numpy()
            word_indices = concat_ranges(
                words.bounds[doc_indices.to_numpy()] + starts, counts
            )
            yield pa.record_batch(
                {
                    "anchor": segments.field("anchor"),
                    "crowded": segments.field("crowded"),
                    "words": words.joined(word_indices, counts),
                    **{
                        name: batch[name].take(doc_indices) for name in _ROW_KEY_COLUMNS
                    },
                    "start": starts,
                }
            )


def _build_broadcast_automata(
    reference: DataFrame, max_bytes: int
) -> dict[int, Automaton]:
    """Build automata by anchor for the shards with the most segments, up to `max_bytes` of text."""
    shard_stats = reference.groupBy("anchor").agg(
        F.sum("occurrences").alias("uses"), F.sum(length("words") + 64).alias("size")
    )
    ranked_shards = shard_stats.where(col("size") <= max_bytes).orderBy(
        desc("uses"), "anchor"
    )
    top_shards = ranked_shards.limit(max_bytes // 64).toArrow()
    within_budget = top_shards.filter(
        np.cumsum(top_shards["size"].to_numpy()) <= max_bytes
    )
    selected_anchors = create_literal_table(
        reference.sparkSession,
        list(zip(within_budget["anchor"].to_pylist())),
        "anchor long",
    )
    passages = sorted(
        reference.join(broadcast(selected_anchors), "anchor", "left_semi").collect()
    )
    return {
        anchor: build_automaton(
            (bytes(row.words).split(b" "), row.occurrences) for row in shard
        )
        for anchor, shard in groupby(passages, itemgetter("anchor"))
    }


def _match_broadcast(
    segments: DataFrame, automata: dict[int, Automaton], window_size: int
) -> DataFrame:
    broadcast_automata = segments.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, list] = {}
        return _to_span_batches(
            span
            for anchor, *segment in _iter_rows(batches)
            for span in _match_segment(
                broadcast_automata.value[anchor], *segment, window_size, cache
            )
        )

    return segments.select("anchor", "words", *_ROW_KEY_COLUMNS, "start").mapInArrow(
        match_batches, _SPAN_SCHEMA
    )


def _match_partitioned(
    segments: DataFrame, reference: DataFrame, window_size: int
) -> DataFrame:
    """Repartition by anchor and match each shard's segments against its automaton.

    Reference rows sort first within a shard, so any number of segments can be streamed after them.
    """

    def iter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard in groupby(_iter_rows(batches), itemgetter(0)):
            passages, automaton, cache = [], None, {}
            for _, occurrences, words, *location in shard:
                if occurrences:
                    passages.append((words.split(b" "), occurrences))
                else:
                    automaton = automaton or build_automaton(passages)
                    yield from _match_segment(
                        automaton, words, *location, window_size, cache
                    )

    return (
        reference.unionByName(segments, allowMissingColumns=True)
        .select("anchor", "occurrences", "words", *_ROW_KEY_COLUMNS, "start")
        .repartition("anchor")
        .sortWithinPartitions("anchor", isnull("occurrences"))
        .mapInArrow(lambda batches: _to_span_batches(iter_spans(batches)), _SPAN_SCHEMA)
    )


def _match_segment(
    automaton: Automaton,
    words: bytes,
    doc_id: int | None,
    text_hash: int,
    start: int,
    window_size: int,
    cache: dict[bytes, list],
) -> list[tuple]:
    if words not in cache:
        cache[words] = find_maximal_spans(
            compute_matching_statistics(automaton, words.split(b" ")), window_size
        )
    return [
        (doc_id, text_hash, start + span_start, start + span_end)
        for span_start, span_end in cache[words]
    ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            column.to_pandas(integer_object_nulls=True) for column in batch.columns
        )
        yield from zip(*(column.tolist() for column in columns))


def _to_span_batches(spans: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(spans, 2**14)):
        columns = [pa.array(values, pa.int64()) for values in zip(*chunk)]
        yield pa.record_batch(columns, [*_ROW_KEY_COLUMNS, "start", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_batch_slices(full_batch["text"])
    ):
        words = split_words(*to_utf8_buffer(batch["text"]))
        spans, n_words = batch["spans"].flatten(), np.diff(words.bounds)
        # Pad each text by one position so that spans from adjacent texts never merge.
        doc_offsets = offsets(n_words + 1)
        shift = np.repeat(
            doc_offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_spans(
            *(spans.field(n).to_numpy() + shift for n in ("start", "end"))
        )
        list_offsets = np.searchsorted(starts, doc_offsets)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(starts - doc_indices, ends - starts)] = False
        n_removed = np.diff(offsets(ends - starts)[list_offsets])
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.joined(
                    np.flatnonzero(keep_mask), n_words - n_removed
                ).view(pa.string()),
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), removed_spans
                ),
            }
        )
