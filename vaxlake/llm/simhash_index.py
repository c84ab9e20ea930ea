"""SimHash fingerprints (Charikar, 2002) and an index for Hamming radius search.

The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are split into
`N_BLOCKS` blocks. Two that differ in at most r bits differ in at most r // N_BLOCKS bits of some
block, so indexing every variant of each block up to that many bit flips gives no false negatives.
"""

from itertools import combinations

import numpy as np

from vaxlake.llm.arrays import run_start_mask, merge_spans, offsets, concat_ranges

N_BLOCKS = 5
MAX_RADIUS = 4 * N_BLOCKS - 1

_BLOCK_BITS = 13


def window_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window [start, end) over a sequence of weighted 64-bit features.

    A bit is set if the features that have it account for more than half of the weight. Prefix sums
    over the covered ranges make each overlapping window cost only constant extra time.
    """
    merged_starts, merged_ends = merge_spans(starts, ends)
    covered = concat_ranges(merged_starts, merged_ends - merged_starts)
    bits = np.unpackbits(features[covered].view(np.uint8)).reshape(-1, 64)
    bit_prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum(
        bits * weights[covered, None].astype(np.int32), axis=0, out=bit_prefix_sums[1:]
    )
    low = np.searchsorted(covered, starts)
    high = low + ends - starts
    weight_prefix_sums = offsets(weights[covered])
    half_weight = ((weight_prefix_sums[high] - weight_prefix_sums[low]) // 2).astype(
        np.int32
    )
    majority = bit_prefix_sums[high] - bit_prefix_sums[low] > half_weight[:, None]
    return np.packbits(majority, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Index of fingerprints partitioned by group id. A query only matches within its own group."""

    def __init__(self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n_flips in range(radius // N_BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), n_flips)
        ]
        keys = (
            _block_keys(fingerprints, group_ids)[:, :, None] ^ np.array(flip_masks)
        ).ravel()
        order = np.argsort(keys)
        self._owners = (order // (N_BLOCKS * len(flip_masks))).astype(np.int32)
        self._keys = keys[order]

    def search(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, match indices and distances of all pairs within the radius."""
        keys = _block_keys(fingerprints, group_ids).ravel()
        low = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - low
        query_indices = np.repeat(np.arange(len(keys)) // N_BLOCKS, counts)
        pairs = np.sort(query_indices << 32 | self._owners[concat_ranges(low, counts)])
        query_indices, candidate_indices = np.divmod(
            pairs[run_start_mask(pairs)], 2**32
        )
        distances = np.bitwise_count(
            fingerprints[query_indices] ^ self._fingerprints[candidate_indices]
        )
        within_radius = distances <= self._radius
        return (
            query_indices[within_radius],
            candidate_indices[within_radius],
            distances[within_radius],
        )


def _block_keys(fingerprints: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    block_ids = np.arange(N_BLOCKS)
    shifted = fingerprints[:, None] >> (_BLOCK_BITS * block_ids).astype(np.uint64)
    values = (shifted & np.uint64(2**_BLOCK_BITS - 1)).astype(np.int64)
    return (group_ids[:, None] * N_BLOCKS + block_ids) << _BLOCK_BITS | values
