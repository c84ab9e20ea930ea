"""Split texts at boundaries no token can cross, so each distinct piece is tokenized only once."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vaxlake.llm.arrays import (
    to_binary_array,
    make_uint64_loader,
    is_ascii_whitespace,
    mix64,
    offsets,
    concat_ranges,
    to_utf8_buffer,
)

TOKENIZER_DIR = "TOKENIZER_DIR"

# Each task caches up to 2 ** MEMO_BITS pieces and four times as many values: 96 MiB in total.
MEMO_BITS = 21
_KEY_WORDS = 3
_PIECES_AT_ONCE = 2**18

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# A common pre-tokenizer pattern that keeps words, digits and punctuation, and drops whitespace.
_WORD_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)


def read_tokenizer_json(path: str) -> str:
    """Read a `tokenizers` JSON file, disabling truncation and padding.

    A bare file name is resolved against `$TOKENIZER_DIR`.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR, "")
    config = json.loads(Path(base_dir, path).read_text(encoding="utf-8"))
    return json.dumps(config | {"truncation": None, "padding": None})


def splits_on_whitespace(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is known to split between a word and the whitespace after it."""
    config = json.loads(tokenizer_json)

    def get_stages(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_local_normalizer(normalizer: dict) -> bool:
        collapses_whitespace = (
            normalizer.get("pattern") == {"Regex": r"\s+"}
            and normalizer["content"] == " "
        )
        return collapses_whitespace or normalizer["type"] in ("NFC", "NFD", "Lowercase")

    def is_whitespace_splitter(stage: dict) -> bool:
        if stage["type"] == "ByteLevel":
            return stage.get("use_regex", True) and not stage["add_prefix_space"]
        if stage["type"] == "Split":
            keeps_matches = stage["invert"] and stage["behavior"] == "Removed"
            return keeps_matches and stage["pattern"] == {
                "Regex": _WORD_PRETOKENIZER_PATTERN
            }
        return stage["type"] in ("Whitespace", "WhitespaceSplit")

    def is_plain_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and token["content"].split() == [
            token["content"]
        ]

    pre_tokenizers = get_stages("pre_tokenizer", "pretokenizers")
    return (
        all(map(is_local_normalizer, get_stages("normalizer", "normalizers")))
        and any(map(is_whitespace_splitter, pre_tokenizers[:1]))
        and all(stage["type"] == "ByteLevel" for stage in pre_tokenizers[1:])
        and all(map(is_plain_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


class Pieces(NamedTuple):
    """A byte buffer split into pieces at the offsets in `cuts`.

    Text `i` consists of pieces `bounds[i]` up to, but excluding, `bounds[i + 1]`.
    """

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray


def whole_pieces(texts: pa.Array) -> Pieces:
    """Return each text as a single piece."""
    return Pieces(*to_utf8_buffer(texts), np.arange(len(texts) + 1))


def cut_pieces(texts: pa.Array) -> Pieces:
    """Split each text before any ASCII whitespace that follows a word."""
    data, text_offsets = to_utf8_buffer(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_ascii_whitespace(data[1:]) & (data[:-1] > 0x20)
    cuts_after_multibyte = np.flatnonzero(is_cut[1:] & (data >= 0x80)) + 1
    is_cut[
        cuts_after_multibyte[_IS_UNICODE_SPACE_BYTE[data[cuts_after_multibyte - 2]]]
    ] = False
    is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut)
    return Pieces(data, cuts, np.searchsorted(cuts, text_offsets))


class PieceCache:
    """Fixed-size, direct-mapped cache of the values that `compute` returns for short pieces.

    `compute` returns the concatenated values of all pieces and the value count per piece. Slots
    store the exact bytes of a piece, so there are no false hits. A collision evicts the old entry.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._compute = compute
        self._forget()

    def look_up(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all pieces and each text's offsets into them."""
        # Look pieces up in bounded chunks, even within a single very long text.
        chunk_starts = range(0, max(len(pieces.cuts) - 1, 1), _PIECES_AT_ONCE)
        chunks = (
            pieces.cuts[start : start + _PIECES_AT_ONCE + 1] for start in chunk_starts
        )
        results = (
            self._find(pieces.data[cuts[0] : cuts[-1]], cuts - cuts[0])
            for cuts in chunks
        )
        values, counts = map(np.concatenate, zip(*results))
        return values, offsets(counts)[pieces.bounds]

    def _find(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, is_short = _keys(data, cuts)
        hashes = mix64(mix64(mix64(keys[0]) + keys[1]) + keys[2])
        slots = (hashes >> np.uint64(64 - MEMO_BITS)).view(np.int64)
        *cached_keys, packed_ranges = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            ~np.logical_and.reduce([is_short, *map(np.equal, cached_keys, keys)])
        )

        dict_encoded = to_binary_array(data, cuts).take(misses).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        values, counts = self._compute(
            [piece.decode(errors="replace") for piece in distinct_pieces]
        )
        new_ranges = (self._used + offsets(counts)[:-1]) << 32 | counts
        packed_ranges[misses] = new_ranges[dict_encoded.indices.to_numpy()]
        if has_capacity := self._used + len(values) <= len(self._numbers):
            self._numbers[self._used : self._used + len(values)] = values
            self._used += len(values)
            to_cache = misses[is_short[misses]]
            to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
            self._slots[slots[to_cache]] = np.column_stack(
                [*keys[:, to_cache], packed_ranges[to_cache]]
            )
        all_values = (
            self._numbers
            if has_capacity
            else np.concatenate([self._numbers[: self._used], values])
        )
        if not has_capacity:
            self._forget()

        starts = packed_ranges.view(np.int64) >> 32
        counts = packed_ranges.view(np.int64) & (2**32 - 1)
        return all_values[concat_ranges(starts, counts)], counts

    def _forget(self) -> None:
        self._slots = np.zeros((2**MEMO_BITS, _KEY_WORDS + 1), np.uint64)
        self._numbers, self._used = np.zeros(4 * 2**MEMO_BITS, np.uint32), 0


def _keys(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key and whether the whole piece fits in that key.

    A key holds the piece's leading bytes, with its length encoded in the last byte.
    """
    load_uint64 = make_uint64_loader(data)
    starts = cuts[:-1]
    lengths = np.diff(cuts)
    keys = np.zeros((_KEY_WORDS, len(starts)), np.uint64)
    keys[0] = load_uint64(starts, lengths)
    for word_idx in range(1, _KEY_WORDS):
        longer = np.flatnonzero(lengths > 8 * word_idx)
        keys[word_idx, longer] = load_uint64(
            starts[longer] + 8 * word_idx, lengths[longer] - 8 * word_idx
        )
    keys[-1] |= (lengths + 1).view(np.uint64) << np.uint64(56)
    return keys, lengths < 8 * _KEY_WORDS
