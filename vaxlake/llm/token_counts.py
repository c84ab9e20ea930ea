"""Exact token counts for byte-level BPE, with a fast path for single-token pre-tokens.

A vocabulary string does not always encode to one token, because the merge order may split it
differently. Each vocabulary string is therefore encoded once up front. Pre-tokens known to encode
to a single token count as one, and only the rest go through the BPE merges.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from vaxlake.llm.arrays import offsets, iter_batch_slices
from vaxlake.llm.columns import text_or_empty
from vaxlake.llm.pieces import (
    PieceCache,
    cut_pieces,
    read_tokenizer_json,
    splits_on_whitespace,
)

# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, replacing any existing columns with those names.

    Counts match the `tokenizers` library on the full text, without added special tokens or
    truncation; a special token that appears in the text counts as one token. Null and empty texts
    count as 0. Rows are processed independently, so ids and duplicate rows have no effect and no
    shuffle is needed. Empty input returns no rows.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    _require_byte_level_bpe(tokenizer_json)
    single_tokens = find_single_token_strings(Tokenizer.from_str(tokenizer_json))
    # Safe to broadcast: both values are bounded by the vocabulary size.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens)
    )

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = make_token_counter(
            Tokenizer.from_str(broadcast.value[0]), broadcast.value[1]
        )
        cache = PieceCache(
            lambda pieces: (
                np.fromiter(map(token_counter, pieces), np.uint32),
                np.ones(len(pieces), int),
            )
        )
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                counts, doc_offsets = cache.look_up(cut_pieces(texts[batch_slice]))
                yield pa.array(np.diff(offsets(counts)[doc_offsets]))

    text = text_or_empty()
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": n_tokens(text)}
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(string for string in vocabulary if len(tokenize(string)) == 1)


def make_token_counter(
    tokenizer: Tokenizer, single_tokens: frozenset[str]
) -> Callable[[str], int]:
    """Return a token counting function that skips BPE for pre-tokens in `single_tokens`."""
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added_tokens = re.compile(added_pattern or "(?!)").split
    # Fast path: most pieces are an ASCII word plus punctuation and can skip the pre-tokenizer.
    match_ascii_word = re.compile(r" ([A-Za-z]+)([!,.:;?]*)").fullmatch

    def count_bpe_tokens(pre_token: str) -> int:
        return 1 if pre_token in single_tokens else len(tokenize(pre_token))

    def count_piece_tokens(piece: str) -> int:
        parts = split_on_added_tokens(piece)
        total = len(parts) - 1
        for part in parts:
            if match := match_ascii_word(part):
                word, punctuation = match.groups()
                total += count_bpe_tokens(_BYTE_LEVEL_SPACE + word) + (
                    count_bpe_tokens(punctuation) if punctuation else 0
                )
            else:
                total += sum(
                    count_bpe_tokens(pre_token) for pre_token, _ in pre_tokenize(part)
                )
        return total

    return count_piece_tokens


def _require_byte_level_bpe(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    component_types = config["model"]["type"], (config["pre_tokenizer"] or {}).get(
        "type"
    )
    if (
        component_types != ("BPE", "ByteLevel")
        or config["normalizer"]
        or not splits_on_whitespace(tokenizer_json)
    ):
        raise ValueError(
            "token counts need a byte-level BPE tokenizer without a normalizer"
        )
