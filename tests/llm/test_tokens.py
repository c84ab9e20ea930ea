import io
import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.helpers import assert_same_rows, get_query_plan, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_random_text
from vaxlake.llm import pieces, queries
from vaxlake.llm.bit_packing import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    bits_per_id,
    pack_ids,
    unpack_ids,
)
from vaxlake.llm.token_counts import (
    count_tokens,
    make_token_counter,
    find_single_token_strings,
)
from vaxlake.llm.token_files import read_token_files, write_token_files

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 ᠎   　'.!é́Σ1٣漢", "  "]
FRAGMENTS += ["the", " a", "'s", "'ll", "<|endoftext|>", "<|", "Zq"]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name, texts):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_rows():
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, make_random_text(1, 60_000)]
    return [
        (None, "no id"),
        *enumerate(texts),
        *[(10_000, "twice")] * 2,
        (10_000, "zebra"),
    ]


def test_token_counts_match_reference_without_a_shuffle(spark, medium_dir):
    documents = read_rows(medium_dir, "documents")
    counts = map(len, reference_token_ids(BYTE_BPE, [d["text"] for d in documents]))
    result = queries.token_counts(spark, medium_dir)
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 512)
        for d, n in zip(documents, counts)
    ]
    assert_same_rows(result, expected)
    assert "Exchange" not in get_query_plan(result)


def test_token_counts_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    counts_df = count_tokens(make_df(spark, rows, clashing=True), BYTE_BPE)
    ids_by_doc = reference_token_ids(BYTE_BPE, [text for _, text in rows])
    assert_same_rows(
        counts_df.select("doc_id", "text", "n_bytes", "n_tokens"),
        [
            (i, text, len((text or "").encode()), len(token_ids))
            for (i, text), token_ids in zip(rows, ids_by_doc)
        ],
    )
    assert count_tokens(make_df(spark, []), BYTE_BPE).collect() == []


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    single_token_strings = find_single_token_strings(tokenizer)
    assert single_token_strings == vocabulary.keys() - {"abc"}
    assert list(
        map(make_token_counter(tokenizer, single_token_strings), ["ab", "abc"])
    ) == [1, 2]


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_df(spark, ["text"]), WORD_BPE)


@pytest.mark.parametrize("memo_bits", [2, 7, 16])
def test_piece_cache_is_correct_at_any_size_and_avoids_recomputation_when_large(
    monkeypatch, memo_bits
):
    monkeypatch.setattr(pieces, "MEMO_BITS", memo_bits)
    monkeypatch.setattr(pieces, "_PIECES_AT_ONCE", 25)
    cache_misses = []

    def encode_as_bytes(uncached_pieces):
        cache_misses.extend(uncached_pieces)
        return np.frombuffer("".join(uncached_pieces).encode(), np.uint8), np.array(
            [*map(len, uncached_pieces)], int
        )

    cache = pieces.PieceCache(encode_as_bytes)
    shared_prefix_text = " ".join(
        "x" * size + suffix
        for size in (6, 14, 21, 22, 23, 255)
        for suffix in ("", "\0", "y")
    )
    for seed in range(20):
        texts = [
            make_random_text(seed, 50, 100),
            "",
            shared_prefix_text * (seed % 10 == 3),
        ]
        values, offsets = cache.look_up(pieces.cut_pieces(pa.array(texts)))
        assert [
            bytes(values[start:end].tolist()).decode()
            for start, end in zip(offsets, offsets[1:])
        ] == texts
    assert (len(cache_misses) < 200) == (memo_bits == 16)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_matches_sum_of_shifted_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 101, np.uint32)
    packed_int = sum(value << (bits * i) for i, value in enumerate(ids.tolist()))
    assert pack_ids(ids, bits) == packed_int.to_bytes((101 * bits + 7) // 8, "little")
    assert unpack_ids(pack_ids(ids, bits), bits, 37, 101).tolist() == ids[37:].tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [bits_per_id(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


def test_random_access_across_blocks():
    ids = np.random.default_rng(0).integers(0, 2**15, 3 * BLOCK_IDS + 5, np.uint32)
    writer = PackedWriter(stream := io.BytesIO(), 15)
    writer.append(pa.array([None, 4]), ids[:70_000], np.array([3, 69_997]))
    writer.append(pa.array([9]), ids[70_000:], np.array([len(ids) - 70_000]))
    assert writer.finish() == (3, len(ids), 4, 9)
    assert len(stream.getvalue()) < len(ids) * 15 / 8 + 200
    reader = PackedReader(stream)
    assert np.array_equal(reader.document(9), ids[70_000:])
    assert np.array_equal(
        reader.ids(BLOCK_IDS - 2, BLOCK_IDS + 2), ids[BLOCK_IDS - 2 :][:4]
    )
    with pytest.raises(KeyError):
        reader.document(5)
    with pytest.raises(ValueError):
        PackedReader(io.BytesIO(stream.getvalue()[:-1]))


def test_token_files_match_reference_ids_in_doc_id_order(spark, medium_dir):
    documents = sorted(read_rows(medium_dir, "documents"), key=lambda d: d["doc_id"])
    ids_by_doc = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(WORD_BPE, [d["text"] for d in documents])
    ]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    assert_same_rows(
        queries.packed_token_ids(spark, medium_dir),
        [
            (d["doc_id"], s, len(token_ids), zlib.crc32(token_ids))
            for d, s, token_ids in zip(documents, starts, ids_by_doc)
        ],
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, "prefix_space"])
def test_edge_case_rows_round_trip_through_multiple_files(spark, tmp_path, name):
    if name == "prefix_space":
        tokenizer_config = json.loads(load_reference_tokenizer(BYTE_BPE).to_str())
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
        Path(name := str(tmp_path / "uncuttable.json")).write_text(
            json.dumps(tokenizer_config)
        )
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "the tokens")
    docs_df = make_df(spark, rows, clashing=True)
    assert (
        write_token_files(
            docs_df, output_dir, name, 1, text_bytes_per_file=100_000
        ).count()
        > 2
    )
    ids_by_doc = [
        [*token_ids, 1]
        for token_ids in reference_token_ids(name, [text for _, text in rows])
    ]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    assert_same_rows(
        read_token_files(spark, output_dir).select("doc_id", "start", "ids"),
        [
            (row[0], start, token_ids)
            for row, start, token_ids in zip(rows, starts, ids_by_doc)
        ],
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, name, 1)


def test_empty_corpus_writes_no_files(spark, tmp_path):
    assert (
        write_token_files(make_df(spark, []), str(tmp_path), WORD_BPE, 1).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
