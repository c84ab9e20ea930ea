"""Encode a corpus into bit-packed files of token ids, and read them back.

In manifest order, the files form a single token stream sorted by ascending `doc_id`.
See `bit_packing` for the file format.
"""

import math
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from vaxlake.llm.arrays import MAX_SLICE_BYTES, iter_batch_slices
from vaxlake.llm.bit_packing import PackedReader, PackedWriter, bits_per_id
from vaxlake.llm.columns import text_or_empty
from vaxlake.llm.pieces import (
    PieceCache,
    cut_pieces,
    read_tokenizer_json,
    splits_on_whitespace,
    whole_pieces,
)
from vaxlake.llm.storage import default_setting, enclosed, materialise
from vaxlake.operators.ordering import with_running_totals
from vaxlake.sources.files import locate, open_content
from vaxlake.sources.folders import Folder

TEXT_BYTES_PER_FILE = 256 * 2**20

# Cap the batch size: each batch is copied several times during transfer to Python, and shares
# memory with the tokenizer and its cache.
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(
    4 * MAX_SLICE_BYTES
)
_MANIFEST_DIR = "manifest"
_FILE_STATS_SCHEMA = (
    "file string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"
)
# Fixed per-document overhead in a file's index tables, regardless of text length.
_BYTES_PER_DOCUMENT = 16


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, and return the manifest.

    `location` must be on shared storage and must not already contain a manifest. Token ids match
    the `tokenizers` library on the full text, without added special tokens. Each file is written
    to a temporary path and then moved into place, so task retries are safe. The manifest is
    written last.

    A null or empty text encodes to just `end_id`. Null `doc_id`s sort first. Rows with duplicate
    `doc_id`s are all written, ordered by text. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if (folder / _MANIFEST_DIR).is_complete():
        raise FileExistsError(f"{folder.uri} already holds an encoded corpus")
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    bit_width = bits_per_id(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    broadcast = spark.sparkContext.broadcast(tokenizer_json)
    root_uri = folder.uri
    split_fn = cut_pieces if splits_on_whitespace(tokenizer_json) else whole_pieces

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encode = _make_document_encoder(
            Tokenizer.from_str(broadcast.value), split_fn, end_id
        )
        file_name = f"tokens-{TaskContext.get().partitionId():07d}.bin"
        filesystem, target_path = locate(f"{root_uri}/{file_name}")
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{file_name}.{uuid.uuid4().hex}"
        )
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path) as stream:
            writer = PackedWriter(stream, bit_width)
            for batch in chain([first_batch], batches):
                for batch_slice in iter_batch_slices(batch["text"]):
                    writer.append(
                        batch["doc_id"][batch_slice],
                        *encode(batch["text"][batch_slice]),
                    )
            stats = (file_name, *writer.finish())
        filesystem.move(temp_path, target_path)
        types = [pa.string(), *[pa.int64()] * 4]
        names = [column.split()[0] for column in _FILE_STATS_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array([v], dtype) for v, dtype in zip(stats, types)], names
        )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _BYTES_PER_DOCUMENT)).first()[0] or 0
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / MAX_SLICE_BYTES)
    )
    n_files = max(math.ceil(total_bytes / text_bytes_per_file), parallelism, 1)
    sorted_df = texts_df.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with enclosed(spark), default_setting(spark, *_ARROW_BATCH_SIZE_CONF):
        file_stats_df = materialise(
            sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA)
        )
        offsets_df = with_running_totals(
            file_stats_df, [], ["file"], end=col("n_tokens")
        )
        start = (col("end") - col("n_tokens")).alias("start")
        offsets_df.select(*file_stats_df.columns, start).write.mode("append").parquet(
            (folder / _MANIFEST_DIR).uri
        )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest: one row per `file`, with its statistics and `start` token offset."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start long").parquet(
        f"{location}/{_MANIFEST_DIR}"
    )


def read_token_files(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Read an encoded corpus as `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's token offset in the corpus. The checksum is computed over the
    document's token ids as little-endian 32-bit integers.
    """
    root_uri = Folder(spark, location).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_content(f"{root_uri}/{entry['file']}") as stream:
                for doc_ids, starts, id_lists in PackedReader(stream).batches():
                    (
                        doc_offsets,
                        ids,
                    ) = id_lists.offsets.to_pylist(), id_lists.values.to_numpy().astype(
                        "<u4"
                    )
                    checksums = [
                        zlib.crc32(ids[a:b])
                        for a, b in zip(doc_offsets, doc_offsets[1:])
                    ]
                    columns = {
                        "doc_id": doc_ids,
                        "start": starts + entry["start"],
                        "n_tokens": np.diff(doc_offsets),
                        "ids_crc32": checksums,
                    }
                    yield pa.record_batch(
                        columns | ({"ids": id_lists} if with_ids else {})
                    )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest_df = read_manifest(spark, location).select("file", "start")
    files_df = manifest_df.repartition(spark.sparkContext.defaultParallelism)
    return files_df.mapInArrow(
        read_partition, schema + (", ids array<int>" if with_ids else "")
    )


def _make_document_encoder(
    tokenizer: Tokenizer, split_fn: Callable, end_id: int
) -> Callable:
    """Return a function that encodes texts as concatenated token ids and per-document counts."""

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pre-tokenized input is encoded piece by piece, so batching amortises per-call overhead.
        chunks = [pieces[start : start + 64] for start in range(0, len(pieces), 64)]
        ids, counts = [], [np.zeros(0, np.int64)]
        for chunk in chunks:
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return np.array(ids, np.uint32), np.concatenate(counts)

    cache = PieceCache(encode_pieces)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, doc_offsets = cache.look_up(split_fn(texts))
        return np.insert(ids, doc_offsets[1:], end_id), np.diff(doc_offsets) + 1

    return encode
