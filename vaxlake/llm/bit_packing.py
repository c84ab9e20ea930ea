"""A bit-packed file format that stores token ids in the fewest bits the vocabulary needs.

All numbers are little-endian. A file contains, in order:

- blocks of `BLOCK_IDS` token ids (the last may be shorter), packed least significant bit first;
- the byte offset of each block, followed by the end offset (int64);
- the token offset of each document, followed by the total token count (int64);
- the document ids in ascending order (int64), omitting the leading null ids;
- the footer.

The two offset tables map a document, or any token position, to the blocks that contain it.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from vaxlake.llm.arrays import run_start_mask, offsets

BLOCK_IDS = 2**16

# Footer fields: bits per id, ids per block, block count, document count, null doc id count, magic.
_FOOTER_FORMAT = "<IIQQQ8s"
_MAGIC = b"TOKBITS1"

_IDS_PER_READ = 2**21


def bits_per_id(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below `vocabulary_size`."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into `bits` bits (1 to 32). A group of eight ids takes exactly `bits` bytes."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id doesn't fit in {bits} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot in range(8):
        first_byte, shift = divmod(slot * bits, 8)
        shifted = groups[:, slot] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions `start` to `stop`, using one load, shift and mask per id."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    shifted = uint64_view[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return shifted.astype(np.uint32) & np.uint32(2**bits - 1)


class PackedWriter:
    """Writes documents to a stream. They must be sorted by ascending document id, nulls first."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._pending = np.zeros(0, np.uint32)
        self._block_bytes: list[int] = []
        self._lengths = [np.zeros(0, np.int64)]
        self._doc_ids = [np.zeros(0, np.int64)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy())
        self._lengths.append(lengths)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> tuple[int, int, int | None, int | None]:
        """Finalize the file and return (document count, token count, first doc id, last doc id)."""
        if len(self._pending):
            self._write_block()
        starts = offsets(np.concatenate(self._lengths))
        doc_ids = np.concatenate(self._doc_ids)
        for table in (offsets(np.array(self._block_bytes, np.int64)), starts, doc_ids):
            self._stream.write(table.astype("<i8").tobytes())
        n_docs = len(starts) - 1
        counts = len(self._block_bytes), n_docs, n_docs - len(doc_ids)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self._bits, BLOCK_IDS, *counts, _MAGIC)
        )
        first_doc_id, last_doc_id = (
            doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        )
        return n_docs, int(starts[-1]), first_doc_id, last_doc_id

    def _write_block(self) -> None:
        block = pack_ids(self._pending[:BLOCK_IDS], self._bits)
        self._stream.write(block)
        self._block_bytes.append(len(block))
        self._pending = self._pending[BLOCK_IDS:]


class PackedReader:
    """Random-access reader over a seekable stream. Only the index tables are kept in memory."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
            if footer_offset >= 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, self._block_ids, n_blocks, n_docs, n_null, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        sizes = np.array([n_blocks + 1, n_docs + 1, n_docs - n_null])
        table_bytes = 8 * int(sizes.sum())
        tables = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), "<i8"
        )
        self._block_offsets, self.starts, self._numbers = np.split(
            tables, sizes.cumsum()[:2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null, pa.int64()), pa.array(self._numbers)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions `start` to `stop`."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has {self.starts[-1]} ids")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        start_byte, stop_byte = self._block_offsets[[start_block, stop_block]].tolist()
        n_skipped = start_block * self._block_ids
        return unpack_ids(
            self._read(start_byte, stop_byte - start_byte),
            self.bits,
            start - n_skipped,
            stop - n_skipped,
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with this `doc_id`."""
        index = np.searchsorted(self._numbers, doc_id)
        if doc_id not in self._numbers[index : index + 1]:
            raise KeyError(doc_id)
        index += self.doc_ids.null_count
        return self.ids(*self.starts[index : index + 2].tolist())

    def batches(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Yield all documents in batches of (document ids, start positions, token id lists)."""
        batch_starts = np.flatnonzero(
            run_start_mask(self.starts[:-1] // _IDS_PER_READ)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(self.doc_ids)]):
            doc_offsets = self.starts[start : stop + 1]
            token_ids = self.ids(int(doc_offsets[0]), int(doc_offsets[-1])).view(
                np.int32
            )
            token_lists = pa.ListArray.from_arrays(
                (doc_offsets - doc_offsets[0]).astype(np.int32), token_ids
            )
            yield self.doc_ids[start:stop], doc_offsets[:-1], token_lists

    def _read(self, position: int, size: int) -> bytes:
        self._stream.seek(position)
        return self._stream.read(size)
