"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

A file contains these sections in order, with all integers little-endian:

==============  ===============================================================================
blocks          ``block_ids`` ids each, fewer in the last; ``width`` bits per id, low bits first
block offsets   64-bit byte offset of each block, followed by the end offset of the last
document ids    64-bit, ascending; the first ``n_unnamed`` documents have a null id
document ends   64-bit cumulative token count at the end of each document
footer          magic, ``width``, ``block_ids``, ``n_blocks``, ``n_docs``, ``n_unnamed``
==============  ===============================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
# A multiple of 8, so that every block is byte-aligned.
BLOCK_IDS = 4096

_FOOTER = struct.Struct("<8sIIQQQ")


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each (at most 32), zero-padded to a multiple of 8 ids."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"an id does not fit into {width} bits")
    # Eight ids occupy exactly ``width`` bytes, so each lane has the same bit offset in every group.
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Decode the ids written by ``pack``, including the padding."""
    n_groups = len(packed) // width
    padded = packed + bytes(width + 8)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, strides=(width,))
        ids[:, lane] = (words >> shift) & ((1 << width) - 1)
    return ids.ravel()


class PackedWriter:
    """Appends documents to an open file. Documents must be sorted by id, nulls first."""

    def __init__(self, file: pa.NativeFile, width: int):
        self.file, self.width = file, width
        self.n_ids = 0
        self._doc_ids: list[pa.Array] = []
        self._ends: list[np.ndarray] = []
        self._unwritten = np.empty(0, np.uint32)

    @property
    def doc_ids(self) -> pa.ChunkedArray:
        return pa.chunked_array(self._doc_ids, pa.int64())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, end_offsets: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids`` and their ``end_offsets``."""
        # Copy the column; a reference would keep its entire batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._ends.append(self.n_ids + end_offsets.astype(np.int64))
        self.n_ids += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self.file.write(pack(full_blocks, self.width))

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        self.file.write(pack(self._unwritten, self.width))
        end, doc_ids = self.file.tell(), self.doc_ids
        offsets = [*range(0, end, BLOCK_IDS * self.width // 8), end]
        index = np.concatenate([offsets, doc_ids.fill_null(0).to_numpy(), *self._ends])
        counts = len(offsets) - 1, len(doc_ids), doc_ids.null_count
        self.file.write(index.astype("<i8").tobytes())
        self.file.write(_FOOTER.pack(MAGIC, self.width, BLOCK_IDS, *counts))


class PackedReader:
    """Random-access reader for an open file. Loads the index up front and blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.startswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        _, self.width, self.block_ids, n_blocks, n_docs, self.n_unnamed = (
            _FOOTER.unpack(footer)
        )
        index_size = 8 * (n_blocks + 1 + 2 * n_docs)
        index = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self.offsets, self._doc_ids, ends = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(self._doc_ids, mask=np.arange(n_docs) < self.n_unnamed)
        # Document i spans the token positions [bounds[i], bounds[i + 1]).
        self.bounds = np.concatenate([[0], ends])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, ignoring document boundaries."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"the file holds {self.bounds[-1]} ids, not {start} to {stop}"
            )
        first_block, offset_in_block = divmod(start, self.block_ids)
        start_byte, end_byte = self.offsets[[first_block, -(-stop // self.block_ids)]]
        ids = unpack(self.file.read_at(end_byte - start_byte, start_byte), self.width)
        return ids[offset_in_block : offset_in_block + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        position = self.n_unnamed + np.searchsorted(
            self._doc_ids[self.n_unnamed :], doc_id
        )
        if doc_id not in self._doc_ids[position : position + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.bounds[position : position + 2])
