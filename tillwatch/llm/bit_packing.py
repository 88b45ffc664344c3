"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. A file has the following sections, in order:

=========  ========================================================================
blocks     ``block_ids`` ids per block (the last may have fewer), packed LSB first
directory  per block: file offset (u64) and CRC-32 (u32)
documents  per document: id (i64), non-null flag (u8) and end token offset (u64)
footer     magic, bits per id, ``block_ids``, and byte sizes of the other sections
=========  ========================================================================
"""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillwatch.llm.tokenizing import TOKEN_ID_DTYPE

IDS_PER_BLOCK = 1 << 14

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIIQQQ")
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u8")])
# A group of eight ids is always byte-aligned, so every group uses the same shifts.
_LANES = 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids using ``bits`` bits each, zero-padded to a multiple of eight ids."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids do not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range(-(-(shift + bits) // 8)):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack ids encoded by ``pack_bits``. The result includes any padding."""
    ids = np.empty((len(packed) // bits, _LANES), TOKEN_ID_DTYPE)
    padded = packed + bytes(bits + 8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return ids.ravel()


def serialize_token_file(
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bits: int,
    block_ids: int,
) -> Iterator[bytes]:
    """Yield a token file's bytes from batches of (document ids, token ids, document offsets)."""
    if block_ids < 1 or block_ids % _LANES:
        raise ValueError(f"block_ids must be a multiple of {_LANES}")
    block_bytes = block_ids * bits // 8
    checksums = []
    doc_entries = []

    def encode_blocks(ids: np.ndarray) -> bytes:
        packed = pack_bits(ids, bits)
        starts = range(0, len(packed), block_bytes)
        checksums.extend(
            zlib.crc32(packed[start : start + block_bytes]) for start in starts
        )
        return packed

    buffer = np.zeros(0, TOKEN_ID_DTYPE)
    num_tokens = 0
    for doc_ids, ids, bounds in batches:
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), num_tokens + bounds[1:]]
        doc_entries.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes())
        num_tokens += len(ids)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) - len(buffer) % block_ids])
        yield encode_blocks(full_blocks)
    yield encode_blocks(buffer)

    offsets = np.arange(len(checksums)) * block_bytes
    directory = np.rec.fromarrays([offsets, checksums], _BLOCK_DTYPE).tobytes()
    doc_index = b"".join(doc_entries)
    section_sizes = -(-num_tokens // _LANES) * bits, len(directory), len(doc_index)
    yield directory + doc_index + _FOOTER.pack(_MAGIC, bits, block_ids, *section_sizes)


class TokenFileReader:
    """Random-access reader for an open token file.

    Attributes:
        doc_ids: Document ids, in file order.
        bounds: Start token offset of each document, followed by the final end offset.
    """

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.startswith(_MAGIC):
            raise ValueError("not a whole file of token ids")
        _, self.bits, self._block_ids, data_size, directory_size, doc_index_size = (
            _FOOTER.unpack(footer)
        )
        blocks = np.frombuffer(file.read_at(directory_size, data_size), _BLOCK_DTYPE)
        documents = np.frombuffer(
            file.read_at(doc_index_size, data_size + directory_size), _DOCUMENT_DTYPE
        )
        self._file = file
        self._offsets = [*blocks["offset"].tolist(), data_size]
        self._checksums = blocks["crc32"].tolist()
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.concatenate([[0], documents["end"].astype(np.int64)])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``, reading and checksumming only the blocks needed."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"ids {start} to {end} of {self.bounds[-1]}")
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        base_offset = self._offsets[start_block]
        packed = self._file.read_at(self._offsets[end_block] - base_offset, base_offset)
        for block in range(start_block, end_block):
            block_data = packed[
                self._offsets[block]
                - base_offset : self._offsets[block + 1]
                - base_offset
            ]
            if zlib.crc32(block_data) != self._checksums[block]:
                raise ValueError(f"block {block} is damaged")
        token_offset = start_block * self._block_ids
        return unpack_bits(packed, self.bits)[start - token_offset : end - token_offset]
