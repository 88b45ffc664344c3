"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Token ids are stored in Spark as binary values of little-endian unsigned 32-bit integers.

Most words in a corpus are repeats. If the tokenizer never looks across word boundaries, texts are
split into chunks at those boundaries and only uncached chunks are tokenized. This produces the same
ids as tokenizing the whole text and is several times faster.
"""

import json
import os
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.arrays import sizes_to_bounds, to_python_list

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_SLICE_BYTES = 1 << 21

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32
_CHUNKS_PER_CALL = 256
_IN_FRONT, _BETWEEN = 1, 2

# Tokenizer steps that are safe to apply chunk by chunk. The two pre-tokenizers split on words.
_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Options that make an added token depend on the surrounding text.
_CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class _ChunkCache:
    """Cache of token ids by chunk, stored in flat arrays that use a third of a dict's memory."""

    def __init__(self):
        # Each chunk is followed by its token ids. The first entry is an empty chunk with no ids.
        self._content = bytearray()
        self._bounds = array("q", [0, 0, 0])
        self._hashes = _hashes([b""])
        self._places = np.zeros(1, np.int32)

    def recall(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids, or null on a miss. Hash matches are checked for equality."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        )
        hash_indices = np.searchsorted(self._hashes, _hashes(to_python_list(chunks)))
        indices = self._places.take(hash_indices, mode="clip")
        return values.take(
            pc.if_else(pc.equal(values.take(indices), chunks), indices + 1, None)
        )

    def remember(self, chunks: list[bytes], ids: list[bytes]) -> None:
        """Cache new chunks that are within the length limit, unless the cache is full."""
        if len(self._hashes) >= _REMEMBERED_CHUNKS:
            return
        cacheable = [
            pair
            for pair in zip(chunks, ids)
            if len(pair[0]) <= _MAX_CACHED_CHUNK_LENGTH
        ]
        values = list(chain.from_iterable(cacheable))
        hashes = _hashes(values[::2])
        order = np.argsort(hashes)
        insert_at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_at, hashes[order])
        self._places = np.insert(
            self._places, insert_at, len(self._bounds) - 1 + 2 * order
        )
        self._bounds.extend(
            (sizes_to_bounds(list(map(len, values)))[1:] + len(self._content)).tolist()
        )
        self._content += b"".join(values)


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded chunks."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table(json.loads(tokenizer_json)).ravel()
        self._memory = _ChunkCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        chunks, first_chunk_indices = self._cut(texts.cast(pa.large_binary()))
        dict_array = chunks.dictionary_encode()
        data, offsets = _get_data_and_offsets(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        bounds = offsets[first_chunk_indices] // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = _get_data_and_offsets(texts)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_types == _IN_FRONT
        is_split[1:-1] |= split_types == _BETWEEN
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, bounds
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        ids = self._memory.recall(chunks)
        cache_misses = to_python_list(chunks.filter(ids.is_null()))
        encoded = list(
            chain.from_iterable(
                map(self._tokenize, batched(cache_misses, _CHUNKS_PER_CALL))
            )
        )
        self._memory.remember(cache_misses, encoded)
        return pc.replace_with_mask(ids, ids.is_null(), pa.array(encoded, ids.type))

    def _tokenize(self, chunks: Sequence[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]


@dataclass
class _BroadcastTokenizer:
    """Broadcast value that a worker retains, with its encoder, only while its tasks use it."""

    definition: str

    @cached_property
    def encoder(self) -> CachingEncoder:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return CachingEncoder(self.definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder."""
    broadcast = spark.sparkContext.broadcast(
        _BroadcastTokenizer(Path(path).read_text(encoding="utf-8"))
    )
    return lambda: broadcast.value.encoder


def get_max_token_id(path: str) -> int:
    """Return the largest token id in a tokenizer file."""
    return max(Tokenizer.from_file(path).get_vocab().values())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per consecutive slice of ``values``."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _hashes(chunks: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, chunks), np.int64, len(chunks)).astype(np.uint32)


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a table of whether text can be split before or between each pair of adjacent bytes."""
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    added_tokens = config["added_tokens"]
    split_table = np.zeros((256, 256), np.uint8)
    if (
        all(
            _matches_any(step, _CHARACTER_NORMALIZERS + _PRE_TOKENIZERS)
            for step in steps
        )
        and any(_matches_any(step, _PRE_TOKENIZERS) for step in steps)
        and not any(
            token[option] for token in added_tokens for option in _CONTEXT_OPTIONS
        )
    ):
        split_table[ord(" "), ord(" ") + 1 :] = _IN_FRONT
        split_table[ord(" "), _WHITESPACE_LEAD_BYTES] = 0
        split_table[
            np.ix_(list(ascii_letters.encode()), list(f"{punctuation}\n".encode()))
        ] = _BETWEEN
        for token in added_tokens:
            for pair in pairwise(f" {token['content']}".encode()):
                split_table[pair] = 0
    return split_table


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def _matches_any(step: dict, known: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in known
    )
