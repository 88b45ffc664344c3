"""Write and read a corpus as files of bit-packed token ids, sorted by ``doc_id``."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tillwatch.llm import task_files
from tillwatch.llm.batches import (
    map_batches,
    slice_by_bytes,
    sanitize_text,
    slice_by_weight,
)
from tillwatch.llm.bit_packing import (
    IDS_PER_BLOCK,
    TokenFileReader,
    serialize_token_file,
)
from tillwatch.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    to_binary_array,
    get_max_token_id,
    broadcast_tokenizer,
)
from tillwatch.scale.lineage import materialize
from tillwatch.scale.windows import add_bucketed_window_columns
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Folder

IDS_PER_FILE = 1 << 28

_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    file_ids: int = IDS_PER_FILE,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize every row, append ``end_id``, and write the ids to a folder shared by all executors.

    File names sort in ``doc_id`` order, and a manifest records each file's global ``start`` offset.
    A null or empty text is stored as just the end id. Every row is written: null ids sort last, and
    rows with the same id are ordered by a hash of their text. Raises ``FileExistsError`` if the
    folder already contains a committed result.

    Args:
        file_ids: Number of token ids after which a task rolls over to a new file.
        block_ids: Number of token ids per block, the smallest unit a reader can fetch and unpack.
    """
    spark = docs.sparkSession
    folder = task_files.prepare_output_folder(spark, path)
    root = folder.path
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    bit_width = max(get_max_token_id(tokenizer_path), end_id, 1).bit_length()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"][row_slice],
                *get_tokenizer().encode(batch["text"][row_slice], end_id),
            )
            for batch in batches
            for row_slice in slice_by_bytes(
                batch["text"], min(TOKENIZER_SLICE_BYTES, file_ids)
            )
        )
        batches_per_file = task_files.split_stream_by_weight(
            encoded_batches, lambda encoded: len(encoded[1]), file_ids
        )
        for file_index, file_batches in enumerate(batches_per_file):
            chunks = serialize_token_file(file_batches, bit_width, block_ids)
            prefix = f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}"
            name = task_files.write_file_atomically(root, prefix, ".bin", chunks)
            with task_files.open_file(f"{root}/{name}") as file:
                yield pa.record_batch(
                    {"file": [name], "n_tokens": TokenFileReader(file).bounds[-1:]}
                )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_df = (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = materialize(
        map_batches(sorted_df, write_partition, "file string, n_tokens long")
    )
    offsets_df = add_bucketed_window_columns(
        files_df, [], ["file"], running={"end": col("n_tokens")}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    task_files.commit_manifest(offsets_df.select("file", start, "n_tokens"), folder)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are encoded as little-endian unsigned 32-bit integers. A corrupt file fails the read.
    """
    folder = Folder(spark, path)
    root = folder.path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(TokenFileReader(file), entry["start"])

    manifest = task_files.read_manifest(spark, folder)
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_document_batches(
    reader: TokenFileReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    token_counts = np.diff(reader.bounds)
    for row_slice in slice_by_weight(token_counts, _IDS_PER_READ):
        bounds = reader.bounds[row_slice.start : row_slice.stop + 1]
        ids = to_binary_array(reader.read(bounds[0], bounds[-1]), bounds - bounds[0])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[row_slice],
                "start": file_start + bounds[:-1],
                "n_tokens": token_counts[row_slice],
                "ids": ids.cast(pa.binary()),
            }
        )
