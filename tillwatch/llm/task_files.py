"""Direct file I/O from Spark tasks, with a manifest of committed files.

A task may run twice or fail mid-write, so each file is written under a hidden temporary name and
renamed to a content-addressed name once complete. The manifest is a regular Spark table written by
the same tasks: it lists only files from successful attempts, and exists only if all tasks succeeded.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Folder, literal

_MANIFEST_DIR = "manifest"
_COMPLETION_MARKER = "_COMPLETE"
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_file_atomically(
    folder: str, prefix: str, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Write a file atomically and return its name."""
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    digest = xxh3_128()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = f"{prefix}-{digest.hexdigest()}{suffix}"
    fs.move(temp_path, f"{root}/{name}")
    return name


def split_stream_by_weight[T](
    items: Iterator[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[Iterator[T]]:
    """Split a stream into lazy chunks that each end once their total weight reaches ``limit``.

    Each chunk must be fully consumed before the next one is requested.
    """

    def iter_chunk(first: T) -> Iterator[T]:
        weight = 0
        for item in chain([first], items):
            yield item
            weight += weight_fn(item)
            if weight >= limit:
                return

    return map(iter_chunk, items)


def open_file(path: str) -> pa.NativeFile:
    """Open a local path or a URI for random access."""
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


def prepare_output_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder. It may contain partial output, but not a committed result."""
    folder = Folder(spark, path)
    if folder.has(_COMPLETION_MARKER):
        raise FileExistsError(f"{folder.path} already holds a finished result")
    return folder


def commit_manifest(manifest: DataFrame, folder: Folder) -> None:
    """Write the manifest, which must have a ``file`` column, and then the completion marker."""
    name = f"{_MANIFEST_DIR}-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{folder.path}/{name}")
    folder.create_text(_COMPLETION_MARKER, name)


def read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the manifest, range-partitioned by ``file`` to distribute the reads across tasks."""
    if not folder.has(_COMPLETION_MARKER):
        raise FileNotFoundError(f"{folder.path} holds no finished result")
    manifest = spark.read.parquet(
        literal(f"{folder.path}/{folder.read_text(_COMPLETION_MARKER)}")
    )
    return manifest.repartitionByRange(get_shuffle_partitions(spark), "file")


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
