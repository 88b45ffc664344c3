"""Run vectorized Python functions over Arrow batches, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import tillwatch
from tillwatch.sources.files import ScratchFolder

# Intermediate arrays are many times larger than their slice and should fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
# Both the JVM and Python hold several off-heap copies of each batch. Spark's default is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

_contexts_with_library = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into contiguous slices, each under ``max_bytes`` excluding its last text."""
    row_bytes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    return slice_by_weight(row_bytes, max_bytes)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into contiguous slices, each under ``max_weight`` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(weights) - weights) // max_weight)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    )


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the ``text`` column and ``extra_cols``."""
    _prepare_session(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[s] for column in columns)) for s in slices]
        )

    # Spark inlines a deterministic UDF into each filter on its result, which evaluates it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitize_text(), *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def struct_array(fields: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so that executors can import it without installing it."""
    package_dir = Path(tillwatch.__file__).parent
    # If the package is not a directory, it was already submitted as an archive.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = ScratchFolder(spark, "code")
    archive_name = "tillwatch-library.zip"
    scratch_dir.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)
