"""Sort all captures of a crawl by URL and timestamp using an external merge sort.

Each task sorts its input partition and materializes it as a sorted run. The runs are then range
partitioned into partitions of bounded size. Each merge task receives its slice of every run, still
in run order, and merges the slices with a loser tree. A partition boundary may fall within one
URL's captures, so arbitrary skew by URL is supported.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import concat_ranges
from tillwatch.llm.batches import map_batches
from tillwatch.scale.lineage import materialize, materialize_with_metrics
from tillwatch.scale.windows import add_bucketed_window_columns
from tillwatch.session import get_shuffle_partitions

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "micros", "page", "record")
_INDEX_COLUMNS = ("url_key", "position", "capture_number")
_INT64_MIN = -(2**63)
# Skips the optional scheme and user info, then captures host, port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``com,example,blog)/a?x=1``.

    The key sorts a site's pages together. It ignores case, scheme, user info, "www.", default
    ports, the fragment and query parameter order. A null URL maps to the empty string.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(host_labels), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
    return coalesce(key, lit(""))


def index_captures(
    captures_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add ``url_key``, the global sort ``position`` and the per-URL ``capture_number``.

    Both numbers are zero-based. ``captures_df`` is the output of ``read_archives``, or a union of
    several. Ties on URL and timestamp are broken by ``page_id``, and nulls sort first.
    """
    keyed_df = captures_df.select(
        url_key(col("url")).alias("url_key"),
        coalesce(unix_micros("captured_at"), lit(_INT64_MIN)).alias("micros"),
        coalesce("page_id", lit(_INT64_MIN)).alias("page"),
        xxhash64("file", "offset").alias("record"),
        struct(*captures_df.drop(*_INDEX_COLUMNS).columns).alias("capture"),
    )
    runs_df, metrics = materialize_with_metrics(
        keyed_df.sortWithinPartitions(*_SORT_COLUMNS).withColumns(
            {"run": spark_partition_id(), "place": monotonically_increasing_id()}
        ),
        captures=count("*"),
    )
    num_partitions = max(
        get_shuffle_partitions(captures_df.sparkSession),
        ceil(metrics["captures"] / range_captures),
    )
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions("run", "place")
    passthrough_ddl = runs_df.select("url_key", "capture").schema.toDDL()
    schema = f"{passthrough_ddl}, part long, place long, visit long, at_edge boolean"
    return _assign_global_positions(
        materialize(map_batches(partitioned_df, _merge_range, schema))
    )


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each item.

    Leaf ``len(runs) + n`` represents run ``n``, and each internal node stores the run that lost the
    comparison there. After the winning run advances, it only has to be compared with the losers on
    its path to the root.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    num_runs = len(iterators)

    def has_smaller_head(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not sentinel and (
            heads[run_b] is sentinel or heads[run_a] < heads[run_b]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1] if iterators else None
    while iterators and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (num_runs + winner) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    rows = pa.concat_batches(input_batches)
    sort_keys = list(
        zip(*(rows[name].to_pylist() for name in _SORT_COLUMNS), range(len(rows)))
    )
    run_bounds = np.flatnonzero(np.diff(rows["run"].to_numpy(), prepend=-1, append=-1))
    merged_keys = list(
        merge_runs([sort_keys[start:end] for start, end in pairwise(run_bounds)])
    )
    sort_indices = pa.array([key[-1] for key in merged_keys])
    local_positions = np.arange(len(rows))
    url_counts = np.array(
        [len(list(group)) for _, group in groupby(key[0] for key in merged_keys)]
    )
    yield pa.record_batch(
        {
            "url_key": rows["url_key"].take(sort_indices),
            "capture": rows["capture"].take(sort_indices),
            "part": np.full(len(rows), TaskContext.get().partitionId()),
            "place": local_positions,
            "visit": concat_ranges(0, url_counts),
            "at_edge": (local_positions < url_counts[0])
            | (local_positions >= len(rows) - url_counts[-1]),
        }
    )


def _assign_global_positions(merged_df: DataFrame) -> DataFrame:
    """Convert partition-local positions and capture numbers to global ones.

    The offsets depend only on each partition's row count and its first and last URLs.
    """
    row_count = col("count")
    cumulative_df = add_bucketed_window_columns(
        merged_df.groupBy("part").count(), [], ["part"], running={"end": row_count}
    )
    starts_df = cumulative_df.select("part", (col("end") - row_count).alias("start"))
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy("url_key").orderBy("part")) - row_count
    )
    boundary_counts_df = merged_df.filter("at_edge").groupBy("part", "url_key").count()
    continued_urls_df = boundary_counts_df.select(
        "part", "url_key", preceding_count.alias("earlier")
    ).filter("earlier > 0")
    offsets_df = starts_df.join(
        continued_urls_df.withColumnRenamed("url_key", "continued"), "part", "left"
    )
    capture_offset = when(col("url_key") == col("continued"), col("earlier")).otherwise(
        0
    )
    return merged_df.join(materialize(offsets_df), "part").select(
        "capture.*",
        "url_key",
        (col("start") + col("place")).alias("position"),
        (capture_offset + col("visit")).alias("capture_number"),
    )
