import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import get_executed_plan, collect_tuples
from tillwatch.sources import store as store_module
from tillwatch.sources.store import MissingTableError, Store, with_sort_position


@pytest.fixture
def pairs(spark):
    def create_df(*rows):
        columns = {"key": [row[0] for row in rows], "value": [row[1] for row in rows]}
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))
        return spark.createDataFrame(pa.table(columns, schema)).coalesce(1)

    return create_df


def read_stored_table(store, name):
    """Read the table through a new Store instance and return a Counter of its rows."""
    return Counter(collect_tuples(Store(store.spark, store.path).read(name)))


def test_failed_commit_is_rolled_back(store, pairs):
    store.seed("kept", pairs((1, 1)))
    with pytest.raises(RuntimeError), store.commit() as commit:
        commit.marks["progress"] = 1
        commit.replace("kept", pairs((2, 2)))
        commit.append("added", pairs((3, 3)))
        assert collect_tuples(commit.read("kept")) == [(2, 2)]
        assert read_stored_table(store, "kept") == {(1, 1): 1}
        raise RuntimeError
    assert read_stored_table(store, "kept") == {(1, 1): 1}
    assert store.marks == {}
    with pytest.raises(MissingTableError):
        store.read("added")


def test_reader_keeps_snapshot_when_table_is_replaced(store, pairs):
    store.seed("table", pairs((1, 1)))
    snapshot_df = store.read("table")
    with store.commit() as commit:
        commit.replace("table", pairs((2, 2)))
    store.seed("table", pairs((3, 3)))
    assert collect_tuples(snapshot_df) == [(1, 1)]
    assert read_stored_table(store, "table") == {(2, 2): 1}


def test_concurrent_write_conflict_fails_later_commit(spark, store, pairs):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.append("table", pairs((1, 1)))
        Store(spark, store.path).seed("table", pairs((2, 2)))
    assert read_stored_table(store, "table") == {(2, 2): 1}


def test_upserts_and_appends_match_in_memory_reference_across_compaction(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_PATCHES", 3)
    rng, keys = random.Random(0), [None, *range(7)]
    expected = [(key, 0) for key in keys * 2]
    store.seed("table", pairs(*expected))
    for batch_id in range(1, 10):
        upserted = [(key, batch_id) for key in rng.choices(keys, k=3)]
        deleted = [(key, None) for key in rng.choices(keys, k=2)]
        appended = [(key, -batch_id) for key in rng.choices(keys, k=2)]
        with store.commit() as commit:
            commit.upsert("table", pairs(*upserted), ["key"], removed=pairs(*deleted))
            commit.append("table", pairs(*appended))
        expected = (
            [row for row in expected if row[0] not in dict(upserted + deleted)]
            + upserted
            + appended
        )
        assert read_stored_table(store, "table") == Counter(expected)
        assert len(store.live_folders()) <= 4

    with pytest.raises(ValueError, match="compact"):
        store.location("table")
    store.compact("table")
    assert Counter(
        collect_tuples(store.spark.read.parquet(store.location("table")))
    ) == Counter(expected)


def test_read_matching_handles_upserts_and_null_keys_and_pushes_down_filters(
    store, pairs
):
    store.seed("table", pairs((None, 0), (1, 0), (2, 0), (3, 0), (3, 0), (4, 0)))
    plan = get_executed_plan(
        store.read_matching("table", pairs((2, 0), (3, 0)).select("key"))
    )
    assert "GreaterThanOrEqual(key,2), LessThanOrEqual(key,3)" in plan

    with store.commit() as commit:
        commit.upsert("table", pairs((1, 1), (2, 1)), ["key"], removed=pairs((4, None)))
    keys_df = pairs(*((key, 0) for key in (None, 1, 3, 3, 4))).select("key")
    matched_rows = collect_tuples(store.read_matching("table", keys_df))
    assert Counter(matched_rows) == {(None, 0): 1, (1, 1): 1, (3, 0): 2}
    assert collect_tuples(store.read_matching("table", keys_df.limit(0))) == []
    zero_value_df = store.read_matching("table", pairs((0, 0)).select("value"))
    assert Counter(collect_tuples(zero_value_df)) == {(None, 0): 1, (3, 0): 2}


def test_bucketed_table_limits_fragmentation_over_many_batches(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_PATCHES", 3)
    rng = random.Random(0)
    expected = dict.fromkeys([None, *range(200)], 0)
    store.seed("table", pairs(*expected.items()), bucket_by="key")
    initial_folders = store.live_folders()
    for batch_id in range(1, 23):
        upserted_key, deleted_key = rng.sample([None, *range(5)], 2)
        with store.commit() as commit:
            commit.upsert(
                "table",
                pairs((upserted_key, batch_id)),
                ["key"],
                removed=pairs((deleted_key, None)),
            )
        expected[upserted_key] = batch_id
        expected.pop(deleted_key, None)
        assert (
            max(
                Counter(
                    path.rpartition("/")[2] for path in store.live_folders()
                ).values()
            )
            <= 4
        )
    assert read_stored_table(store, "table") == Counter(expected.items())
    assert len(initial_folders & store.live_folders()) >= store_module.MIN_BUCKETS - 6
    single_key_df = store.read_matching("table", pairs((upserted_key, 0)).select("key"))
    assert collect_tuples(single_key_df) == [(upserted_key, 22)]
    assert len({path.split("/")[-2] for path in single_key_df.inputFiles()}) == 1
    sparse_keys_df = store.read_matching("table", pairs((9, 0), (190, 0)).select("key"))
    assert "In(key, [190,9])" in get_executed_plan(sparse_keys_df)
    assert sorted(collect_tuples(sparse_keys_df)) == [(9, 0), (190, 0)]


def test_read_preserves_sort_order_across_multiple_files(store, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store.seed(
        "table", with_sort_position(store.spark.range(5000).orderBy(F.hash("id")))
    )
    assert len(store.read("table").inputFiles()) > 4
    assert collect_tuples(store.read("table")) == collect_tuples(
        store.spark.range(5000).orderBy(F.hash("id"))
    )


def test_linked_log_is_kept_on_compaction_and_dropped_on_replace(store, pairs):
    with store.commit() as commit:
        commit.replace_all({"table": pairs((1, 1)), "log": pairs((2, 2))})
        commit.tie("table", "log")
    revision = store.revision("table")
    store.ensure_buckets("table", "key")
    store.compact("table")
    assert "log" in store and store.revision("table") == revision
    with store.commit() as commit:
        commit.replace("table", pairs((1, 1)))
    assert "log" not in store and store.revision("table") != revision


def test_append_routed_writes_rows_and_columns_per_table_including_empty_tables(
    store, pairs
):
    route = when(col("key") == 1, "ones").otherwise("others")
    columns_by_table = {
        "ones": ["value"],
        "others": ["key", "value"],
        "unused": ["key"],
    }
    with store.commit() as commit:
        commit.append_routed(
            pairs((1, 10), (1, 10), (None, 20)), route, columns_by_table
        )
    assert [read_stored_table(store, name) for name in columns_by_table] == [
        {(10,): 2},
        {(None, 20): 1},
        {},
    ]


def test_rejects_writes_with_mismatched_schema_or_upsert_key(store, pairs):
    df = pairs((1, 1))
    store.seed("table", df)
    with store.commit() as commit:
        with pytest.raises(ValueError, match="holds"):
            commit.append("table", df.withColumn("value", lit("text")))
        commit.upsert("table", df, ["key"])
        with pytest.raises(ValueError, match="keyed"):
            commit.upsert("table", df, ["value"])
