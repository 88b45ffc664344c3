import re
from collections import Counter

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import get_sample_data_dir, write_tables
from tillwatch import build_session
from tillwatch.scale import joins
from tillwatch.sources.files import Folder
from tillwatch.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "500",
            # Use a time zone with daylight saving time to expose zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=0), []),
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small data: disable auto-broadcast and salt join keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a job failure just before or just after the next commit takes effect."""
    original_create_text = Folder.create_text

    def inject_failure(took_effect):
        def failing_create_text(folder, name, text):
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            if took_effect:
                original_create_text(folder, name, text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", failing_create_text)
        return pytest.raises(Exception, match="stopped by the test")

    return inject_failure


@pytest.fixture
def rows_read(spark):
    """Run an action and count the output rows of its Parquet scans, per table in the store."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent_executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {execution.executionId() for execution in as_java(recent_executions)}

    def count_scanned_rows(store, action):
        previous_ids = get_recent_execution_ids()
        row_counts = Counter()
        action()
        for execution_id in get_recent_execution_ids() - previous_ids:
            plan_graph = status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
            scan_pattern = (
                rf"Scan parquet.*number of output rows: ([\d,]+).*{store.path}/(\w+)/"
            )
            for num_rows, table in re.findall(scan_pattern, plan_graph):
                row_counts[table] += int(num_rows.replace(",", ""))
        return row_counts

    return count_scanned_rows


@pytest.fixture(params=["shop_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables (with salted joins)."""
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
