import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_site import make_edge_case_tables, write_site
from threadkin import settings
from threadkin.storage.files import HadoopFileSystem

# Low thresholds let a few hundred rows exercise the code paths for hot keys and long-running streams.
TINY_LIMITS = {
    settings.TILE_ROWS: 4,
    settings.CROWD_SIZE: 6,
    settings.LISTED_KEYS: 3,
    settings.BROADCAST_BYTES: 1500,
    settings.COMPACT_EVERY: 2,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session configured with ``TINY_LIMITS`` and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    for setting, value in TINY_LIMITS.items():
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir) -> str:
    """Return the path to a small copy of the sample tables with nulls, duplicate rows and duplicate keys."""
    return str(Path(sample_dir).with_name("odd"))


@pytest.fixture(scope="session")
def written_plans(spark) -> Callable:
    """Provide a context manager that captures the physical plan of each DataFrame written or checkpointed in it."""

    @contextmanager
    def capture_plans():
        plans = []

        def with_plan_capture(method, get_df):
            def wrapper(self, *args, **kwargs):
                plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
                return method(self, *args, **kwargs)

            return wrapper

        df_class = type(spark.range(0))
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataFrameWriter,
                "parquet",
                with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
            )
            patch.setattr(
                df_class,
                "checkpoint",
                with_plan_capture(df_class.checkpoint, lambda df: df),
            )
            yield plans

    return capture_plans


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def finished_tasks(spark, tmp_path):
    """Provide a context manager that captures Spark task-end events. The yielded list is populated on exit."""
    jvm = spark.sparkContext._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_task_events():
        log_name = uuid4().hex
        task_events = []
        log_dir = jvm.java.net.URI(tmp_path.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name, jvm.scala.Option.empty(), log_dir, log_conf
        )
        listener.start()
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.addSparkListener(listener)
        try:
            yield task_events
        finally:
            scala_sc.listenerBus().waitUntilEmpty(120_000)
            scala_sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / log_name).read_bytes().splitlines())
        task_events += [event for event in events if "Task Metrics" in event]

    return capture_task_events


@pytest.fixture
def failing_commit(monkeypatch):
    """Provide a context manager that interrupts a job after it writes all its files, just before the commit."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "publish_text", raise_interrupted)
            yield

    return inject_commit_failure
