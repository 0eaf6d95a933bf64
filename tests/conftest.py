import inspect
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from slotcast.session import create_spark_session
from tests.odd_extracts import make_edge_case_extracts
from tests.support import get_sample_data_dir, stops_enabled, write_extracts

MAX_CONCURRENT_TESTS = 8


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Query plan tests look up their SQL executions after other tests have run many more.
        "spark.sql.ui.retainedExecutions": "3000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_spark_session("slotcast tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session with small-input optimizations disabled, so every job takes its large-data code path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), **make_edge_case_extracts())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory of sample extracts large enough for a holdout split."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture(scope="session", autouse=True)
def run_ahead(request, tmp_path_factory) -> Iterator[None]:
    """Run tests concurrently, since jobs on tiny data are mostly idle, and report results in the usual order.

    Tests that need anything beyond the shared fixtures and a temporary directory run serially as usual.
    Tests marked ``long_chain`` are submitted first so they don't become stragglers at the end of the run.
    """
    shared_fixtures = ("spark", "large_spark", "odd_data", "empty_data", "data_dir")

    def resolve_test_kwargs(item: pytest.Function) -> dict | None:
        required_args = inspect.signature(item.function).parameters.keys()
        tmp_dir = tmp_path_factory.mktemp("test")
        available_args = {
            name: request.getfixturevalue(name)
            for name in shared_fixtures
            if name in required_args
        }
        available_args |= {"tmp_path": tmp_dir, "work_dir": str(tmp_dir / "work")}
        available_args |= item.callspec.params if hasattr(item, "callspec") else {}
        if "either_spark" in available_args:
            available_args["either_spark"] = request.getfixturevalue(
                available_args["either_spark"]
            )
        return (
            {name: available_args[name] for name in required_args}
            if required_args <= available_args.keys()
            else None
        )

    calls = [
        (item, resolve_test_kwargs(item))
        for item in request.session.items
        if "run_ahead" in item.fixturenames
    ]
    calls.sort(key=lambda call: call[0].get_closest_marker("long_chain") is None)
    with stops_enabled(), ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        for item, kwargs in calls:
            if kwargs is not None:
                future = pool.submit(item.function, **kwargs)
                item.obj = lambda future=future, **_: future.result()
        yield
        pool.shutdown(cancel_futures=True)
