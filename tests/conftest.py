import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from airledger.operators import skew
from tests import awkward
from tests.support import write_tables

# The tests run thousands of tiny jobs, so query planning, compilation and process startup dominate the runtime.
LOW_OVERHEAD_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
}
N_THREADS = 5
OUTCOMES_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master(f"local[{N_THREADS}]")
        .config("spark.default.parallelism", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset, a realistic network of about twenty stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.build_edge_case_tables()
    )


@pytest.fixture
def everything_is_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force skew handling on small tables by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[[str], None]], None]:
    """Run a test parametrized by `name` concurrently: the first case runs all cases, and each reports its own result."""

    def run_concurrently(check: Callable[[str], None]) -> None:
        if OUTCOMES_KEY not in request.node.stash:
            with ThreadPoolExecutor(N_THREADS) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOMES_KEY] = pool.submit(
                            check, item.callspec.params["name"]
                        )
        request.node.stash[OUTCOMES_KEY].result()

    return run_concurrently
