from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from boardwatch.options import RunOptions
from boardwatch.schemas import TABLE_SCHEMAS
from boardwatch.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests.awkward import make_edge_case_tables, write_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # On a local disk, the default manager starts several processes for every file it writes.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use a zone with daylight saving to verify results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths (slicing, salting) on small inputs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, -1)
    session.conf.set(HOT_KEY_ROWS, 5)
    session.conf.set("spark.sql.shuffle.partitions", 6)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def given_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def options(tmp_path) -> RunOptions:
    return RunOptions(
        target=str(tmp_path / "target"), checkpoint=str(tmp_path / "checkpoint")
    )


@pytest.fixture(scope="session")
def background():
    """Yield a thread pool and a mapping from submitted test cases to their futures."""
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    futures: dict[pytest.Item, Future] = {}
    yield pool, futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, background) -> Callable:
    """Run a check with this case's parameters, concurrently with the test's other cases.

    Small Spark jobs spend most of their time waiting, so tests over all jobs run several times faster.
    """
    pool, futures = background

    def run(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(check, **item.callspec.params)
        futures[request.node].result()

    return run
