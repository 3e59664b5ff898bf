import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tenderflow.plans.catalog import named_queries
from tenderflow.session import build_session
from tenderflow.sources import scratch
from tests import made_up
from tests.support import QueryResult, recording_writes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(scratch.CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    scratch.clear()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins so that queries are planned as for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Return a directory of edge-case tables, each split across three files."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Return a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    """Return a directory of sample tables large enough for model training."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def written_plans() -> list[tuple[str, str]]:
    """Collect the path and query plan of each table `outcomes` writes for the edge-case dataset."""
    return []


@pytest.fixture(scope="session")
def outcomes(spark, request, sample_dir, odd_dir, empty_dir, written_plans):
    """Run the named queries required by the selected tests concurrently and return their futures.

    The edge-case dataset runs with automatic broadcasts disabled and a time zone far from UTC, to
    exercise the large-data plans and verify that results don't depend on the session time zone.
    """
    large_data_session = spark.newSession()
    large_data_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_data_session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    datasets = {
        "sample": (spark, sample_dir),
        "odd": (large_data_session, odd_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def run_query(query_name: str, dataset: str) -> QueryResult:
        session, data_dir = datasets[dataset]
        return QueryResult.of(
            named_queries()[query_name](session, str(data_dir)), data_dir
        )

    with recording_writes(written_plans, large_data_session), ThreadPoolExecutor(
        6
    ) as pool:
        callspecs = (getattr(item, "callspec", None) for item in request.session.items)
        query_keys = dict.fromkeys(
            s.params["outcome"] for s in callspecs if s and "outcome" in s.params
        )
        return {key: pool.submit(run_query, *key) for key in query_keys}


@pytest.fixture
def outcome(request, outcomes) -> QueryResult:
    """Return the query result requested by the test's `parametrize_queries` decorator."""
    return outcomes[request.param].result()
