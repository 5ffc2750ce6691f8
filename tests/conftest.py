import os
from pathlib import Path

import hypothesis
import pytest

from faultlens import cli
from faultlens.session import build_session
from tests import awkward, factories, workers
from tests.support import NO_BROADCAST, settings

# Hypothesis competes with Spark for the same machine, so its timing checks are unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


def pytest_runtestloop(session):
    return workers.run_tests_in_parallel(session) or None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return factories.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_plant_data(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return factories.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def shared_session(spark, monkeypatch):
    """Patch the CLI to reuse the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def tables_of(spark):
    """Build ``Tables`` from lists of rows, with one line card, lot, station and unit by default."""
    return lambda **rows: factories.make_tables(
        spark, **(factories.minimal_plant() | rows)
    )
