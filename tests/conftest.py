"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom import Landing, Warehouse, build_session
from tests.odd_landing import generate_edge_case_tables
from tests.support import write_landing_file, standing_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, which the JVM's optimizing compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
    }
    # Use eight cores and retry failed tasks, as a cluster would.
    session = build_session("local[8,2]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def scratch_can_stand() -> Iterator[None]:
    """Patch `Warehouse.scratch` to reuse the warehouse set by `support.one_warehouse`, if any."""
    original_scratch = Warehouse.scratch
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Warehouse,
            "scratch",
            lambda spark: standing_warehouse.get() or original_scratch(spark),
        )
        yield


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings: Callable[[dict[str, str]], None]) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the realistic sample landing tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small landing tables of mostly invalid and edge-case rows and return their path."""
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        write_landing_file(folder, table, rows)
    return str(folder)


@pytest.fixture
def landing(spark: SparkSession, odd_folder: str) -> Landing:
    return Landing(spark, odd_folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
