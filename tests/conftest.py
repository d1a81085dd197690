"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokeflow.schemas import TableSpec
from spokeflow.session import build_session
from spokeflow.storage.files import Location
from spokeflow.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone with a 45-minute offset to expose session time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xmn800m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=300m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the 40-station sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[TableSpec], AbstractContextManager[None]]:
    """Return a context manager that injects and expects a failure just before a write to the given table."""

    @contextmanager
    def inject_write_failure(spec: TableSpec) -> Iterator[None]:
        original_write = Location.write_parquet

        def failing_write(location: Location, *args, **kwargs) -> None:
            if location.path.endswith(f"/{spec.name}"):
                raise OSError("simulated stop")
            original_write(location, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Location, "write_parquet", failing_write)
            yield

    return inject_write_failure
