import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliospark.marts.build import build_mart_tables
from foliospark.plans.refresh import refresh
from foliospark.session import build_session
from foliospark.settings import RUN_DATE
from foliospark.sources.folders import Folder
from foliospark.sources.lake import Layer
from foliospark.warehouse.star import LazyStarSchema
from tests.expected import SqlReference
from tests.firm import SAMPLE_FIRM
from tests.samples import feeds, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, for which the optimising JIT compiler is only overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untidy(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with extra nulls, duplicates and tied versions."""
    folder = tmp_path_factory.mktemp("untidy")
    write_dirty_copy(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def expected(untidy) -> SqlReference:
    return SqlReference(untidy)


@pytest.fixture(scope="session")
def lake(spark, untidy, tmp_path_factory):
    """Five-layer lake built from `untidy`. Tests may publish from it but not modify its layers."""
    return refresh(spark, untidy, str(tmp_path_factory.mktemp("lake")), RUN_DATE)


@pytest.fixture(scope="session")
def firm(spark, tmp_path_factory):
    """Stored marts built from `SAMPLE_FIRM`."""
    marts = Layer(Folder(spark, str(tmp_path_factory.mktemp("firm"))))
    return marts.write_all(
        build_mart_tables(LazyStarSchema(spark, feeds(spark, **SAMPLE_FIRM)))
    )


@pytest.fixture(autouse=True)
def own_job_group():
    """Clear the Spark job group after each test so it does not leak into the next."""
    yield
    if session := SparkSession.getActiveSession():
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
