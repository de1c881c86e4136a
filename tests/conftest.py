import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countinghouse.session import session_builder
from countinghouse.sources.store import TableStore
from tests.made_up import make_dirty_bank_data, write_landed

pytest.register_assert_rewrite("tests.comparison")

JVM_OPTIONS = (
    # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # Results must not depend on locale or time zone, so use ones that are likely to expose such bugs.
    "-Duser.language=tr -Duser.country=TR -Duser.timezone=America/Sao_Paulo",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so query plans match those of a large warehouse."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the landed tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_landed(tmp_path_factory.mktemp("messy"), make_dirty_bank_data())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_landed(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")
