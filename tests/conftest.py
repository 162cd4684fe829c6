"""Shared pytest fixtures for the Spark session and test panels."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from shelfscope import build_session
from tests.awkward_panel import generate_edge_case_tables
from tests.builders import write_panel
from tests.plans import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A small local Spark session. Its time zone is far from UTC to expose jobs that depend on the session zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn400m -Dderby.system.home={temp_dir}",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to a realistic panel of about 57,000 observations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small panel of edge cases: nulls, duplicates, ties and skewed keys."""
    return write_panel(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a panel whose tables are all empty."""
    return write_panel(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Resolve the panel folder fixture selected through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def mounted(spark: SparkSession, tmp_path: Path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI, which only the Hadoop FileSystem API can resolve."""
    mount_table = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def fetches(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Capture the DataFrame of each JDBC read, keyed by table name for table reads and by SQL text otherwise."""
    jdbc_reads = {}
    original_jdbc = DataFrameReader.jdbc

    def jdbc_spy(reader, url, table, **kwargs):
        key = table.split()[-1] if kwargs["predicates"] else table
        jdbc_reads[key] = original_jdbc(reader, url, table, **kwargs)
        return jdbc_reads[key]

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc_spy)
    return jdbc_reads


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    """A session with automatic broadcast joins disabled, to simulate query planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of each DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or get_writer(df)),
    )
    return plans
