import os
from pathlib import Path

import pytest

from tallyweave.session import build_session
from tests import awkward, tables
from tests.support import large_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with many malformed and edge-case rows."""
    return tables.write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with master data but no journal lines, events or CSV records."""
    return tables.write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with large_plans(spark):
        yield


@pytest.fixture
def free_names(spark):
    """Drop silver and gold tables left by earlier tests so the default table names are available."""
    for schema in ("silver", "gold"):
        for table in (
            spark.catalog.listTables(schema)
            if spark.catalog.databaseExists(schema)
            else []
        ):
            spark.sql(f"DROP TABLE {schema}.{table.name}")
