import os
import random
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from contactloom.session import create_session
from contactloom.sources.schemas import SCHEMAS
from contactloom.sources.stored import Store
from tests.support import arrow_table

CATALOGS = ("table_metadata", "saved_queries")
NON_NULLABLE_COLUMNS = {
    "table_metadata": {"id", "short_name", "project_id", "dataset_id", "table_id"},
    "saved_queries": {"id", "name", "sql_query"},
    "table_changes": {"change_id", "change_kind", "requested_at"},
    "query_changes": {"change_id", "change_kind", "requested_at"},
}
# Skew injected by ``messy_dir``: column -> (hot value, fraction of rows).
HOT_VALUES = {
    "conversation_id": ("hot", 0.03),
    "ticket_id": ("hot", 0.33),
    "customer_id": ("hot", 0.33),
    "entity_id": ("hot", 0.1),
    "queue_name": ("KON_GENERAL_ES", 0.33),
    "agent_bp_number": (7, 0.33),
    "entry_id": (1, 0.33),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_session(
        "contactloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def source_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return source_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return source_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return source_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the tiny dataset, injecting nulls, duplicate rows and hot keys."""
    data_dir = tmp_path_factory.mktemp("messy")
    rng = random.Random(1)
    for name in SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for column in row:
                hot_value, fraction = HOT_VALUES.get(column, (None, 0))
                if rng.random() < fraction:
                    row[column] = hot_value
                if rng.random() < 0.05 and column not in NON_NULLABLE_COLUMNS.get(
                    name, ()
                ):
                    row[column] = None
        if name not in CATALOGS:
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def make_dir(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a data directory from rows such as ``segments=[{"queue_name": None}]``.

    Unspecified tables are empty.
    """

    def write(**tables: list[dict]) -> str:
        assert set(tables) <= set(SCHEMAS)
        data_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write


@pytest.fixture(scope="session")
def empty_dir(make_dir) -> str:
    return make_dir()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
