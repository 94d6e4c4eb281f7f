"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contactloom.sources.schemas import SCHEMAS, schema_ddl

# One synthetic row per table that passes every rule. Tests specify only the columns they override.
DEFAULT_ROWS = {
    "segments": {
        "conversation_id": "c1",
        "conversation_date": date(2025, 3, 10),
        "queue_name": "Q1",
        "factory_name": "AeC",
        "originating_direction_type": "inbound",
        "talk_time_second": 60,
        "message_type": "voice",
        "agent_bp_number": 7,
    },
    "bot_sessions": {
        "conversation_id": "c1",
        "entity_id": "line1",
        "customer_id": "u1",
        "conversation_start_datetime": datetime(2025, 3, 10, 9),
        "market_code": "CL",
        "channel_type": "voice",
        "is_voicebot": 1,
        "is_has_queue": 0,
        "originating_direction_type": "inbound",
        "intent_type": "refund",
        "category_voicebot_typification": "Pagos",
    },
    "post_call": {
        "conversation_id": "c1",
        "conversation_id_original": "c1_7",
        "first_category": "A",
        "second_category": "B",
        "third_category": "C",
        "load_datetime": datetime(2025, 3, 11, 3),
    },
    "claims": {
        "ticket_id": "t1",
        "created_dt": datetime(2025, 3, 10, 9),
        "solved_dt": datetime(2028, 1, 1),
        "agent_group_name": "Team",
        "contact_form_name": "Web",
        "tag_list": "ok",
        "agent_name": "Agent One",
        "subject_desc": "help",
        "factory_name": "AeC",
        "language_name": "ES",
    },
    "volume_facts": {"canal": "Voz", "call_date": date(2025, 3, 10)},
    "skills": {"nombre_de_cola": "Q1", "division": "North", "id_cola": 1},
    "queue_country": {"sagg": "Q1", "country": "cl"},
    "table_metadata": {
        "id": 1,
        "short_name": "one",
        "project_id": "p",
        "dataset_id": "d",
        "table_id": "t",
    },
    "saved_queries": {"id": 1, "name": "one", "sql_query": "SELECT 1"},
    "table_changes": {
        "full_table_id": "p.d.t",
        "requested_at": datetime(2026, 2, 1, tzinfo=UTC),
    },
    "query_changes": {
        "sql_query": "SELECT 2",
        "requested_at": datetime(2026, 2, 1, tzinfo=UTC),
    },
}


def arrow_table(table_name: str, overrides: list[dict]) -> pa.Table:
    """Build an Arrow source table by applying each override to the table's default row."""
    assert {column for override in overrides for column in override} <= set(
        SCHEMAS[table_name]
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl(table_name)))
    return pa.Table.from_pylist(
        [DEFAULT_ROWS[table_name] | override for override in overrides], schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted rows as tuples, or as scalars if there is only one column."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return [row[0] if len(row) == 1 else row for row in sorted(rows, key=_sort_key)]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, *map(_sort_key, value))
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if actual:
        assert actual[0].keys() == expected[0].keys()
        expected = [{name: row[name] for name in actual[0]} for row in expected]
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_equal(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]
