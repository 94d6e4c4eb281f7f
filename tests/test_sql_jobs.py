import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contactloom.jobs.queries import run_saved_query, run_sql_script
from contactloom.jobs.results import (
    QueryError,
    run_query,
    store_query,
    store_saved_query,
)
from contactloom.jobs.script import (
    ScriptError,
    run_script,
    run_script_file,
    split_statements,
)
from contactloom.jobs.views import SqlTables
from contactloom.session import session_settings
from contactloom.sources.tables import Sources
from tests.support import assert_same_rows, connect_duckdb, records, source_rows, values


@pytest.fixture
def tables(spark, make_dir, store) -> SqlTables:
    saved_query = {"name": "países", "sql_query": "SELECT country FROM queue_country;"}
    data_dir = make_dir(queue_country=[{}], saved_queries=[saved_query])
    return SqlTables(
        Sources(spark, data_dir), store, {"lake-1.raw.countries": "queue_country"}
    )


def test_split_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';', \"a;\", `b;`, 'it\\'s;' -- one; it's\n; /* two; */ SELECT /*+ COALESCE(1) */ '--', r'\\';;"
    assert split_statements(script) == [
        "SELECT ';', \"a;\", `b;`, 'it\\'s;'",
        "SELECT /*+ COALESCE(1) */ '--', r'\\'",
    ]


@given(st.lists(st.text(";'\"`\\()-/* \n")))
@settings(database=None, deadline=None)
def test_split_preserves_arbitrary_string_literals(texts):
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    statements = [f"SELECT '{text}'" for text in escaped]
    assert split_statements(";".join(statements)) == statements


def test_statements_see_earlier_writes(tables, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        """
        create table `p.d.Items` as (select id, 'año' as note from range(4));
        CREATE OR REPLACE TABLE `p.d.items` AS SELECT *, nullif(id, 3) AS n FROM `p.d.items`;
        INSERT INTO `p.d.items` VALUES (9, 'new', 9);
        UPDATE `p.d.items` i SET i.note = concat('a, where ', (SELECT max(country) FROM queue_country WHERE true)),
                                 id = if(n = 2, -n, n) WHERE i.n BETWEEN 1 AND 3;
        DELETE FROM `p.d.items` WHERE n = 1;
        SELECT id, note FROM `p.d.items`
        """,
        encoding="utf-8",
    )
    assert values(run_script_file(tables, script.as_uri())) == [
        (-2, "a, where cl"),
        (0, "año"),
        (3, "año"),
        (9, "new"),
    ]
    assert run_script(tables, "UPDATE `p.d.items` SET n = 0") is None
    assert values(tables.store.tables["p.d.items"].read(), "n") == [0] * 4


@pytest.mark.parametrize(
    "failing",
    [
        "UPDATE t SET id = 1 div id",
        "UPDATE t SET other = 1",
        "UPDATE t SET id = 5 WHERE",
        "CREATE TABLE t AS SELECT 1",
        "SELECT 1 div id FROM t",
        "SELEC 1",
        "ALTER TABLE t RENAME TO u",
        "CREATE TABLE u USING parquet AS SELECT 1",
        "BEGIN DELETE FROM t END",
        "INSERT INTO t (other) VALUES (1)",
        "DROP TABLE absent",
    ],
)
def test_script_stops_at_first_error(tables, failing):
    with pytest.raises(ScriptError, match="Statement 2 of 3"):
        run_script(
            tables,
            f"CREATE TABLE t AS SELECT * FROM range(2); {failing}; CREATE TABLE u AS SELECT 1",
        )
    assert values(tables.store.tables["t"].read()) == [0, 1]
    assert not tables.store.tables["u"].exists()


@pytest.mark.parametrize(
    "statement",
    ["DELETE FROM queue_country", "INSERT OVERWRITE queue_country VALUES ('a', 'b')"],
)
def test_source_tables_are_read_only(tables, statement):
    with pytest.raises(ScriptError):
        run_script(tables, statement)
    with pytest.raises(QueryError):
        store_query(tables, statement, "result")
    assert source_rows(tables.sources.location, "queue_country") == [
        {"sagg": "Q1", "country": "cl"}
    ]


def test_qualified_source_table_cannot_be_written_or_dropped(spark, store):
    spark.sql("CREATE DATABASE guarded")
    spark.range(1).write.saveAsTable("guarded.numbers")
    tables = SqlTables(Sources(spark, "catalog:guarded"), store)
    for statement in (
        "INSERT OVERWRITE guarded.numbers VALUES (5)",
        "INSERT INTO `guarded` . `numbers` VALUES (5)",
        "WITH five AS (SELECT 5) INSERT INTO guarded.numbers SELECT * FROM five",
        "FROM range(2) INSERT INTO guarded.numbers SELECT id",
        "CREATE TABLE t AS TRUNCATE TABLE guarded.numbers",
        "EXECUTE IMMEDIATE 'DROP TABLE guarded.numbers'",
        "DROP TABLE guarded.numbers",
        "DROP DATABASE guarded CASCADE",
    ):
        with pytest.raises(ScriptError):
            run_script(tables, statement)
    assert values(run_script(tables, "SELECT * FROM guarded.numbers")) == [0]


def test_temp_views_are_script_scoped_and_reflect_table_changes(spark, tables):
    script = """
        CREATE TABLE t AS SELECT 'a' AS a, 'b' AS b, 1 AS n;
        CREATE TEMP VIEW v AS SELECT a, b, n, (SELECT max(country) FROM queue_country) AS country FROM t;
        INSERT INTO t (b, `A`) VALUES ('x', 'y');
        DELETE FROM t old WHERE old.n = 1;
        SELECT * FROM v
    """
    assert values(run_script(tables, script)) == [("y", "x", None, "cl")]
    assert not spark.catalog.tableExists("v")


def test_script_stores_every_select_result_without_truncation(tables):
    results = []
    run_script(
        tables,
        "SELECT repeat('x', 200) AS text FROM range(500); SELECT 1 AS n",
        results.append,
    )
    assert [result.total_records for result in results] == [500, 1]
    assert values(tables.store.results["script_result_1"].read()) == ["x" * 200] * 500


def test_duplicate_column_names_get_numeric_suffixes(tables):
    sql = "SELECT *, 0 AS sagg_2 FROM queue_country a JOIN queue_country b ON a.sagg = b.sagg"
    assert store_query(tables, sql, "r").table.read().columns == [
        "sagg",
        "country",
        "sagg_3",
        "country_2",
        "sagg_2",
    ]


def test_query_can_overwrite_result_table_it_reads(tables):
    store_query(tables, "SELECT 1 AS n", "query_result_1")
    assert values(
        store_query(
            tables, "SELECT n + 1 FROM Query_Result_1", "query_result_1"
        ).table.read()
    ) == [2]


def test_table_can_be_dropped_and_recreated(tables):
    for number in (1, 2):
        script = f"DROP TABLE IF EXISTS t; CREATE TABLE t AS SELECT {number}; CREATE TABLE IF NOT EXISTS t AS SELECT 0"
        assert values(run_script(tables, f"{script}; SELECT * FROM t")) == [number]


def test_market_script_is_idempotent(spark, tiny_dir, store):
    assert_same_rows(
        run_sql_script(spark, tiny_dir, store), run_sql_script(spark, tiny_dir, store)
    )


def test_query_resolves_aliases_and_parameters_and_restores_existing_views(
    spark, tables
):
    spark.range(1).createTempView("queue_country")
    sql = "SELECT country FROM `lake-1.raw.countries` SEMI JOIN queue_country USING (sagg) WHERE sagg = :queue"
    assert values(run_query(tables, sql, {"queue": "Q1"})) == ["cl"]
    assert [table.name for table in spark.catalog.listTables()] == ["queue_country"]
    assert spark.table("queue_country").columns == ["id"]
    spark.catalog.dropTempView("queue_country")


@pytest.mark.parametrize("size", [0, 30, 120])
def test_preview_preserves_query_order_across_files(spark, tables, size):
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_files_conf):
        result = store_query(
            tables,
            f"SELECT id AS row_no, array(id) AS ids FROM range({size}) ORDER BY id DESC",
            "r",
        )
    sorted_rows = [{"row_no": id, "ids": f"[{id}]"} for id in reversed(range(size))]
    sections = [("first", sorted_rows[:50]), ("last", sorted_rows[-50:])]
    assert result.total_records == size
    assert values(result.preview()) == [
        (label, n, row, size)
        for label, rows in sections
        for n, row in enumerate(rows, 1)
    ]


def test_failed_query_preserves_previous_result(tables):
    store_query(tables, "SELECT 1 AS n", "queue_country")
    with pytest.raises(QueryError, match="DIVIDE_BY_ZERO"):
        store_query(tables, "SELECT 1 div id FROM range(2)", "queue_country")
    assert values(tables.store.results["queue_country"].read()) == [1]
    assert values(run_query(tables, "SELECT country FROM queue_country")) == ["cl"]


def test_saved_query_lookup_is_case_sensitive(tables):
    saved_queries = tables.sources["saved_queries"]
    store_saved_query(tables, saved_queries, "países")
    assert values(tables.store.results["result_países"].read()) == ["cl"]
    with pytest.raises(QueryError, match="No query is saved"):
        store_saved_query(tables, saved_queries, "PAÍSES")


def test_saved_query_results_match_duckdb(spark, tiny_dir, store):
    preview_rows = records(run_saved_query(spark, tiny_dir, store=store))
    sql_by_name = {
        row["name"]: row["sql_query"] for row in source_rows(tiny_dir, "saved_queries")
    }
    assert len({row["name"] for row in preview_rows}) > 1
    for name, preview_row in {row["name"]: row for row in preview_rows}.items():
        expected = connect_duckdb(tiny_dir).sql(sql_by_name[name]).to_arrow_table()
        assert_same_rows(
            store.results[preview_row["result_table"]].read(), expected.to_pylist()
        )
        assert preview_row["total_records"] == expected.num_rows
        assert list(json.loads(preview_row["record"])) == expected.column_names


def test_failed_saved_query_does_not_abort_remaining_queries(spark, tables):
    report = run_saved_query(
        spark, tables.sources.location, ["absent", "países"], tables.store
    )
    assert set(values(report, "name", "total_records", report.error.isNull())) == {
        ("absent", None, False),
        ("países", 1, True),
    }
    with pytest.raises(QueryError):
        run_saved_query(spark, tables.sources.location, ["absent"], tables.store)
