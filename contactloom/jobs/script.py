"""Run Spark SQL scripts against the store.

Plain Parquet tables support neither ``CREATE OR REPLACE TABLE`` nor ``UPDATE``. Statements that modify
a table are therefore matched by their leading keywords and applied by publishing a new table version.
Their embedded queries and expressions are passed to Spark unchanged. Scripts may also contain queries,
temporary views and settings. All other statements are rejected because they could write outside the store.
"""

import logging
import re
from collections.abc import Callable
from contextlib import ExitStack
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from contactloom.functions.conditions import fails
from contactloom.jobs.results import StoredResult, run_read_only_query, store_rows
from contactloom.jobs.views import SqlTables
from contactloom.operators.tables import update_where
from contactloom.sources import files
from contactloom.sources.stored import StoredTable

log = logging.getLogger(__name__)

_FLAGS = re.IGNORECASE | re.DOTALL
_QUOTED = r"""\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
_NAME = r"(?P<name>`[^`]+`|\w++)(?!\.)"
_ALIAS = r"(?:\s+(?:AS\s+)?(?!(?:SET|WHERE)\b)(?P<alias>\w++))?"
_COLUMNS = r"\((?P<columns>\s*(?:`[^`]+`|\w+)\s*(?:,\s*(?:`[^`]+`|\w+)\s*)*)\)"

_CREATE = re.compile(
    rf"CREATE\s+(?P<replace>OR\s+REPLACE\s+)?TABLE\s+(?P<keep>IF\s+NOT\s+EXISTS\s+)?{_NAME}\s*AS\b(?P<body>.+)",
    _FLAGS,
)
_INSERT = re.compile(
    rf"INSERT\s+INTO\s+(?:TABLE\s+)?+{_NAME}\s*(?:{_COLUMNS})?(?P<body>.+)", _FLAGS
)
_UPDATE = re.compile(rf"UPDATE\s+{_NAME}{_ALIAS}\s+SET\b(?P<body>.+)", _FLAGS)
_DELETE = re.compile(
    rf"DELETE\s+FROM\s+{_NAME}{_ALIAS}(?:\s*WHERE\b(?P<body>.+))?", _FLAGS
)
_DROP = re.compile(rf"DROP\s+TABLE\s+(?P<optional>IF\s+EXISTS\s+)?{_NAME}", _FLAGS)
_QUERY = re.compile(r"[(\s]*(SELECT|WITH|VALUES|TABLE|FROM)\b", _FLAGS)
_VIEW = re.compile(
    rf"CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+VIEW\s+{_NAME}\s*(?:{_COLUMNS})?\s*AS\b.+",
    _FLAGS,
)
_DROP_VIEW = re.compile(rf"DROP\s+VIEW\s+(?P<optional>IF\s+EXISTS\s+)?{_NAME}", _FLAGS)
_SETTING = re.compile(
    r"(SET|RESET|DECLARE|(CREATE\s+(OR\s+REPLACE\s+)?|DROP\s+)TEMPORARY\s+FUNCTION)\b",
    _FLAGS,
)

RESULT_PREFIX = "script_result_"


class ScriptError(Exception):
    """Raised when a statement fails. Its target is left unchanged and the remaining statements are skipped."""


ShowCallback = Callable[[StoredResult], None]


def run_script_file(
    tables: SqlTables, path: str, show: ShowCallback | None = None
) -> DataFrame | None:
    """Run a UTF-8 script from a local path or a URL on any file system that Spark can access."""
    script = (
        files.read_text(tables.spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8-sig")
    )
    return run_script(tables, script, show)


def run_script(
    tables: SqlTables, script: str, show: ShowCallback | None = None
) -> DataFrame | None:
    """Run the statements in order and return the stored result of the last one if it is a query.

    If statement N is a query, its full result is stored as ``script_result_N`` and passed to ``show``.
    Temporary views are dropped when the script ends.
    """
    statements = split_statements(script)
    view_definitions = []
    result_df = None
    with ExitStack() as cleanup:
        for statement_no, statement in enumerate(statements, start=1):
            log.info("Running statement %d of %d", statement_no, len(statements))
            try:
                # Views resolve their tables by name on every read, so those tables must be registered again.
                with tables.visible_to(";".join([*view_definitions, statement])):
                    result_df = _execute_statement(tables, statement)
                if view_match := _VIEW.fullmatch(statement):
                    view_definitions.append(statement)
                    cleanup.callback(
                        tables.spark.catalog.dropTempView, view_match["name"].strip("`")
                    )
                if result_df is not None:
                    result = store_rows(
                        result_df,
                        tables.store.results[f"{RESULT_PREFIX}{statement_no}"],
                    )
                    result_df = result.table.read()
                    if show:
                        show(result)
            except Exception as error:
                raise ScriptError(
                    f"Statement {statement_no} of {len(statements)} failed: {error}"
                ) from error
    return result_df


def split_statements(script: str) -> list[str]:
    """Strip comments from a script and split it into statements."""
    sql = re.sub(
        f"({_QUOTED})|{_COMMENT}", lambda match: match[1] or " ", script, flags=_FLAGS
    )
    return [statement for statement in _split_top_level(sql, ";") if statement]


def _split_top_level(sql: str, separator: str) -> list[str]:
    """Split on a separator pattern, ignoring matches inside quotes or parentheses."""
    fragments, start, depth = [], 0, 0
    for match in re.finditer(f"{_QUOTED}|[()]|(?P<separator>{separator})", sql, _FLAGS):
        depth += {"(": 1, ")": -1}.get(match[0], 0)
        if match["separator"] and not depth:
            fragments.append(sql[start : match.start()].strip())
            start = match.end()
    return [*fragments, sql[start:].strip()]


def _execute_statement(tables: SqlTables, statement: str) -> DataFrame | None:
    if _QUERY.match(statement):
        return run_read_only_query(tables.spark, statement)
    if _SETTING.match(statement):
        tables.spark.sql(statement)
        return None
    handlers = {
        _CREATE: _create_table,
        _INSERT: _insert_rows,
        _UPDATE: _update_rows,
        _DELETE: _delete_rows,
        _DROP: _drop_table,
        _VIEW: _create_view,
        _DROP_VIEW: _drop_view,
    }
    for pattern, handler in handlers.items():
        if match := pattern.fullmatch(statement):
            handler(_resolve_target(tables, match), match)
            return None
    raise PermissionError(
        "A script may hold only queries, settings, temporary views, and CREATE TABLE ... AS, INSERT INTO, "
        "UPDATE, DELETE FROM or DROP TABLE on a stored table with an unqualified name."
    )


def _create_table(target: StoredTable, match: re.Match) -> None:
    if match["replace"] or not target.exists():
        target.replace(run_read_only_query(target.spark, match["body"]))
    elif not match["keep"]:
        raise FileExistsError(f"Table {match['name']} exists already.")


def _insert_rows(target: StoredTable, match: re.Match) -> None:
    """Execute an INSERT statement, filling columns omitted from its column list with null."""
    schema = target.read().schema
    columns = (
        [name.strip("`") for name in _split_top_level(match["columns"], ",")]
        if match["columns"]
        else schema.names
    )
    if unknown_columns := {name.lower() for name in columns} - {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"Cannot insert into unknown columns: {', '.join(sorted(unknown_columns))}."
        )
    target.append(
        run_read_only_query(target.spark, match["body"]).toDF(*columns).to(schema)
    )


def _update_rows(target: StoredTable, match: re.Match) -> None:
    set_clause, *where_parts = _split_top_level(match["body"], r"\bWHERE\b")
    condition = expr(" WHERE ".join(where_parts) if where_parts else "true")
    pairs = (
        assignment.split("=", 1) for assignment in _split_top_level(set_clause, ",")
    )
    assignments = {
        _split_top_level(column, r"\.")[-1].strip("`"): expr(value)
        for column, value in pairs
    }
    alias = match["alias"] or match["name"].strip("`")
    target.rewrite(lambda df: update_where(df.alias(alias), condition, assignments))


def _delete_rows(target: StoredTable, match: re.Match) -> None:
    condition = expr(match["body"] or "true")
    alias = match["alias"] or match["name"].strip("`")
    target.rewrite(lambda df: df.alias(alias).filter(fails(condition)))


def _drop_table(target: StoredTable, match: re.Match) -> None:
    if target.exists():
        target.drop()
    elif not match["optional"]:
        raise FileNotFoundError(f"There is no stored table {match['name']}.")


def _create_view(namesake: StoredTable, match: re.Match) -> None:
    if namesake.exists():
        raise FileExistsError(f"{match['name']} is a stored table.")
    namesake.spark.sql(match[0])


def _drop_view(namesake: StoredTable, match: re.Match) -> None:
    if (
        not namesake.spark.catalog.dropTempView(match["name"].strip("`"))
        and not match["optional"]
    ):
        raise LookupError(f"There is no temporary view {match['name']}.")


def _resolve_target(tables: SqlTables, match: re.Match) -> StoredTable:
    name = match["name"].strip("`").lower()
    if name in map(str.lower, tables.source_names):
        raise PermissionError(
            f"'{name}' is a source table, which scripts may only read."
        )
    stored_tables = tables.store.tables
    return stored_tables[
        next(
            (
                existing
                for existing in stored_tables.names()
                if existing.lower() == name
            ),
            name,
        )
    ]
