"""The command line: ``python -m contactloom COMMAND``. Any error ends it with status 1."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from contactloom.catalog.changes import QUERIES, decide_as_batch
from contactloom.catalog.replay import decide_in_order
from contactloom.catalog.stored import Registration, StoredCatalog, TableCatalog
from contactloom.jobs import build, exports, loads, results
from contactloom.jobs.script import run_script_file
from contactloom.jobs.views import SqlTables
from contactloom.operators.interactions import Variant
from contactloom.operators.tables import (
    PREVIEW_ROWS,
    count_loaded_rows,
    profile_columns,
)
from contactloom.plans.staging import temporary_staging
from contactloom.registry import named_queries
from contactloom.reports.volume import yearly_channel_volume
from contactloom.rules import Rules
from contactloom.session import create_session
from contactloom.sources.stored import Store, StoredTable
from contactloom.sources.tables import Sources, conform_to_schema
from contactloom.streaming import bursts, entities, feedback, intake, totals
from contactloom.streaming.runtime import Arrivals

log = logging.getLogger(__name__)

MAX_DISPLAYED_CHANNELS = 10
STREAMS = {
    "channel-volume": totals.daily_channel_volume,
    "bot-containment": totals.sliding_containment,
    "segment-intake": intake.segment_intake,
    "escalation-feedback": feedback.escalation_feedback,
    "ticket-state": entities.ticket_state,
    "contact-status": entities.contact_status,
    "repeat-callers": bursts.repeat_callers,
}


def _build_rules(options: Namespace) -> Rules:
    return Rules(options.run_date, placeholder_ids=tuple(options.placeholder_id))


def _show(rows: DataFrame, limit: int = 2 * PREVIEW_ROWS) -> None:
    rows.show(limit, truncate=60)


def _report_table(table: StoredTable) -> None:
    print(f"{table.row_count()} rows are stored in {table.path}")


def _report_result(result: results.StoredResult) -> None:
    _show(
        result.preview()
        .orderBy("preview", "row_no")
        .select("preview", "row_no", "record.*")
    )
    print(f"{result.total_records} rows are stored in {result.table.path}")


def _report_changes(catalog: StoredCatalog) -> None:
    _report_table(catalog.table)
    _show(
        catalog.rejected.read()
        .groupBy("reason")
        .count()
        .orderBy("reason")
        .toDF("rejected_for", "requests")
    )


def build_interactions(sources: Sources, store: Store, options: Namespace) -> None:
    """Rebuild the interaction table from the full history."""
    _report_table(build.rebuild(sources, store, _build_rules(options), options.variant))


def refresh_interactions(sources: Sources, store: Store, options: Namespace) -> None:
    """Merge new, late, corrected and withdrawn source rows into the stored interaction table."""
    _report_table(build.refresh(sources, store, _build_rules(options), options.variant))


def restate_interactions(sources: Sources, store: Store, options: Namespace) -> None:
    """Refresh the interaction table, store the list of ids that this changes, and count them by month."""
    changed = build.restate(sources, store, _build_rules(options), options.variant)
    months = changed.selectExpr(
        "explode_outer(months) AS month", "change_kind"
    ).groupBy("month", "change_kind")
    _show(months.count().orderBy("month", "change_kind"))
    _report_table(build.restatements_table(store, options.variant))


def channel_volume(sources: Sources, store: Store, options: Namespace) -> None:
    """Show a year's contacts and weighted volume for the ten largest channels."""
    volumes = yearly_channel_volume(
        conform_to_schema(sources.scan(options.table), "volume_facts"), options.year
    )
    _show(
        volumes.orderBy(volumes.volumen_total.desc(), "canal").limit(
            MAX_DISPLAYED_CHANNELS
        )
    )


def load_check(sources: Sources, store: Store, options: Namespace) -> None:
    """Show a table's rows in all and in one month."""
    _show(
        count_loaded_rows(
            sources.scan(options.table),
            options.time_column,
            options.year,
            options.month,
        )
    )


def profile_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Show a table's columns with their warehouse types and null counts."""
    rows = sources.scan(options.table)
    _show(profile_columns(rows), len(rows.columns))


def run_script(sources: Sources, store: Store, options: Namespace) -> None:
    """Run a file of SQL statements in order. Each SELECT is stored whole, and its first and last rows shown."""
    run_script_file(
        SqlTables(sources, store, dict(options.alias)), options.file, _report_result
    )


def run_sql(sources: Sources, store: Store, options: Namespace) -> None:
    """Store the result of a query, and show its first and last rows."""
    _report_result(
        results.store_query(
            SqlTables(sources, store, dict(options.alias)), options.sql, options.target
        )
    )


def run_saved_query(sources: Sources, store: Store, options: Namespace) -> None:
    """Store the result of a saved query as result_NAME, and show its first and last rows."""
    saved = StoredCatalog(store, QUERIES, sources["saved_queries"]).entries()
    _report_result(
        results.store_saved_query(
            SqlTables(sources, store, dict(options.alias)), saved, options.name
        )
    )


def register_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Store a typed sample of a table, and add the table to the catalog."""
    details = (
        options.remote_name,
        options.short_name,
        options.description,
        options.tag,
    )
    request = Registration(sources.scan(options.table), *details, source=options.table)
    if options.dry_run:
        print(
            *(" ".join(column.values()) for column in request.outline()["schema_json"]),
            sep="\n",
        )
        print(request.suggested_description())
        return
    outcome = TableCatalog(store, sources["table_metadata"]).register([request]).first()
    if outcome.status != "success":
        raise ValueError(
            "The short name is empty or taken, or the remote name is not project.dataset.table."
        )
    print(
        f"Registered '{options.short_name}' with a sample of {outcome.rows_ingested} rows"
    )


def edit_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Change a registered table's short name, description or tags."""
    catalog = TableCatalog(store, sources["table_metadata"])
    catalog.edit(options.name, options.short_name, options.description, options.tag)


def delete_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Remove a table and its sample from the catalog."""
    TableCatalog(store, sources["table_metadata"]).delete(options.name)


def apply_table_changes(sources: Sources, store: Store, options: Namespace) -> None:
    """Merge the pending registrations, edits and removals into the table catalog, as one batch."""
    catalog = TableCatalog(store, sources["table_metadata"])
    catalog.apply(sources["table_changes"], decide_as_batch)
    _report_changes(catalog)


def replay_query_changes(sources: Sources, store: Store, options: Namespace) -> None:
    """Apply the pending saves, edits and deletions to the saved queries, in order."""
    catalog = StoredCatalog(store, QUERIES, sources["saved_queries"])
    catalog.apply(sources["query_changes"], decide_in_order)
    _report_changes(catalog)


def copy_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Store a flat copy of a table, with nested values as JSON and declared columns in their storage types."""
    rows = sources.scan(options.table)
    target = store.tables[options.target]
    declared = dict(options.declare)
    if options.lenient:
        stored, failures = exports.export_with_safe_casts(rows, target, declared)
        print(
            *(
                f"{failed} values of {column} did not fit"
                for column, failed in failures.items()
            ),
            sep="\n",
        )
    else:
        stored = exports.export_flat(rows, target, declared)
    print(f"{stored} rows are stored in {target.folders()[0]}")


def merge_post_call(sources: Sources, store: Store, options: Namespace) -> None:
    """Upsert one post-call load into the table of current categories."""
    loads.merge_post_call_load(
        conform_to_schema(sources.scan(options.table), "post_call"),
        options.table,
        store,
    )
    _report_table(loads.current_categories_table(store))


def repair_copy(sources: Sources, store: Store, options: Namespace) -> None:
    """Reload the months in which a stored copy's row count differs from its source's."""
    report = loads.repair_copy(
        sources.scan(options.table),
        store.tables[f"{options.table}_copy"],
        options.time_column,
    )
    _show(report.orderBy("month_start"))


def compact_table(sources: Sources, store: Store, options: Namespace) -> None:
    """Fold a stored table's pending upserts into plain Parquet, and list its folders for other tools."""
    table = store.tables[options.table]
    table.compact()
    _report_table(table)
    print(*table.folders(), sep="\n")


def stream(sources: Sources, store: Store, options: Namespace) -> None:
    """Take in the files that have arrived since the last run, or keep doing so at an interval."""
    job = STREAMS[options.name](Arrivals(sources.spark, sources.location), store)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        _show(job.catch_up())


def query(sources: Sources, store: Store, options: Namespace) -> None:
    """Run a named query, store its result under that name, and show the first rows."""
    function = named_queries()[options.name]
    offered = {"rules": _build_rules(options), "store": store}
    arguments = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(function).parameters
    }
    result = store.results[options.name]
    result.replace(function(sources.spark, sources.location, **arguments))
    _show(result.read(), PREVIEW_ROWS)
    _report_table(result)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' has no '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="contactloom", description="Contact-center analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, reads: bool = True, stores: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, input=None, store=None)
        if reads:
            added.add_argument(
                "--input",
                required=True,
                help="folder of Parquet tables, or catalog:DATABASE",
            )
        if stores:
            added.add_argument(
                "--store", required=True, help="folder that holds the output"
            )
        added.add_argument(
            "--verbose", action="store_true", help="show the traceback of an error"
        )
        return added

    def with_rules(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        text = "the window ends the day before this one (default: today)"
        added.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today(), help=text
        )
        text = "give each leg with this conversation id a row of its own; without a value, each leg without an id"
        added.add_argument(
            "--placeholder-id",
            nargs="?",
            action="append",
            default=[],
            metavar="ID",
            help=text,
        )
        return added

    def with_aliases(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        text = "let SQL read a source table under another name"
        added.add_argument(
            "--alias",
            type=_pair,
            action="append",
            default=[],
            metavar="NAME=TABLE",
            help=text,
        )
        return added

    for run in (build_interactions, refresh_interactions, restate_interactions):
        with_rules(command(run)).add_argument(
            "--variant", type=Variant, choices=list(Variant), default=Variant.V1
        )

    added = command(channel_volume, stores=False)
    added.add_argument("--table", default="volume_facts")
    added.add_argument("--year", type=int, required=True)

    added = command(load_check, stores=False)
    added.add_argument("--table", default="bot_sessions")
    added.add_argument("--time-column", default="conversation_start_datetime")
    added.add_argument("--year", type=int, required=True)
    added.add_argument("--month", type=int, required=True)

    command(profile_table, stores=False).add_argument("table")
    with_aliases(command(run_script)).add_argument(
        "file", help="UTF-8 file of statements separated by ';'"
    )

    added = with_aliases(command(run_sql))
    added.add_argument("sql")
    added.add_argument(
        "--target", default="query_result_1", help="name of the result table"
    )

    with_aliases(command(run_saved_query)).add_argument("name")

    added = command(register_table)
    added.add_argument("table")
    added.add_argument("--remote-name", required=True, metavar="PROJECT.DATASET.TABLE")
    added.add_argument("--short-name", required=True)
    added.add_argument(
        "--description", help="default: one drafted from the names and columns"
    )
    added.add_argument("--tag", action="append", default=[])
    added.add_argument(
        "--dry-run",
        action="store_true",
        help="only show the columns and the drafted description",
    )

    added = command(edit_table)
    added.add_argument("name", help="its present short name")
    added.add_argument("--short-name")
    added.add_argument("--description")
    added.add_argument("--tag", action="append", help="replaces all its tags")

    command(delete_table).add_argument("name", help="its short name")
    command(apply_table_changes)
    command(replay_query_changes)

    added = command(copy_table)
    added.add_argument("table")
    added.add_argument("--target", required=True, help="name of the stored copy")
    added.add_argument(
        "--declare", type=_pair, action="append", default=[], metavar="COLUMN=TYPE"
    )
    added.add_argument(
        "--lenient",
        action="store_true",
        help="store null for a value that does not fit, and list it",
    )

    command(merge_post_call).add_argument("table", help="the table that holds the load")

    added = command(repair_copy)
    added.add_argument("--table", default="bot_sessions")
    added.add_argument("--time-column", default="conversation_start_datetime")

    command(compact_table, reads=False).add_argument("table")

    added = command(stream)
    added.add_argument("name", choices=STREAMS)
    added.add_argument("--every", metavar="INTERVAL", help='for example "5 minutes"')

    with_rules(command(query)).add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    try:
        spark = SparkSession.getActiveSession() or create_session()
        sources = options.input and Sources(spark, options.input)
        store = options.store and Store(spark, options.store)
        with temporary_staging(spark):
            options.run(sources, store, options)
    except Exception as error:
        log.debug("The command failed", exc_info=True)
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0
