from datetime import date, timedelta

import pytest

from contactloom.cli import main
from tests.support import values


@pytest.fixture
def run(spark, tiny_dir, store, capsys):
    """Provide a helper that runs a CLI command, checks its exit code and returns its output."""

    def run_command(
        *args: str, data_dir: str = tiny_dir, use_store: bool = True, exit_code: int = 0
    ) -> str:
        assert (
            main(
                [
                    *args,
                    "--input",
                    data_dir,
                    *(["--store", store.root] if use_store else []),
                ]
            )
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


def test_build_defaults_to_v1_through_yesterday(run, make_dir, store):
    days = [date.today() - timedelta(2), date.today() + timedelta(2)]
    data_dir = make_dir(
        segments=[
            {"conversation_id": str(day), "conversation_date": day} for day in days
        ]
    )
    for _ in range(2):
        assert "1 rows are stored" in run("build-interactions", data_dir=data_dir)
    run(
        "build-interactions",
        "--variant",
        "v2",
        "--run-date",
        str(days[1] + timedelta(1)),
        data_dir=data_dir,
    )
    assert values(store.tables["interactions_v1"].read(), "call_date") == days[:1]
    assert values(store.tables["interactions_v2"].read(), "call_date") == days


def test_null_id_can_be_declared_a_placeholder(run, make_dir):
    data_dir = make_dir(
        segments=[{"conversation_id": None, "queue_name": queue} for queue in "AB"]
    )
    assert "2 rows are stored" in run(
        "refresh-interactions", "--placeholder-id", data_dir=data_dir
    )
    assert "removed" in run(
        "restate-interactions", "--placeholder-id", data_dir=make_dir()
    )


def test_errors_are_reported_with_nonzero_exit_code(run, tmp_path):
    assert "was not found" in run(
        "build-interactions", data_dir=str(tmp_path), exit_code=1
    )
    assert "absent.sql" in run("run-script", str(tmp_path / "absent.sql"), exit_code=1)
    assert "PARSE_SYNTAX_ERROR" in run("run-sql", "SELEC 1", exit_code=1)
    assert "No query is saved" in run("run-saved-query", "absent", exit_code=1)


def test_volume_report_shows_top_ten_channels(run, make_dir):
    data_dir = make_dir(
        volume_facts=[
            {"canal": f"channel-{n:02d}", "factor": float(n)} for n in range(12)
        ]
    )
    output = run("channel-volume", "--year", "2025", data_dir=data_dir, use_store=False)
    assert (
        output.count("channel-") == 10
        and "channel-11" in output
        and "channel-01" not in output
    )


def test_load_check_accepts_any_table(run, make_dir):
    data_dir = make_dir(volume_facts=[{}, {"call_date": None}])
    args = "load-check --table volume_facts --time-column call_date --year 2025 --month 3".split()
    assert "|2|1|" in run(*args, data_dir=data_dir, use_store=False).replace(" ", "")


def test_script_prints_rows_only_for_select(run, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text("CREATE TABLE t AS SELECT 'stored' AS word")
    assert "|" not in run("run-script", str(script))
    script.write_text("SELECT * FROM t")
    assert "|stored|" in run("run-script", str(script))


def test_merged_loads_are_deduplicated_in_sql_and_compacted_parquet(
    run, spark, make_dir, store, capsys
):
    data_dir = make_dir(post_call=[{}])
    for _ in range(2):
        run("merge-post-call", "post_call", data_dir=data_dir)
    assert "\n1 rows are stored" in run("run-sql", "SELECT * FROM post_call_current")
    assert main(["compact-table", "post_call_current", "--store", store.root]) == 0
    assert spark.read.parquet(capsys.readouterr().out.splitlines()[-1]).count() == 1


def test_short_name_must_be_unique(run):
    args = "register-table claims --remote-name p.d.claims --short-name cases --tag a".split()
    assert "Registered 'cases'" in run(*args)
    assert "taken" in run(*args, exit_code=1)
    run("edit-table", "cases", "--short-name", "renamed")
    assert "No table is registered" in run("delete-table", "cases", exit_code=1)
    run("delete-table", "renamed")


@pytest.mark.parametrize(
    "arguments, printed",
    [
        (
            ["run-sql", "SELECT * FROM `a.b.c` LIMIT 3", "--alias", "a.b.c=skills"],
            "3 rows are stored",
        ),
        (
            [
                "copy-table",
                "table_metadata",
                "--target",
                "flat",
                "--declare",
                "id=STRING",
            ],
            "40 rows are stored",
        ),
        (
            [
                "copy-table",
                "claims",
                "--target",
                "flat",
                "--declare",
                "tag_list=DATE",
                "--lenient",
            ],
            "did not fit",
        ),
        (
            [
                "register-table",
                "claims",
                "--remote-name",
                "p.d.t",
                "--short-name",
                "cases",
                "--dry-run",
            ],
            "Tabla «cases»",
        ),
        (["apply-table-changes"], "rejected_for"),
        (["replay-query-changes"], "rejected_for"),
        (["repair-copy"], "copy_rows_after"),
        (["stream", "channel-volume"], "volumen_total"),
        (
            ["query", "ticket_daily_backlog", "--run-date", "2024-01-11"],
            "10 rows are stored",
        ),
    ],
)
def test_command_prints_expected_output(run, arguments, printed):
    assert printed in run(*arguments)
