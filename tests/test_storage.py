from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, input_file_name

from contactloom.audits.queries import PROFILED_TABLES, profile_sources
from contactloom.jobs import build
from contactloom.jobs.exports import (
    export_contact_trail,
    export_flat,
    export_with_safe_casts,
)
from contactloom.operators.queries import sample_table
from contactloom.operators.tables import update_where
from contactloom.plans import joins
from contactloom.plans.staging import stage, temporary_staging
from contactloom.rules import CLOSING_RULES
from contactloom.session import CHECKPOINT_DIR, scratch_folder, session_settings
from contactloom.sources import files, stored
from contactloom.sources.tables import SourceError, Sources
from tests.support import arrow_table, make_dataframe, records, source_rows, values


def test_source_error_names_missing_table_or_column(spark, tmp_path):
    pq.write_table(
        arrow_table("claims", [{}]).drop_columns("tag_list"),
        tmp_path / "claims.parquet",
    )
    sources = Sources(spark, str(tmp_path))
    with pytest.raises(SourceError, match="'segments' was not found"):
        sources["segments"]
    with pytest.raises(SourceError, match="'claims' lacks these columns: tag_list"):
        sources["claims"]


def test_catalog_source_is_cast_to_declared_schema(spark):
    spark.sql("CREATE DATABASE lake")
    spark.sql("SELECT 7 AS SAGG, 'cl' AS Country, 1 AS extra").write.saveAsTable(
        "lake.queue_country"
    )
    sources = Sources(spark, "catalog:lake")
    assert sources.names() == ["queue_country"]
    assert records(sources["queue_country"]) == [{"sagg": "7", "country": "cl"}]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    assert first != second
    assert first.startswith(
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_temporary_staging_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(2), "lasting")
    with temporary_staging(spark):
        temp_files = stage(outer_df, "passing").inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert values(outer_df) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.tables["numbers"]
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    assert values(table.read()) == [0, 1, 2]


def test_rewrite_preserves_snapshot_for_existing_reader(spark, store):
    table = store.tables["numbers"]
    table.replace(spark.range(3))
    snapshot_df, [old_folder] = table.read(), table.folders()
    table.rewrite(lambda df: df.selectExpr("id * 2 AS doubled"))
    assert (values(snapshot_df), values(table.read())) == ([0, 1, 2], [0, 2, 4])
    assert table.superseded_folders() == [old_folder]


def test_partitions_are_replaced_and_dropped_independently(spark, store):
    table = store.tables["letters"]
    partition_col = col("part")
    table.replace(
        make_dataframe(spark, [("a b", 1), ("b/c", 1), ("d", 1)], "part string, n int"),
        partition_col,
    )
    unchanged_partition = table.version().parts["a b"]
    table.replace_parts(
        make_dataframe(spark, [("b/c", 2)], "part string, n int"),
        partition_col,
        stale=["d"],
    )
    assert values(table.read()) == [("a b", 1), ("b/c", 2)]
    assert table.version().parts["a b"] == unchanged_partition
    assert values(table.read_parts([])) == []
    assert len(table.superseded_folders()) == 2 and not set(
        table.superseded_folders()
    ) & set(table.folders())


@pytest.mark.parametrize("name", ["../tables/x", "..", "casos del año *", "_x"])
def test_table_name_cannot_escape_namespace(spark, store, name):
    store.results[name].replace(spark.range(1))
    assert store.results.names() == [name]
    assert [path.name for path in Path(store.root).iterdir()] == ["results"]
    assert values(store.results[name].read()) == [0]


def test_upserts_replace_all_rows_per_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    table, expected = store.tables["keyed"], []
    steps = [
        (["a", None, "b", "b"], []),
        ([None, None, "b"], ["a"]),
        (["b"], ["b"]),
        (["a"], [None]),
        ([], []),
    ]
    for step, (upsert_keys, delete_keys) in enumerate(steps):
        rows = [(key, step) for key in upsert_keys]
        deletes_df = make_dataframe(spark, list(zip(delete_keys)), "key string")
        table.upsert(
            make_dataframe(spark, rows, "key string, step int"),
            ["key"],
            retire=deletes_df,
            notes={"step": step},
        )
        expected = [
            row for row in expected if row[0] not in upsert_keys + delete_keys
        ] + rows
        assert sorted(values(table.read()), key=str) == sorted(expected, key=str)
        assert len(table.version().upserts) <= 2

    with pytest.raises(ValueError, match="Compact it first"):
        table.folders()
    table.compact()
    assert sorted(values(spark.read.parquet(*table.folders())), key=str) == sorted(
        expected, key=str
    )
    assert table.version().notes == {"step": 4}


def test_small_upserts_do_not_rewrite_large_base(spark, store):
    table = store.tables["keyed"]
    table.upsert(spark.range(200_000).selectExpr("id", "xxhash64(id) AS step"), ["id"])
    base_parts = table.version().parts
    for step in range(40):
        table.upsert(
            spark.range(step, step + 2, numPartitions=1).selectExpr(
                "id", f"{step}L AS step"
            ),
            ["id"],
        )
        assert len(table.version().upserts) <= stored.MAX_PENDING_UPSERTS
    assert table.version().parts == base_parts and table.row_count() == 200_000
    assert values(table.read().filter("id <= 40")) == [
        (id, min(id, 39)) for id in range(41)
    ]


def test_upserts_above_broadcast_threshold_shuffle_only_candidate_rows(
    spark, store, monkeypatch
):
    def make_batch(step: int):
        return spark.range(0, 20_000, step).selectExpr(
            "nullif(id div 2, 0) AS key", f"{step} AS step"
        )

    def join_spy(left, *args):
        left_row_counts.append(left.count())
        return original_join(left, *args)

    table = store.tables["keyed"]
    left_row_counts = []
    original_join = joins.join_null_safe
    table.upsert(make_batch(1), ["key"])
    table.upsert(make_batch(20), ["key"])
    expected = values(table.read())
    assert len(expected) == 19_000

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "FILTER_WORDS", 128)
    monkeypatch.setattr(joins, "join_null_safe", join_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(table.read()) == expected
    # A Bloom filter this small produces false positives, which the exact join must retain.
    assert 2000 < sum(left_row_counts) < 4000


def test_small_appends_are_compacted_per_month_without_rewriting_large_parts(
    spark, store
):
    def make_batch(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", "make_date(2025, 1 + id % 2, 5) AS day"
        )

    table = store.tables["monthly"]
    table.create(make_batch(0, 0).schema, months_of="day")
    table.append(make_batch(0, 100_000))
    large_parts = table.version().parts
    for start in range(100_000, 100_040, 2):
        table.append(make_batch(start, start + 2))
        assert len(table.folders()) <= 2 * stored.MAX_APPENDED_PARTS
    assert large_parts.items() <= table.version().parts.items()
    february_df = table.read_months(["2025-02-01"])
    assert values(february_df, "id") == list(range(1, 100_040, 2))
    assert len(february_df.inputFiles()) <= stored.MAX_APPENDED_PARTS


def test_merge_on_read_applies_only_to_months_affected_by_upsert(spark, store):
    table = store.tables["monthly"]
    schema = "key string, day date"
    days = [None, date(2025, 1, 5), date(2025, 2, 5)]
    table.publish(
        table.draft_by_month(
            make_dataframe(spark, list(zip("abc", days)), schema), "day"
        )
    )
    table.upsert(
        make_dataframe(spark, [("b", days[2])], schema), ["key"], months=["2025-01-01"]
    )
    assert table.version().untouched == ["2025-02-01", "undated"]
    for _ in ("pending", "compacted"):
        actual = [
            values(table.read_months([month]), "key")
            for month in ("undated", "2025-01-01", "2025-02-01")
        ]
        assert actual == [["a"], [], ["b", "c"]]
        table.compact()


def test_rebuild_writes_month_partitions_without_shuffle(
    spark, empty_dir, store, monkeypatch
):
    df = spark.range(0, 300, numPartitions=3).selectExpr(
        "id", "make_date(2025, 1 + id % 2, 5) AS call_date"
    )
    monkeypatch.setattr(build, "build_interactions", lambda *_: df)
    table = build.rebuild(Sources(spark, empty_dir), store, CLOSING_RULES)
    assert values(table.read_months(["2025-02-01"]), "id") == list(range(1, 300, 2))
    tasks_by_file = (
        table.read()
        .groupBy(input_file_name())
        .agg(expr("collect_set(id div 100) AS tasks"))
    )
    assert values(tasks_by_file, "tasks") == [[0], [0], [1], [1], [2], [2]]


def test_safe_cast_export_nulls_and_reports_invalid_values(spark, store):
    texts = [" 007\t", "-1", "", "12.5", "1e3", "9" * 19, None]
    df = make_dataframe(
        spark,
        [(text, date(2025, 1, 2) if text == "" else None) for text in texts],
        "n string, d date",
    )
    target = store.tables["flat"]
    assert export_with_safe_casts(df, target, {"d": "BOOL", "n": "int64"}) == (
        7,
        {"d": 1, "n": 4},
    )
    actual = values(target.read(), "n", "failed_values.original_text")
    failed_values = [[], ["", "2025-01-02"], ["12.5"], ["1e3"], ["9" * 19]]
    assert actual == [
        *((None, originals) for originals in failed_values),
        (-1, []),
        (7, []),
    ]
    assert export_with_safe_casts(df, target, {}) == (7, {})


def test_update_where_skips_null_conditions_and_uses_original_values(spark):
    df = make_dataframe(
        spark, [(1, 2, True), (3, 4, False), (5, 6, None)], "a int, b int, swap boolean"
    )
    swapped_df = update_where(df, df.swap, {"A": df.b, "b": df.a})
    assert values(swapped_df, "a", "b") == [(2, 1), (3, 4), (5, 6)]


def test_flat_export_maps_types_and_serializes_arrays_as_strings(spark, store):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 6, tzinfo=UTC)
    schema = "`a.b` array<int>, n int, d date, t timestamp, f int"
    df = make_dataframe(
        spark, [([1, None], -7, date(2025, 1, 2), timestamp, 1)], schema
    )
    column_types = {
        "a.b": "INTEGER",
        "n": "NUMERIC",
        "d": "datetime",
        "t": "TIMESTAMP",
        "f": "Bool",
    }
    assert export_flat(df, store.tables["flat"], column_types) == 1
    expected = (
        "[1,null]",
        "-7",
        datetime(2025, 1, 2),
        timestamp.replace(tzinfo=None),
        True,
    )
    assert values(store.tables["flat"].read()) == [expected]
    with pytest.raises(ValueError, match="unknown columns: other"):
        export_flat(df, store.tables["flat"], {"other": "STRING"})


def test_contact_trail_file_names_sort_in_row_number_order(spark, messy_dir, store):
    folder = export_contact_trail(Sources(spark, messy_dir), store.tables["trail"])
    part_files = sorted(Path(folder).glob("*.parquet"))
    row_numbers = [
        row_no
        for path in part_files
        for row_no in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(part_files) > 1
    assert row_numbers == list(range(1, store.tables["trail"].row_count() + 1))


def test_sample_table_returns_1000_source_rows(spark, tiny_dir):
    sample = records(sample_table(spark, tiny_dir))
    source = source_rows(tiny_dir, "bot_sessions")
    assert len(sample) == 1000 and all(row in source for row in sample)


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_profile_counts_rows_and_nulls(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = profile_sources(spark, data_dir)
    expected = []
    for name in PROFILED_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for position, column in enumerate(table.column_names, start=1):
            expected.append(
                (name, position, column, table.num_rows, table[column].null_count)
            )
    assert values(profile.drop("type_name", "mode")) == sorted(expected)
    assert set(values(profile, "column_name", "type_name", "mode")) >= {
        ("schema_json", "RECORD", "REPEATED"),
        ("tags", "STRING", "REPEATED"),
        ("created_at", "TIMESTAMP", "NULLABLE"),
        ("created_dt", "DATETIME", "NULLABLE"),
        ("call_date", "DATE", "NULLABLE"),
        ("factor", "FLOAT", "NULLABLE"),
        ("id", "INTEGER", "NULLABLE"),
    }
