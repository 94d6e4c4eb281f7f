"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from contactloom.registry import expected_sql, named_queries
from contactloom.session import session_settings
from contactloom.sources import files
from contactloom.sources.stored import MAX_APPENDED_PARTS
from contactloom.streaming import intake, queries, totals
from contactloom.streaming.runtime import LAST_BATCH_KEY, Arrivals, stream_table
from tests.support import arrow_table, assert_matches_sql, assert_same_rows, values

SOURCE_TABLES = ("segments", "bot_sessions", "post_call", "claims", "volume_facts")
STREAMS = {
    name: query for name, query in named_queries().items() if name.startswith("stream_")
}
START = datetime(2025, 3, 10)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path, messy_dir) -> Path:
    input_dir = tmp_path / "inbox"
    for source in SOURCE_TABLES:
        (input_dir / source).mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{messy_dir}/skills.parquet"), input_dir / "skills.parquet"
    )
    return input_dir


def write_input_split(input_dir: Path, data_dir: str, split_index: int) -> None:
    for source in SOURCE_TABLES:
        table = pq.read_table(f"{data_dir}/{source}.parquet")
        shuffled_indices = random.Random(source).sample(
            range(table.num_rows), table.num_rows
        )
        pq.write_table(
            table.take(shuffled_indices[split_index::3]),
            input_dir / source / f"{split_index}.parquet",
        )


def write_input_rows(input_dir: Path, source: str, rows: list[dict]) -> None:
    pq.write_table(
        arrow_table(source, rows),
        input_dir / source / f"{len(list((input_dir / source).iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, messy_dir, inbox, store, name
):
    for split_index in range(3):
        write_input_split(inbox, messy_dir, split_index)
        result = STREAMS[name](spark, str(inbox), store)
    assert_matches_sql(result, expected_sql()[name], messy_dir)


@pytest.mark.parametrize("stored_before_stop", [False, True])
@pytest.mark.parametrize(
    "name", ["stream_contact_status", "stream_repeat_callers", "stream_segment_intake"]
)
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, messy_dir, inbox, store, monkeypatch, name, stored_before_stop
):
    original_create_text = files.create_text

    def fail_on_commit(session, path, text):
        if stored_before_stop or LAST_BATCH_KEY not in text:
            original_create_text(session, path, text)
        if LAST_BATCH_KEY in text:
            raise InterruptedError

    write_input_split(inbox, messy_dir, 0)
    STREAMS[name](spark, str(inbox), store)
    write_input_split(inbox, messy_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_on_commit)
        STREAMS[name](spark, str(inbox), store)
    write_input_split(inbox, messy_dir, 2)
    assert_matches_sql(
        STREAMS[name](spark, str(inbox), store), expected_sql()[name], messy_dir
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_is_empty_without_input_files(spark, inbox, store, name):
    assert STREAMS[name](spark, str(inbox), store).collect() == []


def test_late_row_merges_two_alerts(spark, inbox, store):
    def ingest_and_get_alerts(*hours: int) -> list[tuple]:
        start_times = [START + timedelta(hours=hour) for hour in hours]
        sessions = [
            {"conversation_id": str(start), "conversation_start_datetime": start}
            for start in start_times
        ]
        write_input_rows(inbox, "bot_sessions", sessions)
        alerts = values(
            queries.stream_repeat_callers(spark, str(inbox), store),
            "first_start",
            "conversations",
        )
        return [
            ((first_start - START) / timedelta(hours=1), conversations)
            for first_start, conversations in alerts
        ]

    assert ingest_and_get_alerts(0, 5, 10, 16, 17, 18) == [(0, 3), (16, 3)]
    assert ingest_and_get_alerts(13, 13) == [(0, 7)]
    assert ingest_and_get_alerts() == [(0, 7)]
    assert ingest_and_get_alerts(-1, 24) == [(-1, 8)]


def test_post_call_analysis_matches_late_arriving_session(spark, inbox, store):
    delays = [
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(hours=72),
        timedelta(hours=72, microseconds=1),
    ]
    write_input_rows(
        inbox, "post_call", [{"load_datetime": START + delay} for delay in delays]
    )
    assert values(queries.stream_bot_post_call_match(spark, str(inbox), store)) == []
    write_input_rows(
        inbox,
        "bot_sessions",
        [{"is_has_queue": 1, "conversation_start_datetime": START}],
    )
    matched = values(
        queries.stream_bot_post_call_match(spark, str(inbox), store), "load_datetime"
    )
    assert matched == [START + delay for delay in delays[1:3]]


def test_invalid_legs_are_quarantined_with_reason(spark, inbox, store):
    write_input_rows(
        inbox, "segments", [{}, {}, {"conversation_id": None}, {"held_time_second": -1}]
    )
    assert values(
        queries.stream_segment_intake(spark, str(inbox), store), "aht", "divisions"
    ) == [(60, [])]
    quarantine = store.rejected[intake.NAME].read()
    assert values(quarantine, "reason") == [
        "missing_conversation_id",
        "negative_held_time_second",
    ]


def test_small_micro_batches_are_compacted_without_rewriting_base(spark, inbox, store):
    def make_legs(*ids: int) -> list[dict]:
        return [
            {"conversation_id": str(uuid.uuid5(uuid.NAMESPACE_OID, str(i)))}
            for i in ids
        ]

    table = stream_table(store, intake.NAME)
    write_input_rows(inbox, "segments", make_legs(*range(20_000)))
    queries.stream_segment_intake(spark, str(inbox), store)
    [base_folder] = table.folders()

    for i in range(40):
        write_input_rows(inbox, "segments", make_legs(i, 20_000 + i, 20_001 + i))
    result = intake.segment_intake(
        Arrivals(spark, str(inbox), max_files_per_batch=1), store
    ).catch_up()
    assert table.version().notes[LAST_BATCH_KEY] == 40
    assert base_folder in table.folders() and len(table.folders()) <= MAX_APPENDED_PARTS
    assert_same_rows(result.select("conversation_id"), make_legs(*range(20_041)))


def test_running_stream_picks_up_new_files(spark, inbox, store):
    job = totals.daily_channel_volume(Arrivals(spark, str(inbox)), store)
    query = job.start(every="100 milliseconds")
    try:
        for expected in (1, 2):
            write_input_rows(inbox, "volume_facts", [{}])
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.read(), "total_registros") == [expected]
    finally:
        query.stop()
