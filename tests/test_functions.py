import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from contactloom.functions import aggregates, table_ids, text, times
from contactloom.functions.conditions import fails, first_match
from tests.support import make_dataframe, records, values


def evaluate(spark, column_fn, inputs: list, data_type: str = "string") -> list:
    df = make_dataframe(
        spark, list(enumerate(inputs)), f"position int, value {data_type}"
    )
    return [
        result for _, result in values(df.select("position", column_fn(col("value"))))
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = [
        "\t a b\N{NO-BREAK SPACE}\n",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert evaluate(spark, text.strip, padded) == [
        "a b",
        "",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_tags_preserve_order_and_duplicates(spark):
    assert evaluate(spark, text.parse_tags, [" a, ,b,a ", "", None]) == [
        ["a", "b", "a"],
        [],
        [],
    ]
    assert evaluate(
        spark, text.format_tags, [["a", None, "a"], [], None], "array<string>"
    ) == ["a, a", "", ""]


def test_piece_treats_delimiter_as_literal(spark):
    assert evaluate(
        spark, lambda v: text.piece(v, ".", 1), ["a.b.c", "a.", "abc", None]
    ) == ["b", "", None, None]


def test_abbreviate_counts_code_points(spark):
    truncated = evaluate(
        spark, lambda v: text.abbreviate(v, 3), ["🔥🔥🔥", "🔥🔥🔥🔥", "", None]
    )
    assert truncated == ["🔥🔥🔥", "🔥🔥🔥...", "", None]


def test_json_text_round_trips(spark):
    nested = [[{"a": 'sí "🔥"\n' * 5000, "b": None}, None], [], None]
    serialized = evaluate(
        spark, text.json_text, nested, "array<struct<a:string,b:int>>"
    )
    assert [
        None if json_str is None else json.loads(json_str) for json_str in serialized
    ] == nested


def test_words_strips_accents_and_skips_alphanumeric_codes(spark):
    assert evaluate(spark, text.words, ["NÃO chegó_ya ref b6b86d!", None]) == [
        ["nao", "chego", "ya", "ref"],
        [],
    ]


def test_null_condition_is_treated_as_false(spark):
    assert evaluate(spark, fails, [True, False, None], "boolean") == [False, True, True]
    assert evaluate(
        spark, lambda v: first_match([(v, "yes")], "no"), [True, None], "boolean"
    ) == ["yes", "no"]


def test_table_id_validation_and_extraction(spark):
    names = ["`p.d.t`", "p.d", "p..t", "p.d.t.", "p.`.t", None]
    assert evaluate(spark, table_ids.is_table_id, names) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
    table_refs = evaluate(
        spark, table_ids.mentioned_tables, ["`a.b.c`x.y.z` `n` `a-1.b_2.c` `á.b.c`"]
    )
    assert table_refs == [["a.b.c", "a-1.b_2.c"]]


def test_calendar_ranges_are_half_open(spark):
    timestamps = [
        datetime(2025, 11, 30, 23, 59, 59, 999999),
        datetime(2025, 12, 1),
        datetime(2026, 1, 1),
        None,
    ]
    in_december = evaluate(
        spark, lambda v: times.in_month(v, 2025, 12), timestamps, "timestamp_ntz"
    )
    assert in_december == [False, True, False, None]
    assert evaluate(
        spark, lambda v: times.in_years(v, [2024, 2026]), timestamps, "timestamp_ntz"
    )[1:3] == [False, True]
    assert values(
        times.build_date_spine(spark, date(2024, 2, 28), date(2024, 3, 1))
    ) == [date(2024, 2, 28), date(2024, 2, 29)]


def test_wall_clock_differences_ignore_daylight_saving(spark):
    dst_gap_timestamp = datetime(2024, 9, 8, 0, 30, 0, 900000)
    df = make_dataframe(
        spark,
        [(dst_gap_timestamp, datetime(2024, 9, 8, 1, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    durations_df = df.select(
        times.seconds_between(df.a, df.b), times.hours_between(df.a, df.b)
    )
    assert values(durations_df) == [(3600, pytest.approx(3599.1 / 3600))]


def test_aggregates_handle_nulls_and_ties(spark):
    rows = [("n", None, None), ("a", 1, None), ("b", 1, None), (None, 2, None)]
    df = make_dataframe(spark, rows, "v string, t int, w double")
    result_df = df.agg(
        aggregates.min_non_null("v").alias("any"),
        aggregates.first_by("v", "t").alias("first"),
        aggregates.last_by("v", "t").alias("last"),
        aggregates.latest_non_null("v", "t").alias("known"),
        aggregates.sorted_set("v").alias("set"),
        aggregates.sorted_set_or_null("w").alias("no_set"),
        aggregates.weighted_count("w").alias("weight"),
    )
    expected = {
        "any": "a",
        "first": "n",
        "last": None,
        "known": "b",
        "set": list("abn"),
        "no_set": None,
        "weight": 4,
    }
    assert records(result_df) == [expected]
