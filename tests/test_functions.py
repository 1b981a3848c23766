"""Edge-case tests for column expressions. All input, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from channelmill.functions.columns import floor_div, total
from channelmill.functions.durations import strict_seconds, total_seconds
from channelmill.functions.json_lines import (
    normalize_values,
    parse_line,
    get_valid_object,
)
from channelmill.functions.text import (
    count_or_zero,
    is_bad_count,
    join_tags,
    tag_set,
    words,
)
from channelmill.functions.times import local_week_start, parse_time, utc_date, utc_week
from channelmill.sinks.run_log import format_log_line
from tests.builders import make_df
from tests.comparison import to_records, to_sorted_tuples


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"given {input_type}", zip(cases))
    results = [
        row["result"]
        for row in to_records(
            input_df.select(column_fn(F.col("given")).alias("result"))
        )
    ]
    assert dict(zip(cases, results)) == cases


def one_object(object_type: str, line):
    return get_valid_object(parse_line(line, object_type), line, object_type)


def test_parse_time_parses_supported_formats(spark):
    midnight = datetime(2023, 10, 25)
    cases = {
        "2023-10-25T00:00:00Z": midnight,
        "2023-10-25T09:00:00+09:00": midnight,
        "2023-10-24T19:30:00-04:30": midnight,
        "  2023-10-25 00:00:00 ": midnight,
        "2023-10-25T00:00:00.1234567Z": midnight.replace(microsecond=123456),
        "2023-10-25": midnight,
        "2023-10": datetime(2023, 10, 1),
        "2023": datetime(2023, 1, 1),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_maps(spark, parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    out_of_range = [
        "2023-02-30T00:00:00Z",
        "2023-13",
        "2023-10-25T25:00:00Z",
        "2023-10-25T00:00:00+25:00",
    ]
    unsupported = [
        None,
        "",
        "unknown",
        "24.12.2021",
        "1700000000000",
        "12:30:00",
        "now",
        "epoch",
        "20231",
        "2023\n",
    ]
    malformed_iso = [
        "0000-01-01T00:00:00Z",
        "+023-10-25T00:00:00Z",
        "yyyy-MM-ddTHH:mm:ssZ",
        "2023-10-25T00-00-00Z",
    ]
    assert_maps(
        spark, parse_time, dict.fromkeys(out_of_range + unsupported + malformed_iso)
    )


def test_dates_and_weeks_ignore_session_time_zone(spark):
    sunday_night = datetime(2025, 9, 7, 23, 59, 59, 999_999, UTC)
    monday = datetime(2025, 9, 8, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    assert_maps(
        spark,
        utc_date,
        {monday: date(2025, 9, 8), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_maps(
        spark,
        utc_week,
        {sunday_night: date(2025, 9, 1), monday: date(2025, 9, 8)},
        "timestamp",
    )
    assert_maps(
        spark,
        lambda ts: local_week_start(ts, "Asia/Tokyo"),
        {sunday_night: date(2025, 9, 8)},
        "timestamp",
    )


def test_total_seconds_parses_hours_minutes_and_seconds_at_any_position(spark):
    cases = {
        "PT4M13S": 253,
        "PT1H": 3_600,
        "PT1H2M3S": 3_723,
        "PT61M": 3_660,
        "P1DT2H3M": 7_380,
        "P1M": 60,
    }
    cases |= {"PT1.5S": 5, "1S2S": 1, f"PT{'9' * 18}H": None}
    cases |= dict.fromkeys(
        ["PT0S", "P0D", "", None, "1h2m", "P2W", f"PT{'9' * 20}S", "PT٣S"], 0
    )
    assert_maps(spark, total_seconds, cases)


def test_strict_seconds_accepts_only_well_formed_durations(spark):
    cases = {
        "PT4M13S": 253,
        "P1DT2H3M": 93_780,
        "P2W": 1_209_600,
        "PT1.5S": 1,
        "P0D": 0,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "P",
            "PT",
            "P1DT",
            "P1M",
            "P1Y",
            "P1W2D",
            "PT1S2M",
            "pt1s",
            "PT1S\n",
            "PT1.5M",
        ]
    )
    assert_maps(spark, strict_seconds, cases | {f"PT{'9' * 20}S": None})


def test_tags_are_joined_verbatim_and_split_into_normalized_set(spark):
    assert_maps(
        spark,
        join_tags,
        {None: "", (): "", ("a,b", None, " C"): "a,b, C"},
        "array<string>",
    )
    assert_maps(
        spark,
        tag_set,
        {None: None, " , ": [], " Rock ,rock,\tÉ,,j pop": ["rock", "\té", "j pop"]},
    )


def test_null_count_defaults_to_zero_and_malformed_count_is_flagged(spark):
    assert_maps(
        spark, count_or_zero, {None: 0, "1000": 1_000, "007": 7, "9" * 18: 10**18 - 1}
    )
    malformed = dict.fromkeys(["", "-1", "1.0", " 7", "7\n", "9" * 19, "٣"], True)
    assert_maps(spark, is_bad_count, {None: False, "0": False, **malformed})


def test_tokenization_strips_html_and_urls(spark):
    text = 'Great<br>SONG &amp; <a href="https://clips.example/x">歌</a> https://clips.example/y 2024'
    assert_maps(spark, words, {text: ["great", "song", "歌"], "🔥": []})


def test_line_must_be_exactly_one_json_object(spark):
    valid = {
        '{"n": 7}': {"n": 7},
        ' {"N": 7, "other": [1]} ': {"n": None},
        '{"n": "7"}': {"n": None},
    }
    invalid = [
        '{"n": 7',
        '{"n": 7} x',
        '{"n": 7}{"n": 8}',
        '{"n": 7},{"n": 8}',
        '[{"n": 7}]',
        "{'n': 7}",
        "null",
        "7",
    ]
    valid |= dict.fromkeys(
        ['{"x": {"k": 1, "k": 2}, "n": 1.0}', '{"n": ' + "9" * 1_500 + "}"], {"n": None}
    )
    cases = valid | dict.fromkeys(
        [*invalid, '{"n": 7}],"seal":0} x', '{"n": "7",}', '{"n": NaN}', '{"n": 007}']
    )
    cases |= dict.fromkeys(
        ['{"n": 7}],"items":[{"id": 2}', '{"n": 7}],"found":[{},{"n": 8}']
    )
    assert_maps(
        spark,
        partial(one_object, "struct<n bigint>"),
        cases | {'{"seal": [], "n": 7}': {"n": 7}},
    )


@pytest.mark.parametrize(
    "object_type", ["struct<n bigint, id string>", "map<string, string>"]
)
def test_validation_matches_strict_parser_on_truncated_and_concatenated_json(
    spark, object_type
):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(2)
    items = [*({"n": n} for n in range(20)), {"n": "x", "id": [{}]}, {"seal": "0"}]
    document = json.dumps(
        {"items": items, "found": items, "complaint": None, "more": items},
        separators=",:",
    )
    starts = [n for n, char in enumerate(document) if char in "{],"]
    ends = [n + 1 for n, char in enumerate(document) if char == "}"]

    def sample_fragment() -> str:
        start = rng.choice(starts)
        return document[
            start : rng.choice(
                [end for end in ends if end > start][: rng.choice([1, 3, 99])]
            )
        ]

    lines = {
        "".join(sample_fragment() for _ in range(rng.randint(1, 3)))
        for _ in range(6_000)
    }
    cases = {line: is_json_object(line) for line in lines}
    assert sum(cases.values()) > 20
    assert_maps(spark, lambda line: one_object(object_type, line).isNotNull(), cases)


def test_normalize_values_preserves_fields_types_and_validity(spark):
    def infer_field_types(text: str) -> dict | None:
        try:
            return {name: type(value) for name, value in json.loads(text).items()}
        except (ValueError, AttributeError):
            return None

    rng = random.Random(1)
    valid_line = json.dumps(
        {
            "a:": 'x":"y\\',
            "b": ["c:", ": 12"],
            "n": -120,
            "f": 10.5,
            "z": 0,
            "o": {"k": "é\n"},
        }
    )
    lines = [valid_line, json.dumps({"long": '"\n' * 50_000})]
    for _ in range(2_000):
        pos = rng.randrange(len(valid_line))
        lines.append(
            valid_line[:pos]
            + rng.choice(['"', "\\", "\t", "0", ":", ""])
            + valid_line[pos + rng.randrange(3) :]
        )
    normalized_by_line = dict(
        to_sorted_tuples(
            make_df(spark, "line string", zip(lines)).withColumn(
                "shape", normalize_values("line")
            )
        )
    )
    assert (
        normalized_by_line[valid_line]
        == '{"a:":"", "b": ["c:", ": 12"], "n":1, "f":1.5, "z": 0, "o": {"k":""}}'
    )
    assert [
        line
        for line, normalized in normalized_by_line.items()
        if infer_field_types(line) != infer_field_types(normalized)
    ] == []


def test_floor_div_rounds_down_across_bigint_range(spark):
    assert_maps(
        spark,
        lambda n: floor_div(n, 10),
        {19: 1, -1: -1, -10: -1, 2**63 - 1: (2**63 - 1) // 10},
        "bigint",
    )


def test_total_returns_zero_for_all_nulls_and_null_on_overflow(spark):
    counts_df = make_df(
        spark,
        "k string, n bigint",
        [("none", None), ("some", -1), ("some", None), *[("huge", 2**62)] * 2],
    )
    assert to_sorted_tuples(counts_df.groupBy("k").agg(total("n"))) == [
        ("huge", None),
        ("none", 0),
        ("some", -1),
    ]


def test_format_log_line_keeps_null_common_fields_and_drops_null_extras(spark):
    input_df = make_df(
        spark,
        "message string, cause string",
        [(None, 'a "}" and\na break'), ("done", None)],
    )
    lines_df = input_df.select(
        format_log_line({"message": F.col("message")}, {"cause": F.col("cause")}).alias(
            "line"
        )
    )
    assert [json.loads(row["line"]) for row in to_records(lines_df)] == [
        {"message": None, "cause": 'a "}" and\na break'},
        {"message": "done"},
    ]
