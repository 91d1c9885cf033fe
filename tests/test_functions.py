"""Test column expressions on synthetic values. Malformed inputs are intentional."""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventimpact.functions import clock, csv_text, formatting, geo, json_text
from eventimpact.functions.time_zones import to_local_time


def evaluate(spark, schema, rows, column):
    values = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(values, schema)
        .coalesce(1)
        .select(column)
        .collect()
    ]


def test_epoch_micros_are_exact_for_extreme_timestamps_and_dst_gap(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2020, 3, 8, 2, 30, 0, 1),
        datetime.max,
    ]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        evaluate(spark, "t timestamp_ntz", timestamps, clock.to_epoch_micros("t"))
        == micros
    )
    assert (
        evaluate(spark, "at bigint", micros, clock.from_epoch_micros("at"))
        == timestamps
    )
    assert evaluate(spark, "at bigint", micros, clock.time_bin("at", clock.DAY)) == [
        n // clock.DAY for n in micros
    ]


def test_local_time_accepts_only_iana_zone_names(spark):
    noon = datetime(2020, 7, 1, 12)
    zones = [
        "America/Chicago",
        "Asia/Kathmandu",
        "PST",
        "+01:00",
        "america/chicago",
        "unknown",
        None,
    ]
    local_times = evaluate(
        spark,
        "t timestamp_ntz, zone string",
        [(noon, zone) for zone in zones],
        to_local_time("t", "zone"),
    )
    assert local_times == [
        datetime(2020, 7, 1, 7),
        datetime(2020, 7, 1, 17, 45),
        None,
        None,
        None,
        None,
        None,
    ]


def test_ratios_round_half_to_even(spark):
    pairs = [(107, 4000), (1, 800), (3, 800), (2, 3), (10**15, 10**15), (1, 0)]
    percents = evaluate(
        spark, "a bigint, b bigint", pairs, formatting.rounded_percent("a", "b")
    )
    assert percents == [*map(Decimal, ["2.68", "0.12", "0.38", "66.67", "100"]), None]
    ratio_col = formatting.rounded_ratio("a", "b", 3).cast("string")
    assert evaluate(
        spark, "a int, b int", [(1, 16), (-3, 16), (-1, 9000)], ratio_col
    ) == ["0.062", "-0.188", "0.000"]


def test_padding_does_not_truncate(spark):
    assert evaluate(
        spark, "s string", ["ab", "abcdef"], formatting.pad_right(F.col("s"), 4)
    ) == ["ab  ", "abcdef"]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=3, max_size=3),
        min_size=10,
        max_size=40,
    )
)
def test_field_parsing_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.when(
        csv_text.has_field_count("line", 3),
        F.transform(csv_text.split_raw_fields("line"), csv_text.field_text),
    )
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate(spark, "line string", buffer.getvalue().splitlines(), fields)
        == expected
    )


def test_rejects_lines_with_malformed_quoting_or_wrong_field_count(spark):
    lines = [
        'a,"b',
        'a,b"c',
        'a,"b"c',
        'a, "b"',
        "a",
        "a,b,c",
        'a,"' + 'x""' * 50_000 + '"',
    ]
    assert evaluate(
        spark, "line string", lines, csv_text.has_field_count("line", 2)
    ) == [False] * 6 + [True]


def test_integers_and_timestamps_are_parsed_strictly(spark):
    numbers = ["7", "-007", "+2147483647", "2147483648", " 7", "7\n", "7.0", "٧"]
    assert (
        evaluate(spark, "s string", numbers, csv_text.read_integer("s"))
        == [7, -7, 2**31 - 1] + [None] * 5
    )
    timestamps = [
        "2021-03-14 02:30:00",
        "2021-02-29 00:00:00",
        "2021-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2021-01-01",
    ]
    assert (
        evaluate(spark, "s string", timestamps, csv_text.read_time("s"))
        == [datetime(2021, 3, 14, 2, 30)] + [None] * 4
    )


def test_body_must_be_well_formed_non_empty_json_object(spark):
    valid = ['{"a": 1}', ' {"": null}\n', '{"a": 1, "a": {"b": ["}"]}}']
    invalid = [
        None,
        "",
        "{}",
        "[1]",
        '"x"',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},"x"]',
        '{"a": 1,}',
    ]
    invalid += [
        "{'a': 1}",
        "{\"a\": 'b'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\\x"}',
        '{"a": 1} {"b": 2}',
    ]
    results = evaluate(
        spark, "body string", valid + invalid, json_text.is_non_empty_object("body")
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    pairs = [(0.0, 179.5, 0.0, -179.5), (89.5, 0.0, 89.5, 180.0)]
    distances = evaluate(
        spark,
        "a double, b double, c double, d double",
        pairs,
        geo.great_circle_km(*"abcd"),
    )
    assert distances == pytest.approx([111.19493] * 2)
