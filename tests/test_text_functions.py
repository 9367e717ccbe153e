"""Parsing and formatting expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import (
    key_seconds_fields,
    plain_double_text,
    reading_payload_fields,
    sensor_reading_text,
    split_words,
    utf16_length,
)


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_key_seconds_lines(spark):
    lines = [
        "a 1",  # plain
        "a 1 extra tokens",  # later tokens ignored
        "a 5 ",  # trailing space dropped
        " a 5",  # leading space: empty key, second token is a letter
        "a  5",  # double space: empty second token
        "a\t5",  # tab is not a separator
        "a",  # no second token
        "",  # empty line
        "a +7",  # sign allowed
        "a -7",  # negative
        "a １２",  # full-width digits
        "a 12x",  # letters
        "a 9223372036854776",  # times 1000 overflows
        "a 9223372036854775807",  # does not fit at all
        "a 9223372036854775",  # times 1000 still fits
        "a 1.5",  # no fraction
    ]
    df = _one_column(spark, lines)
    key, ts = key_seconds_fields(F.col("v"))
    got = [tuple(r) for r in df.select("v", key, ts).collect()]
    expected = {
        "a 1": ("a", 1000),
        "a 1 extra tokens": ("a", 1000),
        "a 5 ": ("a", 5000),
        "a +7": ("a", 7000),
        "a -7": ("a", -7000),
        "a １２": ("a", 12000),
        "a 9223372036854775": ("a", 9223372036854775000),
    }
    for line, k, t in got:
        if line in expected:
            assert (k, t) == expected[line], line
        else:
            assert t is None, line


def _python_plain(x: float) -> str:
    # Shortest round-trip digits in positional notation with at least one decimal.
    return np.format_float_positional(x, unique=True, trim="0")


@pytest.mark.parametrize(
    "values",
    [
        [50.0, -11.04, 3276.7, -999.9, 0.0, -0.0, 1e7, 1e-4, 123456789.123, 1.5e-7, 2.5e20, 0.1 + 0.2, 1e-3, 9999999.0],
    ],
)
def test_plain_double_text_matches_shortest_positional(spark, values):
    df = _one_column(spark, values, "double")
    got = [r[0] for r in df.select(plain_double_text(F.col("v"))).collect()]
    for v, text in zip(values, got):
        assert text == _python_plain(v), (v, text)
        assert float(text) == v
        assert "." in text and "E" not in text and "e" not in text


def test_plain_double_text_null_and_specials(spark):
    df = _one_column(spark, [None, float("nan"), float("inf")], "double")
    got = [r[0] for r in df.select(plain_double_text(F.col("v"))).collect()]
    assert got[0] is None
    assert got[1] == "NaN"
    assert got[2] == "Infinity"


def test_sensor_reading_text(spark):
    df = spark.createDataFrame(
        [("th-1 ", 1, 2.0), ("x", 5, None)], "sensor_id string, ts_ms bigint, temperature double"
    )
    got = [r[0] for r in df.select(sensor_reading_text(F.col("sensor_id"), F.col("ts_ms"), F.col("temperature"))).collect()]
    assert got == [
        "SensorReading{id='th-1 ', timestamp=1, temperature=2.0}",
        "SensorReading{id='x', timestamp=5, temperature=null}",
    ]


def _java_split(s: str) -> list[str]:
    # Java's String.split(regex) drops trailing empty strings; '' stays one empty word.
    if s == "":
        return [""]
    parts = s.split("#")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_words_like_java(spark):
    values = ["hello#world", "hello#hello", "a#b#", "#a##b", "", "#", "###", "\U0001f600", "a # b", "Ab#ab #"]
    df = _one_column(spark, values)
    got = [r[0] for r in df.select(split_words(F.col("v"))).collect()]
    assert got == [_java_split(v) for v in values]
    assert df.select(split_words(F.lit(None).cast("string"))).first()[0] is None


def test_utf16_length(spark):
    values = ["", "abc", "é", "中文", "\U0001f600", "a\U0001f600b"]
    df = _one_column(spark, values)
    got = [r[0] for r in df.select(utf16_length(F.col("v"))).collect()]
    assert got == [len(v.encode("utf-16-be")) // 2 for v in values]


def test_reading_payload_fields(spark):
    values = [
        "th-1,1740960013231,35.57",
        "th-1,-5,-1e3",
        "th-1,5,+.5",
        "th-1,5,7.",
        "th-1,5,",  # empty temperature
        ",5,1.0",  # empty id
        "th-1,abc,1.0",
        "th-1;5;1.0",
        "th-1,5,1.0,extra",
        " th-1 , 5 , 1.0 ",  # spaces around numbers
        '{"id":"th-1","ts":5,"t":1.0}',
        "th-1,99999999999999999999,1.0",  # does not fit 64 bits
        "th-1,5,NaN",
        None,
        "",
    ]
    df = _one_column(spark, values)
    sid, ts, temp = reading_payload_fields(F.col("v"))
    got = [tuple(r) for r in df.select(sid, ts, temp).collect()]
    valid = {0: ("th-1", 1740960013231, 35.57), 1: ("th-1", -5, -1000.0), 2: ("th-1", 5, 0.5), 3: ("th-1", 5, 7.0)}
    for i, row in enumerate(got):
        if i in valid:
            assert row == valid[i], values[i]
        else:
            assert row == (None, None, None), values[i]
    assert not any(isinstance(t, float) and math.isnan(t) for _, _, t in got if t is not None)


def test_record_formats(spark):
    from tidemark.functions.text import high_low_text, login_event_text, pair_text

    df = spark.createDataFrame(
        [("s", 40.0, -2.5, 0, 5000, "u1", None, "fail", 4500, "a", 1000, "a", 3000)],
        "id string, high double, low double, s long, e long, u string, ip string, t string, ts long, "
        "k1 string, t1 long, k2 string, t2 long",
    )
    row = df.select(
        high_low_text(F.col("id"), F.col("high"), F.col("low"), F.col("s"), F.col("e")),
        login_event_text(F.col("u"), F.col("ip"), F.col("t"), F.col("ts")),
        pair_text(F.col("k1"), F.col("t1"), F.col("k2"), F.col("t2")),
        high_low_text(F.col("id"), F.col("high"), F.col("low"), F.lit(1250).cast("long"), F.lit(1000).cast("long")),
    ).first()
    assert row[0] == "HighLowTemp{id='s', high=40.0, low=-2.5, windowStart=1970-01-01 00:00:00.0, windowEnd=1970-01-01 00:00:05.0}"
    assert row[1] == "CEPLoginEvent{userId='u1', ipAddr='null', eventType='fail', eventTime='4500'}"
    assert row[2] == "(a,1000) => (a,3000)"
    assert "windowStart=1970-01-01 00:00:01.25," in row[3]
