"""Column expressions for parsing and rendering text records.

Everything here builds Catalyst expressions, so parsing and formatting run in
the JVM inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) beside its ASCII value.

    Built from the Unicode database rather than listed: ``translate`` with this
    pair turns full-width or other script digits into ASCII before a cast.
    """
    source, target = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


# A time token: optional sign, then one or more decimal digits of any script.
# ``\z`` is the very end; ``$`` would also match before a final line break.
SECONDS_TOKEN_PATTERN = r"^[+-]?\p{Nd}+\z"


def key_seconds_fields(line: Column) -> tuple[Column, Column]:
    """Parse ``'<key> <epoch seconds>'`` into (key, event time in ms).

    The line is split at every single space.  The key is the first token as
    written; the second token must be an optional sign and decimal digits, and
    its value times 1000 must fit a signed 64-bit integer.  Later tokens are
    ignored.  The time is null for a malformed line.
    """
    tokens = F.split(line, " ", -1)
    key = F.get(tokens, 0)
    token = F.get(tokens, 1)
    source, target = decimal_digit_table()
    seconds = F.translate(token, source, target).try_cast("bigint")
    ts_ms = F.when(token.rlike(SECONDS_TOKEN_PATTERN), F.try_multiply(seconds, F.lit(1000)))
    return key, ts_ms


def _expand_scientific(text: Column) -> Column:
    """Positional form of JVM scientific double text such as ``1.0E7`` or ``-1.5E-4``."""
    negative = text.startswith("-")
    body = F.when(negative, F.substring(text, 2, 1 << 30)).otherwise(text)
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    int_len = F.instr(mantissa, ".") - 1
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = int_len + exponent
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, 1 << 30)))
    )
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), plain)


def plain_double_text(value: Column) -> Column:
    """Render a double as the shortest decimal that reads back to the same value.

    The JVM switches to scientific form outside [1e-3, 1e7); this rewrites such
    text in plain positional form with at least one digit after the point
    (``10000000.0``, ``0.0001``).  Before version 19 the JVM also writes 16 or more digits for
    some doubles that fewer identify (2e23); where the text is that long, a
    shorter one is used if it reads back alike.  Null stays null; NaN and
    infinities keep their names.  The rewrite sits inside a lambda so it runs
    only for scientific text rather than being hoisted and evaluated for every
    row.
    """
    text = value.cast("string")
    rewritten = F.get(F.transform(F.array(value), lambda v: _positional(_short_text(v))), 0)
    return F.when(text.contains("E") | (F.length(text) > 16), rewritten).otherwise(text)


def _short_text(value: Column) -> Column:
    """The text of a double with 15 or 16 digits if they identify it, else as the JVM writes it."""
    text = value.cast("string")
    digits = F.length(F.regexp_replace(F.substring_index(text, "E", 1), r"^-?0\.0*|[-.]", ""))
    short = [F.replace(F.format_string(f"%.{n - 1}E", value), F.lit("E+"), F.lit("E")) for n in (15, 16)]
    same = [F.when((digits > n) & (x.try_cast("double") == value), x) for n, x in zip((15, 16), short, strict=True)]
    return F.coalesce(*same, text)


def _positional(text: Column) -> Column:
    return F.when(text.contains("E"), _expand_scientific(text)).otherwise(text)


def sensor_reading_text(sensor_id: Column, ts_ms: Column, temperature: Column) -> Column:
    """Record text of a reading: ``SensorReading{id='x', timestamp=1, temperature=2.0}``.

    A null temperature is written as ``null``.
    """
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(sensor_id, F.lit("null")),
        F.lit("', timestamp="),
        F.coalesce(ts_ms.cast("string"), F.lit("null")),
        F.lit(", temperature="),
        F.coalesce(plain_double_text(temperature), F.lit("null")),
        F.lit("}"),
    )


def split_words(s: Column, delimiter: str = "#") -> Column:
    """Split ``s`` at every ``delimiter`` the way Java's ``String.split`` does.

    Trailing empty words are dropped while inner and leading ones stay; an
    empty string gives one empty word and a string of only delimiters gives
    none.  A null string gives null.
    """
    quoted = "\\Q" + delimiter + "\\E"
    stripped = F.regexp_replace(s, f"({quoted})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def word_rows(s: Column, delimiter: str = "#") -> Column:
    """Array of ``struct(word, length)`` for the words of ``s``."""
    return F.transform(
        split_words(s, delimiter),
        lambda w: F.struct(w.alias("word"), utf16_length(w).alias("length")),
    )


# Payload of a reading message: sensor id, epoch ms and temperature.
TS_FIELD_PATTERN = r"^-?[0-9]+\z"
TEMPERATURE_FIELD_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def reading_payload_fields(value: Column) -> tuple[Column, Column, Column]:
    """Parse ``'sensor_id,ts_ms,temperature'``; all three are null when malformed.

    The value must split at ',' into exactly three fields (empty ones count):
    a non-empty id taken as is, an optional '-' and ASCII digits that fit a
    64-bit integer, and a decimal number with optional sign, fraction and
    exponent, read as the nearest double.
    """
    fields = F.split(value, ",", -1)
    sensor_id, ts_text, temp_text = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    ts_ms = F.when(ts_text.rlike(TS_FIELD_PATTERN), ts_text.try_cast("bigint"))
    temperature = F.when(temp_text.rlike(TEMPERATURE_FIELD_PATTERN), temp_text.try_cast("double"))
    valid = (
        (F.size(fields) == 3)
        & (sensor_id != "")
        & ts_ms.isNotNull()
        & temperature.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    return (
        F.when(valid, sensor_id),
        F.when(valid, ts_ms),
        F.when(valid, temperature),
    )


def timestamp_text(ms: Column) -> Column:
    """Epoch ms as UTC ``yyyy-MM-dd HH:mm:ss.f``, whatever the session time zone.

    The fraction is the millisecond part without trailing zeros, ``0`` when
    there is none, as SQL timestamps print.  The date comes from the day
    number and the time of day from the remainder, so no zone is involved.
    """
    day_ms = 86_400_000
    days = ((ms - F.pmod(ms, F.lit(day_ms))) / F.lit(day_ms)).cast("int")
    of_day = F.pmod(ms, F.lit(day_ms))
    seconds = ((of_day - F.pmod(of_day, F.lit(1000))) / F.lit(1000)).cast("long")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("long").cast("string"), 2, "0")

    hours = (seconds - F.pmod(seconds, F.lit(3600))) / F.lit(3600)
    minutes = (F.pmod(seconds, F.lit(3600)) - F.pmod(seconds, F.lit(60))) / F.lit(60)
    clock = F.concat_ws(":", two(hours), two(minutes), two(F.pmod(seconds, F.lit(60))))
    millis = F.pmod(ms, F.lit(1000))
    fraction = F.when(millis == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0+$", "")
    )
    date = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")
    return F.concat(date, F.lit(" "), clock, F.lit("."), fraction)


def high_low_text(sensor_id: Column, high: Column, low: Column, start_ms: Column, end_ms: Column) -> Column:
    """Record text of a window result: ``HighLowTemp{id='x', high=.., low=.., windowStart=.., windowEnd=..}``."""
    return F.concat(
        F.lit("HighLowTemp{id='"), F.coalesce(sensor_id, F.lit("null")),
        F.lit("', high="), F.coalesce(plain_double_text(high), F.lit("null")),
        F.lit(", low="), F.coalesce(plain_double_text(low), F.lit("null")),
        F.lit(", windowStart="), timestamp_text(start_ms),
        F.lit(", windowEnd="), timestamp_text(end_ms),
        F.lit("}"),
    )


def login_event_text(user_id: Column, ip_addr: Column, event_type: Column, ts_ms: Column) -> Column:
    """Record text of a sign-in: ``CEPLoginEvent{userId='u', ipAddr='ip', eventType='fail', eventTime='1'}``."""

    def quoted(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    return F.concat(
        F.lit("CEPLoginEvent{userId='"), quoted(user_id),
        F.lit("', ipAddr='"), quoted(ip_addr),
        F.lit("', eventType='"), quoted(event_type),
        F.lit("', eventTime='"), quoted(ts_ms),
        F.lit("'}"),
    )


def pair_text(left_key: Column, left_ts: Column, right_key: Column, right_ts: Column) -> Column:
    """Text of a joined pair of (key, time) tuples: ``(a,1000) => (a,3000)``."""
    return F.format_string("(%s,%s) => (%s,%s)", left_key, left_ts, right_key, right_ts)
