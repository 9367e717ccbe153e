"""Jobs over typed ``'<key> <epoch seconds>'`` text lines.

Lines are processed in arrival order (``recv_ts``, then ``line_id``).  Malformed
lines are set aside in a rejects output; valid ones carry ``key`` and
``ts_ms``.  ``m`` is the largest event time among earlier valid lines.  Window
jobs only ask whether ``m`` had reached a window's end plus a delay, which
:mod:`tidemark.operators.closing` answers with grouped aggregates; jobs that
need ``m`` itself share one ordered scan (:mod:`tidemark.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import decimal_digit_table, key_seconds_fields
from tidemark.operators.closing import closed_flag_name, with_closed_flags, with_reached_flag
from tidemark.operators.lateness import (
    closed_window_counts,
    early_firing_counts,
    followup_timer_firings,
    lateness_updates,
    watermark_ms,
    with_watermark_position,
)
from tidemark.session import scratch_path
from tidemark.sinks.files import fan_out, read_output, write_batch, write_side_output
from tidemark.sources import read_table, stream_table
from tidemark.streaming.runner import run_batches

ARRIVAL_ORDER = ["recv_ts", "line_id"]
# Parsed event times are whole seconds: epoch seconds times 1000.
SECOND_MS = 1000


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into valid ``(line_id, key, ts_ms, recv_ts)`` and rejected raw rows."""
    key, ts_ms = key_seconds_fields(F.col("line"))
    parsed = lines.withColumn("key", key).withColumn("ts_ms", ts_ms)
    valid = parsed.where(F.col("ts_ms").isNotNull()).select("line_id", "key", "ts_ms", "recv_ts")
    rejects = parsed.where(F.col("ts_ms").isNull()).select(*lines.columns)
    return valid, rejects


def valid_lines(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Valid parsed lines of ``text_lines``; rejected lines are written to ``rejects_path``."""
    valid, rejects = parse_lines(read_table(spark, root, "text_lines"))
    if rejects_path:
        write_side_output(rejects, rejects_path)
    return valid


def lines_with_watermark(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Valid lines with ``m``: the largest earlier event time in arrival order."""
    return with_watermark_position(valid_lines(spark, root, rejects_path), ARRIVAL_ORDER)


def ingest_lines(
    spark: SparkSession, root: str, out: str, checkpoint: str | None = None, interval: str | None = None
) -> DataFrame:
    """Read ``text_lines`` as a stream, storing valid parsed lines and rejects per micro-batch.

    Valid lines land in ``out/valid`` and malformed ones, unchanged, in
    ``out/rejects``; each batch overwrites only its own folder, so a replayed
    batch is stored once.  Returns the stored valid lines.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, rejects = parse_lines(batch)
        fan_out(
            batch,
            [
                lambda _: write_batch(valid, f"{out}/valid", batch_id),
                lambda _: write_batch(rejects, f"{out}/rejects", batch_id),
            ],
        )

    stream = stream_table(spark, root, "text_lines")
    run_batches(stream, process, checkpoint or f"{out}/_checkpoint", interval)
    return read_output(spark, f"{out}/valid", parse_lines(stream)[0].schema)


def parse_key_seconds_lines(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Parse raw lines into ``line_id, key, ts_ms``; malformed lines go to a rejects output."""
    rejects_path = rejects_path or scratch_path(spark, "parse_key_seconds_lines/rejects")
    return valid_lines(spark, root, rejects_path).select("line_id", "key", "ts_ms")


def watermark_trace(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """Every valid line with the watermark it met: ``m - delay - 1`` (null at first)."""
    df = lines_with_watermark(spark, root)
    return df.select("line_id", "key", "ts_ms", watermark_ms("m", delay_ms).alias("watermark_ms"))


def bounded_watermark_window_count(
    spark: SparkSession, root: str, out: str | None = None, late_path: str | None = None
) -> DataFrame:
    """Counts per key and 5 s event-time window with 5 s of disorder.

    Lines are read as a stream and stored with their rejects (see
    :func:`ingest_lines`); the stored lines are then processed in arrival
    order.  A line is dropped when ``m >= window end + 5000``.  Every window
    with a counted line is reported, including those still open after the
    last line.
    """
    out = out or scratch_path(spark, "bounded_watermark_window_count")
    valid = ingest_lines(spark, root, out)
    flagged = with_closed_flags(valid, ARRIVAL_ORDER, "ts_ms", 5000, [5000])
    counts, late = closed_window_counts(flagged, "key", closed_flag_name(5000))
    if late_path:
        write_side_output(late.select(*valid.columns), late_path)
    return counts


def custom_watermark_window_count(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Counts per key and 5 s window under the job's watermark ``m - 5000 - 1``.

    A window ``[s, e)`` closes once the watermark reaches ``e - 1``, that is
    once ``m - 5001 >= e - 1``, or ``m >= e + 5000``: the same cut as five
    seconds of allowed disorder.
    """
    rejects_path = rejects_path or scratch_path(spark, "custom_watermark_window_count/rejects")
    valid = valid_lines(spark, root, rejects_path)
    flagged = with_closed_flags(valid, ARRIVAL_ORDER, "ts_ms", 5000, [5000])
    counts, _ = closed_window_counts(flagged, "key", closed_flag_name(5000))
    return counts


def window_lateness_updates(spark: SparkSession, root: str) -> DataFrame:
    """5 s window counts with 5 s disorder, re-emitted for late lines during 5 s of lateness."""
    flagged = with_closed_flags(valid_lines(spark, root), ARRIVAL_ORDER, "ts_ms", 5000, [5000, 10_000])
    return lateness_updates(flagged, "key", closed_flag_name(5000), closed_flag_name(10_000))


def late_window_side_output(spark: SparkSession, root: str, late_path: str | None = None) -> DataFrame:
    """Counts per 10 s window with no disorder; lines of closed windows go to a late output."""
    late_path = late_path or scratch_path(spark, "late_window_side_output/late")
    key, ts_ms = key_seconds_fields(F.col("line"))
    raw = read_table(spark, root, "text_lines").withColumn("key", key).withColumn("ts_ms", ts_ms)
    flagged = with_closed_flags(raw.where(F.col("ts_ms").isNotNull()), ARRIVAL_ORDER, "ts_ms", 10_000, [0])
    counts, late = closed_window_counts(flagged, "key", closed_flag_name(0))
    write_side_output(late.select("line_id", "line", "recv_ts"), late_path)
    return counts


def late_row_side_output(
    spark: SparkSession, root: str, late_path: str | None = None, main_path: str | None = None
) -> DataFrame:
    """Mark lines behind the watermark ``m - 1`` as late and route both kinds to their outputs.

    A line is late when ``ts < m - 1``, i.e. an earlier line had a time of at
    least ``ts + 2``.  Parsed times are whole seconds, so that is the same as
    an earlier time of at least ``ts + 1000``: a threshold on a one-second
    grid, answered by :func:`tidemark.operators.closing.with_reached_flag`.
    """
    late_path = late_path or scratch_path(spark, "late_row_side_output/late")
    main_path = main_path or scratch_path(spark, "late_row_side_output/main")
    flagged = with_reached_flag(
        valid_lines(spark, root), ARRIVAL_ORDER, "ts_ms", F.try_add("ts_ms", F.lit(SECOND_MS)), SECOND_MS, "is_late"
    ).select("line_id", "key", "ts_ms", "is_late")
    write_side_output(flagged.where("is_late").drop("is_late"), late_path)
    write_side_output(flagged.where("NOT is_late").drop("is_late"), main_path)
    return flagged


def early_firing_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of open 5 s windows at every whole second, then the final count."""
    flagged = with_closed_flags(valid_lines(spark, root), ARRIVAL_ORDER, "ts_ms", 5000, [0])
    return early_firing_counts(flagged, "key", "ts_ms", closed_flag_name(0), 1000)


def event_time_followup_timers(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up firings at event time + 5 s, once per pending (key, time).

    A line's timer fires at once when an earlier line had a time of at least
    ``ts + 5001``; parsed times are whole seconds, so that is ``ts + 6000``, a
    threshold on a one-second grid.
    """
    flagged = with_reached_flag(
        valid_lines(spark, root), ARRIVAL_ORDER, "ts_ms", F.try_add("ts_ms", F.lit(5000 + SECOND_MS)), SECOND_MS,
        "_fires_at_once",
    )
    return followup_timer_firings(flagged, "key", "ts_ms", "_fires_at_once", 5000)


def line_key_counts_arrival_window(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per key in 5 s tumbling windows of arrival time."""
    df = valid_lines(spark, root).withColumn("window", F.window("recv_ts", "5 seconds"))
    return df.groupBy("key", "window").agg(F.count(F.lit(1)).alias("row_count")).select(
        "key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "row_count"
    )


# --- the same results in SQL ------------------------------------------------------

_DIGITS_FROM, _DIGITS_TO = decimal_digit_table()

# Valid lines with the largest earlier event time ``m`` in arrival order.
VALID_LINES_SQL = f"""
WITH tok AS (
  SELECT line_id, recv_ts, line, string_split(line, ' ') AS t FROM text_lines
), num AS (
  SELECT line_id, recv_ts, line, t[1] AS key,
         CASE WHEN regexp_full_match(t[2], '[+-]?\\p{{Nd}}+')
              THEN TRY_CAST(translate(t[2], '{_DIGITS_FROM}', '{_DIGITS_TO}') AS HUGEINT) * 1000 END AS ms
  FROM tok
), v AS (
  SELECT line_id, recv_ts, line, key, CAST(ms AS BIGINT) AS ts_ms FROM num
  WHERE ms BETWEEN -9223372036854775808 AND 9223372036854775807
), m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY recv_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s5,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS s10
  FROM v
)"""

PARSE_KEY_SECONDS_LINES_SQL = VALID_LINES_SQL + "\nSELECT line_id, key, ts_ms FROM v"

WATERMARK_TRACE_SQL = VALID_LINES_SQL + "\nSELECT line_id, key, ts_ms, m - 5001 AS watermark_ms FROM m"

BOUNDED_WATERMARK_WINDOW_COUNT_SQL = VALID_LINES_SQL + """
SELECT key, s5 AS window_start_ms, s5 + 5000 AS window_end_ms, count(*) AS row_count
FROM m WHERE m IS NULL OR m < s5 + 10000 GROUP BY ALL"""

CUSTOM_WATERMARK_WINDOW_COUNT_SQL = BOUNDED_WATERMARK_WINDOW_COUNT_SQL

LATE_WINDOW_SIDE_OUTPUT_SQL = VALID_LINES_SQL + """
SELECT key, s10 AS window_start_ms, s10 + 10000 AS window_end_ms, count(*) AS row_count
FROM m WHERE m IS NULL OR m < s10 + 10000 GROUP BY ALL"""

LATE_ROW_SIDE_OUTPUT_SQL = VALID_LINES_SQL + """
SELECT line_id, key, ts_ms, coalesce(ts_ms < m - 1, false) AS is_late FROM m"""

# Per-line statement of allowed lateness: the first result of a window with
# on-time lines, then one emission per late-accepted line in arrival order.
WINDOW_LATENESS_UPDATES_SQL = VALID_LINES_SQL + """
, c AS (
  SELECT *, CASE WHEN m IS NULL OR m < s5 + 10000 THEN 'on_time'
                 WHEN m < s5 + 15000 THEN 'late' ELSE 'dropped' END AS kind FROM m
), n AS (
  SELECT key, s5, count(*) FILTER (WHERE kind = 'on_time') AS n0 FROM c GROUP BY ALL
), late AS (
  SELECT c.key, c.s5, n.n0,
         row_number() OVER (PARTITION BY c.key, c.s5 ORDER BY recv_ts, line_id) AS k
  FROM c JOIN n USING (key, s5) WHERE kind = 'late'
)
SELECT key, s5 AS window_start_ms, s5 + 5000 AS window_end_ms, n0 AS row_count, false AS is_update
FROM n WHERE n0 > 0
UNION ALL
SELECT key, s5, s5 + 5000, n0 + k, NOT (n0 = 0 AND k = 1) FROM late"""

EARLY_FIRING_WINDOW_COUNTS_SQL = VALID_LINES_SQL + """
, k AS (SELECT key, s5, ts_ms FROM m WHERE m IS NULL OR m < s5 + 5000)
, w AS (SELECT key, s5, min(ts_ms) AS t0 FROM k GROUP BY ALL)
, ticks AS (
  SELECT key, s5, unnest(generate_series(t0 - ((t0 % 1000) + 1000) % 1000 + 1000, s5 + 5000, 1000)) AS tick FROM w
)
SELECT ticks.key, ticks.s5 AS window_start_ms, ticks.tick AS tick_ms,
       count(k.ts_ms) AS row_count, ticks.tick = ticks.s5 + 5000 AS is_final
FROM ticks LEFT JOIN k ON k.key = ticks.key AND k.s5 = ticks.s5 AND k.ts_ms < ticks.tick
GROUP BY ALL"""

LINE_KEY_COUNTS_ARRIVAL_WINDOW_SQL = VALID_LINES_SQL + """
SELECT key, make_timestamp(epoch_us(recv_ts) - epoch_us(recv_ts) % 5000000) AS window_start,
       make_timestamp(epoch_us(recv_ts) - epoch_us(recv_ts) % 5000000 + 5000000) AS window_end,
       count(*) AS row_count
FROM v GROUP BY ALL"""
