"""Jobs over sensor readings: filters, unions, rolling and windowed aggregates.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the stored tables, for checking the jobs against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import running_aggregates
from tidemark.operators.sessions import gap_sessions
from tidemark.operators.windows import (
    EXACT_SUM_TYPE,
    exact_mean,
    high_low,
    with_sliding_windows,
    with_tumbling_window,
)
from tidemark.sources import read_table

HOUR_MS = 3_600_000
HOT_SENSOR = "th-000-000001"
SECOND_SENSOR = "th-000-000002"
READING_COLUMNS = ["reading_id", "sensor_id", "ts_ms", "temperature"]


def readings(spark: SparkSession, root: str, columns=READING_COLUMNS) -> DataFrame:
    """Sensor readings with only ``columns`` read."""
    return read_table(spark, root, "sensor_readings", columns)


# --- event-time windows -----------------------------------------------------------


def hourly_high_low(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest temperature per sensor and one-hour event-time window."""
    df = with_tumbling_window(readings(spark, root, ["sensor_id", "ts_ms", "temperature"]), "ts_ms", HOUR_MS)
    return df.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(*high_low("temperature")).select(
        "sensor_id", "high", "low", "window_start_ms", "window_end_ms"
    )


HOURLY_HIGH_LOW_SQL = """
SELECT sensor_id, max(temperature) AS high, min(temperature) AS low,
       ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
       ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 + 3600000 AS window_end_ms
FROM sensor_readings GROUP BY ALL
"""


def sliding_window_avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and row count per sensor in 10 s windows sliding every 5 s."""
    df = with_sliding_windows(readings(spark, root, ["sensor_id", "ts_ms", "temperature"]), "ts_ms", 10_000, 5_000)
    return df.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        exact_mean("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("row_count")
    )


SLIDING_WINDOW_AVG_TEMPERATURE_SQL = """
WITH w AS (
  SELECT sensor_id, temperature, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS s0 FROM sensor_readings
)
SELECT sensor_id, s AS window_start_ms, s + 10000 AS window_end_ms,
       avg(temperature) AS avg_temperature, count(*) AS row_count
FROM (SELECT sensor_id, temperature, s0 AS s FROM w UNION ALL SELECT sensor_id, temperature, s0 - 5000 FROM w)
GROUP BY ALL
"""


def temperature_quantiles_per_sensor_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor and hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot sensor is summarised inside each task before the shuffle; accuracy
    10000 bounds the rank error at 0.01 % of the group size.
    """
    df = with_tumbling_window(readings(spark, root, ["sensor_id", "ts_ms", "temperature"]), "ts_ms", HOUR_MS)
    q = F.percentile_approx("temperature", [0.5, 0.95], 10_000)
    out = df.groupBy("sensor_id", "window_start_ms").agg(
        F.count("temperature").alias("n_values"), q.alias("_q")
    )
    return out.where(F.col("n_values") > 0).select(
        "sensor_id", "window_start_ms", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def reading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each sensor's readings split by event-time gaps of 10 s or more."""
    df = readings(spark, root, ["sensor_id", "ts_ms", "temperature"])
    exact = F.col("temperature").try_cast(EXACT_SUM_TYPE)
    sessions = gap_sessions(
        df,
        ["sensor_id"],
        "ts_ms",
        10_000,
        sums={
            "_temp_sum": exact,
            "_temp_plain": F.col("temperature"),
            "_temp_inexact": F.coalesce(exact.cast("double") != F.col("temperature"), F.col("temperature").isNotNull()).cast("long"),
            "_temp_n": F.col("temperature").isNotNull().cast("long"),
        },
    )
    return sessions.select(
        "sensor_id",
        "session_start_ms",
        "session_end_ms",
        "row_count",
        F.when(
            F.col("_temp_n") > 0,
            F.when(F.col("_temp_inexact") == 0, F.col("_temp_sum").cast("double")).otherwise(F.col("_temp_plain")) / F.col("_temp_n"),
        ).alias("avg_temperature"),
    )


READING_SESSIONS_SQL = """
WITH o AS (
  SELECT sensor_id, ts_ms, temperature,
         ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS gap
  FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 10000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT sensor_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 10000 AS session_end_ms,
       count(*) AS row_count, avg(temperature) AS avg_temperature
FROM s GROUP BY sensor_id, sid
"""


# --- arrival-time windows ---------------------------------------------------------


def _arrival(spark: SparkSession, root: str, duration: str) -> DataFrame:
    df = readings(spark, root, ["sensor_id", "temperature", "ingest_ts"])
    return df.withColumn("window", F.window("ingest_ts", duration))


def window_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Lowest temperature per sensor in each 2 s tumbling window of arrival time."""
    return (
        _arrival(spark, root, "2 seconds")
        .groupBy("sensor_id", "window")
        .agg(F.min("temperature").alias("min_temperature"))
        .select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "min_temperature")
    )


WINDOW_MIN_TEMPERATURE_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 2000000) AS window_start,
       make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 2000000 + 2000000) AS window_end,
       min(temperature) AS min_temperature
FROM sensor_readings GROUP BY ALL
"""


def window_avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per sensor in each 5 s tumbling window of arrival time.

    The mean is a running (sum, count) pair combined across partial
    aggregates; the sum is exact so the split does not change the result.
    """
    return (
        _arrival(spark, root, "5 seconds")
        .groupBy("sensor_id", "window")
        .agg(exact_mean("temperature").alias("avg_temperature"))
        .select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "avg_temperature")
    )


WINDOW_AVG_TEMPERATURE_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000) AS window_start,
       make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000 + 5000000) AS window_end,
       avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""


def window_high_low(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest temperature per sensor per 5 s arrival window, bounds in ms."""
    return (
        _arrival(spark, root, "5 seconds")
        .groupBy("sensor_id", "window")
        .agg(*high_low("temperature"))
        .select(
            "sensor_id", "high", "low",
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        )
    )


WINDOW_HIGH_LOW_SQL = """
SELECT sensor_id, max(temperature) AS high, min(temperature) AS low,
       (epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000) // 1000 AS window_start_ms,
       (epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000) // 1000 + 5000 AS window_end_ms
FROM sensor_readings GROUP BY ALL
"""


def window_end_avg_report(spark: SparkSession, root: str) -> DataFrame:
    """Window end and mean temperature over each sensor's 5 s arrival window."""
    return (
        _arrival(spark, root, "5 seconds")
        .groupBy("sensor_id", "window")
        .agg(exact_mean("temperature").alias("avg_temperature"))
        .select("sensor_id", F.col("window.end").alias("window_end"), "avg_temperature")
    )


WINDOW_END_AVG_REPORT_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000 + 5000000) AS window_end,
       avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""


# --- routing ----------------------------------------------------------------------


def single_sensor_feed(spark: SparkSession, root: str, sensor_id: str = HOT_SENSOR) -> DataFrame:
    """Readings of one sensor, matched exactly (case and spaces count)."""
    return readings(spark, root).where(F.col("sensor_id") == F.lit(sensor_id))


SINGLE_SENSOR_FEED_SQL = """
SELECT reading_id, sensor_id, ts_ms, temperature FROM sensor_readings WHERE sensor_id = 'th-000-000001'
"""


def two_sensor_union(
    spark: SparkSession, root: str, first: str = HOT_SENSOR, second: str = SECOND_SENSOR
) -> DataFrame:
    """Multiset union of the readings of two sensors; duplicates stay."""
    return single_sensor_feed(spark, root, first).unionByName(single_sensor_feed(spark, root, second))


TWO_SENSOR_UNION_SQL = """
SELECT reading_id, sensor_id, ts_ms, temperature FROM sensor_readings WHERE sensor_id = 'th-000-000001'
UNION ALL
SELECT reading_id, sensor_id, ts_ms, temperature FROM sensor_readings WHERE sensor_id = 'th-000-000002'
"""


# --- rolling aggregates -------------------------------------------------------------


def rolling_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's lowest temperature so far in arrival order, one row per reading.

    One sliced ordered scan per sensor gives the running minimum and the
    sensor's first reading (id and event time), so a hot sensor is spread over
    many tasks and no per-sensor table is joined back to the rows.
    """
    df = readings(spark, root, ["reading_id", "sensor_id", "temperature", "ingest_ts", "ts_ms"])
    running = running_aggregates(
        df,
        order_by=["ingest_ts", "reading_id", "ts_ms", "temperature"],
        aggregates={
            "min_temperature": ("min", "temperature"),
            "first_reading_id": ("first", "reading_id"),
            "first_ts_ms": ("first", "ts_ms"),
        },
        partition_by=["sensor_id"],
        inclusive=True,
    )
    return running.select("reading_id", "sensor_id", "first_reading_id", "first_ts_ms", "min_temperature")


ROLLING_MIN_TEMPERATURE_SQL = """
SELECT reading_id, sensor_id,
       first_value(reading_id) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id, ts_ms, temperature NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_reading_id,
       first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id, ts_ms, temperature NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts_ms,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id, ts_ms, temperature NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM sensor_readings
"""


# --- event-time lateness in arrival order --------------------------------------------


def _readings_closed_flags(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Readings with their hour window and whether it had closed (5 s disorder) on arrival."""
    from tidemark.operators.closing import with_closed_flags

    df = read_table(spark, root, "sensor_readings", columns)
    return with_closed_flags(df, ["ingest_ts", "reading_id"], "ts_ms", HOUR_MS, [5000])


def hourly_high_low_late_split(spark: SparkSession, root: str, late_path: str | None = None) -> DataFrame:
    """Hourly high, low and count per sensor under a 5 s watermark on arrival order.

    A reading is late when the largest earlier event time ``m`` reaches its
    hour's end plus 5 s; late readings are written unchanged to ``late_path``.
    """
    from tidemark.session import scratch_path
    from tidemark.sinks.files import write_side_output

    late_path = late_path or scratch_path(spark, "hourly_high_low_late_split/late")
    df = _readings_closed_flags(spark, root)
    late = F.col("closed_after_5000")
    write_side_output(df.where(late).select("reading_id", "sensor_id", "ts_ms", "temperature", "ingest_ts"), late_path)
    return (
        df.where(~late)
        .groupBy("sensor_id", "window_start_ms", "window_end_ms")
        .agg(*high_low("temperature"), F.count(F.lit(1)).alias("row_count"))
    )


_READINGS_WATERMARK_SQL = """
WITH m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS s
  FROM sensor_readings
)"""

HOURLY_HIGH_LOW_LATE_SPLIT_SQL = _READINGS_WATERMARK_SQL + """
SELECT sensor_id, s AS window_start_ms, s + 3600000 AS window_end_ms,
       max(temperature) AS high, min(temperature) AS low, count(*) AS row_count
FROM m WHERE m IS NULL OR m < s + 3600000 + 5000 GROUP BY ALL"""


def late_reading_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour, readings on time and readings after the hour closed (5 s watermark)."""
    df = _readings_closed_flags(spark, root, ["reading_id", "ts_ms", "ingest_ts"])
    late = F.col("closed_after_5000")
    return df.groupBy("window_start_ms").agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))


LATE_READING_COUNTS_HOURLY_SQL = _READINGS_WATERMARK_SQL + """
SELECT s AS window_start_ms, count(*) FILTER (WHERE m IS NULL OR m < s + 3605000) AS on_time,
       count(*) FILTER (WHERE m >= s + 3605000) AS late
FROM m GROUP BY ALL"""


def hourly_high_low_records(spark: SparkSession, root: str) -> DataFrame:
    """Hourly high/low results as record text with the window bounds as timestamps."""
    from tidemark.functions.text import high_low_text

    df = hourly_high_low(spark, root)
    return df.select(
        "sensor_id",
        "window_start_ms",
        high_low_text(F.col("sensor_id"), F.col("high"), F.col("low"), F.col("window_start_ms"), F.col("window_end_ms")).alias(
            "record"
        ),
    )


def _ts_text_sql(ms: str) -> str:
    return (
        f"strftime(make_timestamp({ms} * 1000), '%Y-%m-%d %H:%M:%S') || '.' || "
        f"CASE WHEN ({ms} % 1000 + 1000) % 1000 = 0 THEN '0' "
        f"ELSE rtrim(lpad(CAST(({ms} % 1000 + 1000) % 1000 AS VARCHAR), 3, '0'), '0') END"
    )


HOURLY_HIGH_LOW_RECORDS_SQL = f"""
WITH h AS ({HOURLY_HIGH_LOW_SQL})
SELECT sensor_id, window_start_ms,
       'HighLowTemp{{id=''' || sensor_id || ''', high=' || coalesce(CAST(high AS VARCHAR), 'null')
       || ', low=' || coalesce(CAST(low AS VARCHAR), 'null')
       || ', windowStart=' || {_ts_text_sql("window_start_ms")}
       || ', windowEnd=' || {_ts_text_sql("window_end_ms")} || '}}' AS record
FROM h
"""
