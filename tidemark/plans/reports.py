"""Reports on sensors: data quality, hourly temperatures and cold spells.

Each job takes a session and the folder holding the tables.  A sensor may hold a
large share of all readings, so rows are combined per sensor and hour before
anything is put together per sensor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import accumulate_by_window, process_window
from tidemark.operators.windows import window_start_ms
from tidemark.plans.topics import COORDINATES, READING_TOPICS, parse_records
from tidemark.session import scratch_path
from tidemark.sinks.files import write_side_output
from tidemark.sources import read_table

HOUR_MS = 3_600_000
FREEZING = 32.0
# Values that sensors send in place of a temperature when they are faulty.
FAULT_CODES = (-999.9, 3276.7)


def _measured(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a real temperature, and the hour they lie in."""
    df = read_table(spark, root, "sensor_readings", ["sensor_id", "ts_ms", "temperature"])
    return measured(df).withColumn("window_start_ms", window_start_ms("ts_ms", HOUR_MS))


def measured(readings: DataFrame) -> DataFrame:
    """Those of the readings, a table or a stream, that have a real temperature."""
    return readings.where(F.col("temperature").isNotNull() & ~F.col("temperature").isin(*FAULT_CODES))


def sensor_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: redelivered, missing and faulty values, misspelled ids, the latest arrival and the longest silence.

    Ids that differ only in case or outer spaces name one sensor.
    """
    sensor = F.lower(F.trim("sensor_id"))
    df = read_table(spark, root, "sensor_readings").withColumn("sensor", sensor)
    counts = df.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("reading_id").alias("readings"),
        F.count_if(F.col("temperature").isNull()).alias("missing"),
        F.count_if(F.col("temperature").isin(*FAULT_CODES)).alias("faulty"),
        F.count_if(F.col("sensor_id") != F.col("sensor")).alias("misspelled"),
        F.max(F.unix_millis("ingest_ts") - F.col("ts_ms")).alias("max_delay_ms"),
    )
    hour = window_start_ms("ts_ms", HOUR_MS).alias("hour")
    in_hour = Window.partitionBy("sensor", "hour").orderBy("ts_ms")
    over_hours = Window.partitionBy("sensor").orderBy("hour")
    silences = (
        df.select("sensor", hour, "ts_ms").distinct()
        .withColumn("silence", F.col("ts_ms") - F.lag("ts_ms").over(in_hour))
        .groupBy("sensor", "hour").agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.max("silence").alias("silence"))
        .withColumn("before", F.col("first") - F.lag("last").over(over_hours))
        .groupBy(F.col("sensor").alias("of")).agg(F.max(F.greatest("silence", "before")).alias("longest_silence_ms"))
    )
    return counts.join(silences, F.col("sensor").eqNullSafe(F.col("of")), "left").drop("of")


SENSOR_HEALTH_REPORT_SQL = """
WITH r AS (SELECT *, lower(trim(sensor_id)) AS sensor FROM sensor_readings),
g AS (
  SELECT sensor, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor ORDER BY ts_ms) AS silence
  FROM (SELECT DISTINCT sensor, ts_ms FROM r)
), s AS (SELECT sensor, max(silence) AS longest_silence_ms FROM g GROUP BY sensor),
c AS (
  SELECT sensor, count(*) AS row_count, count(DISTINCT reading_id) AS readings,
         count(*) FILTER (WHERE temperature IS NULL) AS missing,
         count(*) FILTER (WHERE temperature IN (-999.9, 3276.7)) AS faulty,
         count(*) FILTER (WHERE sensor_id <> sensor) AS misspelled,
         max(CAST(floor((epoch_us(ingest_ts) - ts_ms * 1000) / 1000) AS BIGINT)) AS max_delay_ms
  FROM r GROUP BY sensor
)
SELECT c.*, longest_silence_ms FROM c JOIN s ON c.sensor IS NOT DISTINCT FROM s.sensor
"""


def plant_hourly_report(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Hourly high and low per sensor over collector readings and topic messages, with the rows of each.

    Payloads that are malformed or null go to ``quarantine_path``.
    """
    quarantine_path = quarantine_path or scratch_path(spark, "plant_hourly_report/quarantine")
    records = read_table(spark, root, "topic_records").where(F.col("topic").isin(READING_TOPICS))
    valid, malformed = parse_records(records.dropDuplicates(COORDINATES))
    write_side_output(malformed, quarantine_path)
    columns = ["sensor_id", "ts_ms", "temperature"]
    both = read_table(spark, root, "sensor_readings", columns).withColumn("collected", F.lit(True)).unionByName(
        valid.select(*columns).withColumn("collected", F.lit(False))
    )
    real = F.when(~F.col("temperature").isin(*FAULT_CODES), F.col("temperature"))
    return both.groupBy("sensor_id", window_start_ms("ts_ms", HOUR_MS).alias("window_start_ms")).agg(
        F.max(real).alias("high"), F.min(real).alias("low"),
        F.count_if("collected").alias("collector_rows"), F.count_if(~F.col("collected")).alias("topic_rows"),
    )


def freezing_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of readings below 32 degrees of each sensor, and when it recovered.

    Runs are found within each hour.  Only an hour's first and last run can go on
    in another hour, so at most two rows per sensor and hour are joined up.
    """
    hour = ["sensor_id", "window_start_ms"]
    in_hour = Window.partitionBy(*hour).orderBy("ts_ms", "temperature")
    cold = F.col("temperature") < FREEZING
    turned = F.coalesce(F.lag(cold).over(in_hour) != cold, F.lit(False)).cast("int")
    runs = (
        _measured(spark, root).withColumn("turned", turned).withColumn("run", F.sum("turned").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*hour, "run").agg(
            F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.min("temperature").alias("lowest"), F.count(F.lit(1)).alias("readings"),
        )
        .withColumn("cold", F.col("lowest") < FREEZING)
        .withColumn("recovered_ms", F.lead("start_ms").over(Window.partitionBy(*hour).orderBy("run")))
    )
    columns = ["sensor_id", "start_ms", "end_ms", "recovered_ms", "lowest", "readings"]
    at_edge = (F.col("run") == 0) | F.col("recovered_ms").isNull()
    by_time = Window.partitionBy("sensor_id").orderBy("window_start_ms", "run")
    begins = (F.col("run") > 0) | F.coalesce(F.lag("cold").over(by_time) != F.col("cold"), F.lit(True))
    joined = (
        runs.where(at_edge).withColumn("begins", begins.cast("int")).withColumn("next_ms", F.lead("start_ms").over(by_time))
        .withColumn("spell", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where("cold").groupBy("sensor_id", "spell").agg(
            F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
            F.max_by(F.coalesce("recovered_ms", "next_ms"), F.struct("window_start_ms", "run")).alias("recovered_ms"),
            F.min("lowest").alias("lowest"), F.sum("readings").alias("readings"),
        )
    )
    return joined.select(*columns).unionByName(runs.where(~at_edge & F.col("cold")).select(*columns))


FREEZING_SPELLS_SQL = """
WITH o AS (
  SELECT sensor_id, ts_ms, temperature, temperature < 32 AS cold,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature)
         - row_number() OVER (PARTITION BY sensor_id, temperature < 32 ORDER BY ts_ms, temperature) AS run,
         lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, temperature) AS next_ms
  FROM sensor_readings WHERE temperature IS NOT NULL AND temperature NOT IN (-999.9, 3276.7)
)
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       CASE WHEN count(*) = count(next_ms) THEN max(next_ms) END AS recovered_ms,
       min(temperature) AS lowest, count(*) AS readings
FROM o WHERE cold GROUP BY sensor_id, run
"""


class Trend:
    """Least-squares slope of temperature over time, in degrees per hour, from mergeable centred sums."""

    def create(self):
        return (0, 0.0, 0.0, 0.0, 0.0)

    def add(self, acc, rows: pd.DataFrame):
        t = (rows["ts_ms"].to_numpy() - rows["window_start_ms"].to_numpy()).astype(np.float64)
        y = rows["temperature"].to_numpy(dtype=np.float64)
        mean_t, mean_y = float(t.sum()) / len(t), float(y.sum()) / len(y)
        dt = t - mean_t
        return self.merge(acc, (len(t), mean_t, mean_y, float(dt @ dt), float(dt @ (y - mean_y))))

    def merge(self, a, b):
        if not a[0] or not b[0]:
            return a if a[0] else b
        n, dt, dy = a[0] + b[0], b[1] - a[1], b[2] - a[2]
        share = b[0] / n
        return (n, a[1] + dt * share, a[2] + dy * share, a[3] + b[3] + dt * dt * a[0] * share, a[4] + b[4] + dt * dy * a[0] * share)

    def result(self, acc) -> dict:
        # Times are whole milliseconds: if any two differ, their squares sum to at least a half.
        return {"readings": acc[0], "trend": acc[4] / acc[3] * HOUR_MS if acc[3] > 0.25 else None}


def hourly_temperature_trend(spark: SparkSession, root: str, accumulator=None, result: str = "readings bigint, trend double") -> DataFrame:
    """How fast each sensor's temperature rises or falls in each hour, or any other mergeable aggregate of its readings."""
    df = _measured(spark, root).drop("window_start_ms")
    found = accumulate_by_window(df, ["sensor_id"], "ts_ms", HOUR_MS, accumulator or Trend(), ["ts_ms", "temperature"], result)
    return found.drop("window_end_ms")


def time_weighted_mean(sensor_id: str, start_ms: int, end_ms: int, rows: pd.DataFrame) -> dict:
    """Mean temperature when each reading holds until the next, and the last until the hour's end."""
    times, temperatures = rows["ts_ms"].to_numpy(), rows["temperature"].to_numpy()
    order = np.lexsort((temperatures, times))
    times = times[order]
    held = np.empty_like(times)
    held[:-1], held[-1] = times[1:] - times[:-1], end_ms - times[-1]
    covered = end_ms - int(times[0])
    return {"covered_ms": covered, "avg_temperature": float(temperatures[order] @ held) / covered}


def hourly_time_weighted_temperature(
    spark: SparkSession, root: str, fn=time_weighted_mean, result: str = "covered_ms bigint, avg_temperature double"
) -> DataFrame:
    """Each sensor's mean temperature per hour weighted by time, or any other function of an hour's readings and bounds."""

    def applied(group: tuple, rows: pd.DataFrame) -> dict:
        sensor_id, start = group
        return {"sensor_id": sensor_id, "window_start_ms": start, **fn(sensor_id, start, start + HOUR_MS, rows)}

    schema = f"sensor_id string, window_start_ms bigint, {result}"
    return process_window(_measured(spark, root), ["sensor_id"], "window_start_ms", applied, schema)
