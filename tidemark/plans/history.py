"""The history of stored tables that readings update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import lasting_path
from tidemark.sinks.history import ValueHistory
from tidemark.sources import read_table

UPDATE_ORDER = ["ingest_ts", "reading_id", "ts_ms", "temp", "id"]


def temperature_updates(readings: DataFrame) -> DataFrame:
    """What readings set in the temps table; those without a temperature set nothing."""
    return readings.where(F.col("temperature").isNotNull()).select(
        F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), "ingest_ts", "reading_id", "ts_ms"
    )


def stored_history(spark: SparkSession, root: str, target: str | None = None) -> ValueHistory:
    """The history of the temps table of ``root``, by default in one lasting folder, begun if need be."""
    history = ValueHistory(spark, target or lasting_path(spark, "temps-history", root), "id", "temp", "ingest_ts", UPDATE_ORDER)
    if not history.started():
        history.start(read_table(spark, root, "temps"), temperature_updates(read_table(spark, root, "sensor_readings")))
    return history


def temps_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Which temperature the temps table held for each sensor, from when until when.

    The readings are applied to the stored table in order of arrival.  A second
    run on the same readings adds nothing.
    """
    history = stored_history(spark, root, target)
    history.apply(temperature_updates(read_table(spark, root, "sensor_readings")))
    return history.periods()


TEMPS_HISTORY_SQL = """
WITH held AS (
  SELECT sensor_id AS id, arg_max(temperature, (reading_id, ts_ms, temperature)) AS temp, ingest_ts AS valid_from
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, ingest_ts
  UNION ALL
  SELECT id, temp, NULL FROM temps
), begun AS (
  SELECT *, row_number() OVER w = 1 OR lag(temp) OVER w IS DISTINCT FROM temp AS begins
  FROM held WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, temp, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM begun WHERE begins
"""
