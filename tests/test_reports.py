"""Sensor reports against the same figures taken by DuckDB from the stored tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duckdb_rows
from tidemark.plans import reports, topics

REAL = """WITH r AS (
  SELECT sensor_id, ts_ms, temperature, ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS s
  FROM sensor_readings WHERE temperature IS NOT NULL AND temperature NOT IN (-999.9, 3276.7)
)"""

TREND_SQL = REAL + """
SELECT sensor_id, s, count(*), CASE WHEN min(ts_ms) < max(ts_ms) THEN regr_slope(temperature, (ts_ms - s) / 3600000.0) END
FROM r GROUP BY sensor_id, s"""

TIME_WEIGHTED_SQL = REAL + """
, h AS (
  SELECT *, coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id, s ORDER BY ts_ms, temperature), s + 3600000) - ts_ms AS held FROM r
)
SELECT sensor_id, s, CAST(sum(held) AS BIGINT), sum(temperature * held) / sum(held) FROM h GROUP BY sensor_id, s"""

PLANT_SQL = topics._PARSED_SQL + """
, b AS (
  SELECT sensor_id, ts_ms, temperature, 1 AS c FROM sensor_readings
  UNION ALL SELECT sensor_id, ts_ms, temperature, 0 FROM v
)
SELECT sensor_id, ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS s, CAST(sum(c) AS BIGINT) * 1000000 + CAST(sum(1 - c) AS BIGINT),
       max(temperature) FILTER (WHERE temperature NOT IN (-999.9, 3276.7))
       + min(temperature) FILTER (WHERE temperature NOT IN (-999.9, 3276.7)) / 1024
FROM b GROUP BY sensor_id, s"""


def _equal(got, want):
    got, want = {tuple(r[:2]): tuple(r[2:]) for r in got}, {tuple(r[:2]): tuple(r[2:]) for r in want}
    assert got.keys() == want.keys() and got
    for key, (count, value) in want.items():
        assert got[key][0] == count
        assert got[key][1] == (None if value is None else pytest.approx(value, rel=1e-6, abs=1e-6)), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_reports(spark, folder):
    root = os.path.join(data_dir(), folder)
    trend = reports.hourly_temperature_trend(spark, root).select("sensor_id", "window_start_ms", "readings", "trend")
    _equal(trend.collect(), duckdb_rows(root, TREND_SQL)[1])
    _equal(reports.hourly_time_weighted_temperature(spark, root).collect(), duckdb_rows(root, TIME_WEIGHTED_SQL)[1])
    plant = reports.plant_hourly_report(spark, root).selectExpr(
        "sensor_id", "window_start_ms", "collector_rows * 1000000 + topic_rows", "high + low / 1024"
    )
    _equal(plant.collect(), duckdb_rows(root, PLANT_SQL)[1])
