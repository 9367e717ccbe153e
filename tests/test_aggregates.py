"""User accumulators per window against built-in aggregates."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators.aggregates import accumulate_by_window, process_window
from tidemark.operators.windows import exact_mean, with_tumbling_window
from tidemark.sources import read_table


def test_accumulator_matches_builtin(spark):
    # Defined inside the test so it is shipped to the workers by value.
    class MeanAndRange:
        """Sum, count, minimum and maximum of temperature, merged across tasks."""

        def create(self):
            return (Decimal(0), 0, None, None)

        def add(self, acc, rows):
            values = rows["temperature"].dropna()
            total, n, lo, hi = acc
            if len(values):
                total += sum(Decimal(repr(float(v))) for v in values)
                n += len(values)
                lo = min(values.min(), lo) if lo is not None else values.min()
                hi = max(values.max(), hi) if hi is not None else values.max()
            return (total, n, lo, hi)

        def merge(self, a, b):
            lo = [x for x in (a[2], b[2]) if x is not None]
            hi = [x for x in (a[3], b[3]) if x is not None]
            return (a[0] + b[0], a[1] + b[1], min(lo) if lo else None, max(hi) if hi else None)

        def result(self, acc):
            total, n, lo, hi = acc
            return {"mean": float(total / n) if n else None, "low": lo, "high": hi}

    df = read_table(spark, os.path.join(data_dir(), "sf0.01"), "sensor_readings").repartition(7)
    got = accumulate_by_window(
        df, ["sensor_id"], "ts_ms", 3_600_000, MeanAndRange(), ["temperature"], "mean double, low double, high double"
    )
    want = with_tumbling_window(df, "ts_ms", 3_600_000).groupBy("sensor_id", "window_start_ms").agg(
        exact_mean("temperature").alias("mean"), F.min("temperature").alias("low"), F.max("temperature").alias("high")
    )
    g = {(r.sensor_id, r.window_start_ms): (r.mean, r.low, r.high) for r in got.collect()}
    w = {(r.sensor_id, r.window_start_ms): (r.mean, r.low, r.high) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        gm, wm = g[k][0], w[k][0]
        assert (gm is None and wm is None) or abs(gm - wm) <= 1e-9 * max(1.0, abs(wm))
        assert g[k][1:] == w[k][1:]


def test_process_window_sees_whole_window(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1000, 3.0), ("a", 6000, 5.0), ("b", 100, None)],
                               "id string, ts_ms long, t double")
    df = with_tumbling_window(df, "ts_ms", 5000)

    def report(key, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]], "window_end_ms": [int(key[1]) + 5000], "mean": [rows["t"].mean()]})

    out = process_window(df, ["id"], "window_start_ms", report, "id string, window_end_ms long, mean double")
    got = {(r.id, r.window_end_ms): r.mean for r in out.collect()}
    assert got[("a", 5000)] == 2.0 and got[("a", 10000)] == 5.0
    assert got[("b", 5000)] is None or got[("b", 5000)] != got[("b", 5000)]


def test_scattered_rows_of_a_window_are_added_together(spark):
    class Calls:
        def create(self):
            return (0, 0)

        def add(self, acc, rows):
            return (acc[0] + 1, acc[1] + len(rows))

        def merge(self, a, b):
            return (a[0] + b[0], a[1] + b[1])

        def result(self, acc):
            return {"calls": acc[0], "readings": acc[1]}

    df = spark.range(0, 4000, 1, 8).selectExpr("nullif(concat('s', id % 40), 's0') AS id", "id AS ts_ms")
    got = accumulate_by_window(df, ["id"], "ts_ms", 2000, Calls(), ["ts_ms"], "calls long, readings long").collect()
    assert len(got) == 80 and {(r.calls, r.readings) for r in got} == {(1, 50)}


def test_process_window_takes_one_row_results_and_large_windows(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr("if(id % 3 = 0, null, 'a') AS id", "timestamp_seconds(id) AS at", "id AS n")
    df = df.withColumn("window", F.window("at", "5 hours"))

    def report(key, rows: pd.DataFrame) -> dict:
        return {"id": key[0], "readings": len(rows), "total": int(rows["n"].sum()), "none": None if key[0] else 2**53 + 1}

    got = process_window(df, ["id"], "window", report, "id string, readings long, total long, none long").collect()
    want = df.groupBy("id", "window").agg(F.count("*"), F.sum("n")).drop("window").collect()
    assert {tuple(r)[:3] for r in got} == {tuple(r) for r in want} and len(got) == 4
    assert {(r.id, r.none) for r in got} == {("a", None), (None, 2**53 + 1)}
