"""Stateful stream operators against the batch operators on files fed one per micro-batch."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.lateness import followup_timer_firings, with_watermark_position
from tidemark.operators.scan import running_aggregates
from tidemark.plans.reports import HOUR_MS, Trend
from tidemark.streaming.runner import run_batches
from tidemark.streaming.stateful import (
    GROUP_SLOTS,
    accumulate_stream,
    buffered_count_stream,
    followup_timer_stream,
    running_min_stream,
    use_rocksdb_state,
)


def _feed(spark, batches, schema):
    """Write each batch of rows as its own file, in order, into a new folder."""
    folder = tempfile.mkdtemp(prefix="tidemark-feed-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:04d}"))
    return folder


def _run(stream, name):
    out = tempfile.mkdtemp(prefix="tidemark-out-")
    q = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(out, "data"))
        .option("checkpointLocation", os.path.join(out, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return stream.sparkSession.read.parquet(os.path.join(out, "data"))


SCHEMA = "sensor_id string, seq long, ts_ms long, temperature double"


def test_running_min_stream_equals_batch(spark):
    use_rocksdb_state(spark)
    rows = [("a", 1, 10, 5.0), ("b", 2, 11, None), ("a", 3, 12, 7.0), ("a", 4, 13, 2.0),
            ("b", 5, 14, -1.0), ("a", 6, 15, None), ("c", 7, 16, 3.0), ("b", 8, 17, 4.0)]
    batches = [rows[0:3], rows[3:5], rows[5:8]]
    folder = _feed(spark, batches, SCHEMA)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    got = _run(running_min_stream(stream, "sensor_id", ["seq"], "temperature", ["seq", "ts_ms"]), "running_min")
    batch = running_aggregates(
        spark.createDataFrame(rows, SCHEMA), ["seq"],
        {"m": ("min", "temperature"), "f": ("first", "seq"), "t": ("first", "ts_ms")},
        partition_by=["sensor_id"], inclusive=True,
    )
    want = {(r.sensor_id, r.seq, r.m, r.f, r.t) for r in batch.collect()}
    assert {(r.sensor_id, r.row, r.min_value, r.first_seq, r.first_ts_ms) for r in got.collect()} == want


def test_running_min_of_a_key_with_many_rows_leaves_in_pieces(spark):
    """A key has more rows in one micro-batch than are returned at once, some without a value or a time."""
    use_rocksdb_state(spark)
    n = 230_000
    folder = tempfile.mkdtemp(prefix="tidemark-feed-")
    rows = spark.range(n).selectExpr("'a' AS sensor_id", "id AS seq", "if(id % 7 = 0, null, id) AS ts_ms", "if(id % 5 = 0, null, cast(-id AS double)) AS temperature")
    rows.orderBy(F.hash("seq")).coalesce(1).write.parquet(f"{folder}/part")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/part")
    lows = running_min_stream(stream, "sensor_id", ["ts_ms", "seq"], "temperature", ["seq"])
    got = _run(lows, "running_min")
    order = Window.partitionBy("sensor_id").orderBy("ts_ms", "seq")
    want = rows.select("sensor_id", F.col("seq").alias("row"), F.min("temperature").over(order).alias("min_value"), F.lit(0).cast("long").alias("first_seq"))
    assert got.count() == n and got.select(*want.columns).exceptAll(want).isEmpty()


def test_accumulators_of_many_groups_share_a_state_entry(spark):
    use_rocksdb_state(spark)
    folder, out = tempfile.mkdtemp(prefix="tidemark-feed-"), tempfile.mkdtemp(prefix="tidemark-out-")
    spark.range(3000).selectExpr("concat('s', id % 1000) AS sensor_id", "id AS ts_ms", "cast(id AS double) AS temperature").write.parquet(f"{folder}/part")
    stream = spark.readStream.schema("sensor_id string, ts_ms long, temperature double").parquet(f"{folder}/part")
    trends = accumulate_stream(stream, ["sensor_id"], "ts_ms", HOUR_MS, Trend(), ["ts_ms", "temperature"], "readings long, trend double")
    query = run_batches(trends, lambda batch, _: batch.write.mode("append").parquet(f"{out}/data"), f"{out}/ckpt", output_mode="update")
    assert [r.readings for r in spark.read.parquet(f"{out}/data").collect()] == [3] * 1000
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= GROUP_SLOTS


def test_followup_timer_stream_one_row_per_batch(spark):
    use_rocksdb_state(spark)
    seconds = [1, 1, 6, 7, 30]
    batches = [[("a", i, s * 1000, 0.0)] for i, s in enumerate(seconds)]
    folder = _feed(spark, batches, SCHEMA)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    got = Counter((r.sensor_id, r.fire_ms) for r in _run(followup_timer_stream(stream, "sensor_id", "ts_ms", 5000), "t").collect())
    # The engine has no end-of-input flush: timers beyond the last watermark stay pending.
    df = spark.createDataFrame([("a", i, s * 1000) for i, s in enumerate(seconds)], "sensor_id string, seq long, ts_ms long")
    with_m = with_watermark_position(df, ["seq"])
    now = with_m.withColumn("now", F.coalesce(F.col("m") >= F.col("ts_ms") + 5001, F.lit(False)))
    batch = followup_timer_firings(now, "sensor_id", "ts_ms", "now", 5000)
    closed = Counter((r.key, r.fire_ms) for r in batch.collect() if r.fire_ms < 30_000)
    assert got == closed


def test_buffered_count_stream_reports_cumulative_counts(spark):
    import time

    use_rocksdb_state(spark)
    folder = _feed(spark, [[("a", i, i, 0.0)] * 3 for i in range(2)], SCHEMA)
    stream = spark.readStream.schema(SCHEMA).parquet(folder)
    out = tempfile.mkdtemp(prefix="tidemark-out-")
    # Processing-time timers keep a stream alive, so it runs on a trigger and is stopped.
    q = (
        buffered_count_stream(stream, "sensor_id", 0)
        .writeStream.format("parquet")
        .option("path", os.path.join(out, "data"))
        .option("checkpointLocation", os.path.join(out, "ckpt"))
        .trigger(processingTime="500 milliseconds")
        .start()
    )
    try:
        deadline = time.time() + 90
        while time.time() < deadline:
            done = os.path.join(out, "data", "_spark_metadata")
            if os.path.isdir(done) and any(not n.startswith(".") for n in os.listdir(done)):
                if spark.read.parquet(os.path.join(out, "data")).count() > 0:
                    break
            time.sleep(1)
    finally:
        q.stop()
    got = spark.read.parquet(os.path.join(out, "data")).collect()
    assert got and all(r.reading_count == 6 for r in got)


LOGINS = "user_id string, login_id long, ip_addr string, event_type string, ts_ms long"


def test_three_in_a_row_stream_matches_batch(spark):
    from tidemark.operators.patterns import three_in_a_row
    from tidemark.streaming.stateful import three_in_a_row_stream

    use_rocksdb_state(spark)
    rows = [
        ("u1", 1, "0.0.0.0", "fail", 2000), ("u1", 2, "0.0.0.1", "fail", 3000), ("u2", 7, None, "fail", 3100),
        ("u1", 3, "0.0.0.2", "fail", 4000), ("u1", 4, "0.0.0.3", "fail", 4500), ("u2", 8, None, "success", 3200),
        ("u2", 9, None, "fail", 3300), ("u2", 10, None, "fail", 3400), ("u1", 5, "x", "fail", 20000),
        ("u2", 11, None, "fail", 40000), ("u1", 6, "y", "fail", 60000),
    ]
    # Arrival in batches, slightly out of time order inside a batch; the last row moves the watermark on.
    batches = [[rows[1], rows[0], rows[2]], [rows[3], rows[5], rows[4]], [rows[6], rows[7], rows[8]], [rows[9]], [rows[10]]]
    folder = _feed(spark, batches, LOGINS)
    stream = spark.readStream.schema(LOGINS).option("maxFilesPerTrigger", 1).parquet(folder)
    fail = F.col("event_type") == "fail"
    got = _run(three_in_a_row_stream(stream, "user_id", "ts_ms", "login_id", fail, 5000, ["ip_addr"]), "pattern")
    batch = three_in_a_row(spark.createDataFrame(rows, LOGINS), "user_id", "ts_ms", "login_id",
                           F.coalesce(fail, F.lit(False)), 5000, ["login_id"])
    want = {(r.user_id, r.first_login_id, r.second_login_id, r.third_login_id) for r in batch.collect()}
    assert {(r.user_id, r.first_login_id, r.second_login_id, r.third_login_id) for r in got.collect()} == want
    assert want == {("u1", 1, 2, 3), ("u1", 2, 3, 4)}


def test_open_windows_share_state_entries(spark):
    from tidemark.streaming.runner import run_to_files
    from tidemark.streaming.stateful import WINDOW_SLOTS, early_count_stream

    use_rocksdb_state(spark)
    folder = _feed(spark, [[(f"k{i % 40}", i, i * 1000, 0.0) for i in range(2000)]], SCHEMA)
    out = tempfile.mkdtemp(prefix="tidemark-out-")
    counts = early_count_stream(spark.readStream.schema(SCHEMA).parquet(folder), "sensor_id", "ts_ms", 5000, 1000)
    query = run_to_files(counts, f"{out}/counts", f"{out}/_checkpoint")
    kept = [step["numRowsTotal"] for progress in query.recentProgress for step in progress["stateOperators"]]
    assert 0 < max(kept) <= 4 * WINDOW_SLOTS  # a slot has its windows and a timer, which is listed twice
    found = spark.read.parquet(f"{out}/counts")
    assert found.count() == 2000 and found.where("is_final").count() == 1995  # the last five rows' windows are still open
