"""Sinks, streams and record formats: replays, restarts, round trips and bounds."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators.lifecycle import map_with_lifecycle
from tidemark.plans import exports, logins, readings
from tidemark.sinks.files import write_batch
from tidemark.sinks.stores import hash_fields, write_documents, write_hash_fields
from tidemark.sinks.tables import SnapshotTable
from tidemark.sources import SCHEMAS, read_table, stream_table
from tidemark.streaming.runner import run_batches, run_to_files


def _sf001():
    return os.path.join(data_dir(), "sf0.01")


def _scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


UPDATES = [
    ("a", 1.0, 1, 1), ("a", 2.0, 2, 2), ("b", 5.0, 1, 3), ("c", 7.0, 3, 4), ("a", 0.5, 0, 5),
]


def test_snapshot_upsert_is_idempotent_and_split_invariant(spark):
    base = spark.createDataFrame([("a", 9.0), ("z", None)], "id string, temp double")
    updates = spark.createDataFrame(UPDATES, "id string, temp double, t long, seq long")
    once = SnapshotTable(spark, os.path.join(_scratch(), "t"))
    once.commit(base)
    once.upsert(updates, "id", ["t", "seq"], ["temp"])
    once.upsert(updates, "id", ["t", "seq"], ["temp"])  # a replay
    split = SnapshotTable(spark, os.path.join(_scratch(), "t"))
    split.commit(base)
    split.upsert(updates.where("seq >= 3"), "id", ["t", "seq"], ["temp"])  # later batch first
    split.upsert(updates.where("seq < 3"), "id", ["t", "seq"], ["temp"])
    expected = {("a", 2.0), ("b", 5.0), ("c", 7.0), ("z", None)}
    assert {tuple(r) for r in once.read().select("id", "temp").collect()} == expected
    assert {tuple(r) for r in split.read().select("id", "temp").collect()} == expected


def test_upsert_latest_temps_replay_leaves_table(spark):
    target = os.path.join(_scratch(), "temps")
    first = {tuple(r) for r in exports.upsert_latest_temps(spark, _sf001(), target).collect()}
    second = {tuple(r) for r in exports.upsert_latest_temps(spark, _sf001(), target).collect()}
    assert first == second
    assert len(SnapshotTable(spark, target).versions()) == 1


def test_an_upsert_writes_its_own_rows_only(spark):
    table = SnapshotTable(spark, os.path.join(_scratch(), "t"))
    table.commit(spark.range(5000).selectExpr("cast(id AS string) AS id", "0.0 AS temp"))
    for i in range(3):
        updates = spark.createDataFrame([("7", float(i), i), (f"new{i}", 1.0, i)], "id string, temp double, seq long")
        table.upsert(updates, "id", ["seq"], ["temp"])
    assert len(table.versions()) == 1
    assert spark.read.parquet(f"{table.path}/changes/v=00000001").count() == 6
    assert table.read().count() == 5003 and table.read().where("id = '7'").first().temp == 2.0


def test_changes_are_folded_in_once_they_outgrow_the_table(spark):
    table = SnapshotTable(spark, os.path.join(_scratch(), "t"))
    table.commit(spark.createDataFrame([("a", 0.0)], "id string, temp double"))
    for i in range(2 * table.FEWEST_CHANGES + 2):
        before = table.read()
        updates = spark.createDataFrame([("a", float(i), i), (f"k{i}", 1.0, i)], "id string, temp double, seq long")
        table.upsert(updates, "id", ["seq"], ["temp"])
        assert before.count() == i + 1  # those who still read the copy before find it
    assert 1 < table.versions()[-1] < 4 and table.read().count() == 2 * table.FEWEST_CHANGES + 3
    table.upsert(spark.createDataFrame([("a", -1.0, 0)], "id string, temp double, seq long"), "id", ["seq"], ["temp"])
    assert table.read().where("id = 'a'").first().temp == 2 * table.FEWEST_CHANGES + 1


def test_hash_fields_last_write_wins_and_null_text(spark):
    df = spark.createDataFrame(
        [("s1", 1.0, 1), ("s1", None, 2), ("s2", 1e7, 1), ("s2", 3.5, 0)], "sensor_id string, temperature double, seq long"
    )
    from tidemark.functions.text import plain_double_text

    fields = hash_fields(df, "sensor", "sensor_id", F.coalesce(plain_double_text(F.col("temperature")), F.lit("null")), ["seq"])
    store = os.path.join(_scratch(), "hash")
    write_hash_fields(fields, store_path=store)
    write_hash_fields(fields, store_path=store)
    got = {tuple(r) for r in SnapshotTable(spark, store).read().select("hash", "field", "value").collect()}
    assert got == {("sensor", "s1", "null"), ("sensor", "s2", "10000000.0")}


def test_hash_fields_through_a_client(spark):
    log = os.path.join(_scratch(), "commands.jsonl")

    # A stand-in for a key-value client, made up for the test: it appends
    # commands to a file.  Defined here so it is shipped to the workers by value.
    class RecordingPipeline:
        def __init__(self, path):
            self.path = path
            self.commands = []

        def hset(self, name, key, value):
            self.commands.append([name, key, value])

        def execute(self):
            with open(self.path, "a") as fh:
                for c in self.commands:
                    fh.write(json.dumps(c) + "\n")
            self.commands = []

    class RecordingClient:
        def __init__(self, path):
            self.path = path

        def pipeline(self):
            return RecordingPipeline(self.path)

    df = spark.createDataFrame([("s1", "1.0", 1), ("s1", "2.0", 2)], "sensor_id string, v string, seq long")
    fields = hash_fields(df, "sensor", "sensor_id", F.col("v"), ["seq"])
    write_hash_fields(fields, client_factory=lambda: RecordingClient(log))
    with open(log) as fh:
        assert [json.loads(line) for line in fh] == [["sensor", "s1", "2.0"]]


def test_documents_with_ids_upsert_and_without_ids_append(spark):
    docs = spark.createDataFrame(
        [("sensor", 1, '{"data":"x"}', 1), ("sensor", 1, '{"data":"y"}', 2), ("sensor", 2, '{"data":"z"}', 1)],
        "index string, doc_id long, document string, t long",
    )
    by_id = os.path.join(_scratch(), "idx")
    write_documents(docs, index_path=by_id, id_column="doc_id", order_by=["t"])
    write_documents(docs, index_path=by_id, id_column="doc_id", order_by=["t"])
    got = {(r.doc_id, r.document) for r in SnapshotTable(spark, by_id).read().collect()}
    assert got == {(1, '{"data":"y"}'), (2, '{"data":"z"}')}
    appended = os.path.join(_scratch(), "log")
    write_documents(docs, index_path=appended)
    write_documents(docs, index_path=appended)
    assert spark.read.parquet(appended).count() == 6


def test_search_documents_round_trip(spark):
    docs = exports.reading_search_documents(spark, _sf001(), index_path=os.path.join(_scratch(), "i"))
    src = {r.reading_id: r for r in read_table(spark, _sf001(), "sensor_readings").collect()}
    for r in docs.limit(500).collect():
        data = json.loads(r.document)["data"]
        s = src[r.reading_id]
        t = "null" if s.temperature is None else np.format_float_positional(s.temperature, unique=True, trim="0")
        assert data == f"SensorReading{{id='{s.sensor_id}', timestamp={s.ts_ms}, temperature={t}}}"


def _part_files(spark, rows, folder, name):
    df = spark.createDataFrame(rows, SCHEMAS["sensor_readings"])
    tmp = os.path.join(_scratch(), "part")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(tmp, part), "rb") as src, open(os.path.join(folder, name), "wb") as dst:
        dst.write(src.read())


def _reading_rows(start, n):
    from datetime import datetime, timezone

    t0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
    return [(start + i, f"th-{i % 3}", 1000 * (start + i), float(i), t0) for i in range(n)]


@pytest.mark.parametrize("interval", [None, "10 seconds"])
def test_stream_copy_resumes_without_loss_or_repeats(spark, interval):
    folder = os.path.join(_scratch(), "in")
    out, ckpt = os.path.join(_scratch(), "out"), os.path.join(_scratch(), "ckpt")
    _part_files(spark, _reading_rows(0, 50), folder, "a.parquet")
    _part_files(spark, _reading_rows(50, 50) + _reading_rows(50, 5), folder, "b.parquet")
    def stream():
        return stream_table(spark, folder, "sensor_readings", file_glob="*.parquet", max_files_per_trigger=1)

    def copy():
        run_to_files(stream(), out, ckpt, interval=interval, stop_when_caught_up=True)

    copy()
    first = spark.read.parquet(out).count()
    _part_files(spark, _reading_rows(100, 20), folder, "c.parquet")
    copy()
    copy()  # nothing new
    got = Counter(r.reading_id for r in spark.read.parquet(out).collect())
    assert first == 105
    assert sum(got.values()) == 125 and all(got[i] == (2 if 50 <= i < 55 else 1) for i in range(120))


def test_batch_folders_are_replaced_on_replay(spark):
    folder = os.path.join(_scratch(), "in")
    out, ckpt = os.path.join(_scratch(), "out"), os.path.join(_scratch(), "ckpt")
    _part_files(spark, _reading_rows(0, 30), folder, "a.parquet")

    def process(batch, batch_id):
        write_batch(batch.select("reading_id"), out, batch_id)

    stream = stream_table(spark, folder, "sensor_readings", file_glob="*.parquet")
    run_batches(stream, process, ckpt)
    # Replaying batch 0 by hand, as a restart after a failed commit would, changes nothing.
    process(spark.read.parquet(os.path.join(folder, "a.parquet")), 0)
    assert spark.read.parquet(out).count() == 30


def test_text_export_lines_equal_formatting(spark):
    out = exports.reading_text_export(spark, _sf001(), out=os.path.join(_scratch(), "export"))
    assert out.count() == read_table(spark, _sf001(), "sensor_readings").count()
    text = spark.read.text(os.path.join(_scratch_parent(out), "text"))
    assert Counter(r.value for r in text.collect()) == Counter(r.line for r in out.collect())


def _scratch_parent(df):
    path = df.inputFiles()[0]
    return path.split("/rows/")[0].replace("file://", "")


def test_lifecycle_runs_setup_and_teardown_once_per_task(spark):
    marks = _scratch()

    def setup(ctx):
        open(os.path.join(marks, f"open-{ctx.partitionId()}-{ctx.attemptNumber()}"), "w").close()
        return None

    def teardown(ctx, state):
        open(os.path.join(marks, f"close-{ctx.partitionId()}-{ctx.attemptNumber()}"), "w").close()

    df = spark.range(0, 1000, numPartitions=4)
    out = map_with_lifecycle(df, lambda b, ctx, st: b, "id long", setup, teardown)
    assert out.count() == 1000
    names = os.listdir(marks)
    assert sorted(n for n in names if n.startswith("open")) == [f"open-{i}-0" for i in range(4)]
    assert sorted(n for n in names if n.startswith("close")) == [f"close-{i}-0" for i in range(4)]


def test_lifecycle_teardown_runs_when_a_task_fails(spark):
    marks = _scratch()

    def fail(batch, ctx, state):
        raise ValueError("made-up failure for the test")

    def teardown(ctx, state):
        open(os.path.join(marks, f"close-{ctx.partitionId()}-{ctx.attemptNumber()}"), "w").close()

    out = map_with_lifecycle(spark.range(0, 10, numPartitions=1), fail, "id long", None, teardown)
    try:
        out.collect()
    except Exception:
        pass
    assert any(n.startswith("close-0") for n in os.listdir(marks))


def _simulate_buffered_counts(clocks, period_us):
    clocks = sorted(clocks)
    fires, i = [], 0
    while i < len(clocks):
        fire = clocks[i] + period_us
        count = sum(1 for c in clocks if c < fire)
        fires.append((fire, count))
        while i < len(clocks) and clocks[i] < fire:
            i += 1
    return fires


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buffered_count_timer_matches_simulation(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = exports.buffered_count_timer(spark, root).select(
        F.unix_micros("fire_ts").alias("f"), "reading_count"
    ).collect()
    clocks = [
        r[0]
        for r in read_table(spark, root, "sensor_readings")
        .where(F.col("sensor_id") == "th-000-000001")
        .select(F.unix_micros("ingest_ts"))
        .collect()
    ]
    assert sorted((r.f, r.reading_count) for r in got) == _simulate_buffered_counts(clocks, 10_000_000)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_ips_within_bound(spark, folder):
    root = os.path.join(data_dir(), folder)
    approx = {(r.user_id, r.window_start_ms): r.approx_distinct_ips for r in logins.distinct_ips_per_user_hour_approx(spark, root).collect()}
    df = read_table(spark, root, "login_events").withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000)))
    exact = {(r.user_id, r.w): r.n for r in df.groupBy("user_id", "w").agg(F.count_distinct("ip_addr").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.1 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = readings.temperature_quantiles_per_sensor_hour_approx(spark, root).collect()
    df = read_table(spark, root, "sensor_readings").where(F.col("temperature").isNotNull())
    df = df.withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000)))
    values = {}
    for r in df.select("sensor_id", "w", "temperature").collect():
        values.setdefault((r.sensor_id, r.w), []).append(r.temperature)
    assert {(r.sensor_id, r.window_start_ms) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.sensor_id, r.window_start_ms)])
        n = len(vals)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_topic_upsert_replay_and_restart_leave_the_table(spark):
    from tidemark.plans import topics

    target = os.path.join(_scratch(), "temps")
    first = {tuple(r) for r in topics.topic_to_temps_upsert(spark, _sf001(), target=target).collect()}
    # Restart on the same checkpoint: no new records, nothing applied again.
    again = {tuple(r) for r in topics.topic_to_temps_upsert(spark, _sf001(), target=target).collect()}
    # A replay of every record from a fresh checkpoint into the same table changes nothing either.
    replay = {
        tuple(r)
        for r in topics.topic_to_temps_upsert(
            spark, _sf001(), target=target, checkpoint=os.path.join(_scratch(), "fresh")
        ).collect()
    }
    assert first == again == replay
