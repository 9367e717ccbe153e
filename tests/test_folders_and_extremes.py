"""Tables stored as several files, interrupted writes, and values at the ends of their ranges."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import key_seconds_fields, plain_double_text, reading_payload_fields, split_words
from tidemark.operators.closing import with_closed_flags, with_reached_flag
from tidemark.operators.lateness import followup_timer_firings
from tidemark.operators.windows import exact_mean
from tidemark.plans import exports, lines, live, tags, topics
from tidemark.sinks.tables import SnapshotTable


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    """The stream jobs' tables, each as a folder of three files."""
    root = tempfile.mkdtemp(prefix="tidemark-folders-")
    for name in ("sensor_readings", "text_lines", "topic_records", "temps"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [
        exports.reading_text_export, exports.sensor_id_feed, exports.checkpointed_reading_copy, lines.bounded_watermark_window_count,
        topics.consume_topic_values, topics.parse_topic_readings, topics.topic_to_temps_upsert,
    ],
)
def test_stream_jobs_read_tables_of_several_files(spark, sf0001, folders, job):
    one, several = (sorted(map(repr, job(spark, root).collect())) for root in (sf0001, folders))
    assert one and one == several


@pytest.mark.parametrize("job", [live.live_processing_time_window_min, live.native_stream_window_count])
def test_live_jobs_read_tables_of_several_files(spark, folders, job):
    assert job(spark, folders).count() > 0


def test_upsert_passes_over_an_interrupted_commit(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    table = SnapshotTable(spark, path)
    table.commit(spark.createDataFrame([("a", 1.0)], "id string, temp double"))
    os.makedirs(f"{path}/v=00000002/_temporary")
    table.upsert(spark.createDataFrame([("a", 2.0, 5)], "id string, temp double, at long"), "id", ["at"], ["temp"])
    assert [r.temp for r in table.read().collect()] == [2.0]


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_patterns_end_where_the_text_ends(spark, ending):
    row = spark.createDataFrame([("a 12" + ending, "th-1,5,1.0" + ending, "a#" + ending)], "line string, payload string, tags string")
    time, payload = key_seconds_fields(F.col("line"))[1], reading_payload_fields(F.col("payload"))
    got = row.select(time.alias("t"), payload[0].alias("id"), split_words(F.col("tags")).alias("words")).first()
    assert got.t is None and got.id is None and got.words == ["a", ending]
    tags.register_split(row.select(F.col("tags").alias("s")))
    assert [r.word for r in spark.sql(tags.LATERAL_QUERY_SQL).collect()] == ["a", ending]


@pytest.mark.parametrize(
    "values", [[math.nan, 4.0], [1e-13, 3e-13], [1e27, 3e27], [0.1, 0.2, None], [None], [math.inf, 1.0]]
)
def test_mean_of_unusual_doubles(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_mean("v")).first()[0]
    known = [v for v in values if v is not None]
    want = math.fsum(known) / len(known) if known else None
    assert got == want or (want is not None and (math.isnan(want) and math.isnan(got) or math.isclose(got, want, rel_tol=1e-15)))


def test_double_text_is_the_shortest(spark):
    values = [2e23, 1e23, 0.001, 71.23, -999.9, 3276.7, 1e7, 1.5e-7, 0.1 + 0.2, 5e-324, 123456789.123]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_double_text(F.col("v")).alias("t")).collect()
    for v, text in rows:
        digits = text.replace("-", "").replace(".", "").strip("0")
        assert float(text) == v and "E" not in text
        assert len(digits) <= len(repr(v).split("e")[0].replace("-", "").replace(".", "").strip("0")) or v == 5e-324


@pytest.mark.parametrize("far", [9223372036854775000, -9223372036854775000])
def test_a_far_away_time_leaves_other_rows_alone(spark, far):
    near = [(i, "k", 1_000_000 + 1000 * ((i * 7) % 40)) for i in range(60)]
    flag = {}
    for name, rows in (("without", near), ("with", [*near, (60, "far", far)])):
        df = spark.createDataFrame(rows, "seq long, key string, ts_ms long")
        closed = with_closed_flags(df, ["seq"], "ts_ms", 5000, [0, 5000])
        reached = with_reached_flag(df, ["seq"], "ts_ms", F.try_add("ts_ms", F.lit(6000)), 1000, "late")
        fired = followup_timer_firings(reached, "key", "ts_ms", "late", 5000)
        flag[name] = [sorted(map(tuple, x.where("key = 'k'").collect())) for x in (closed, reached, fired)]
        assert closed.count() == len(rows)
    assert flag["with"] == flag["without"]
