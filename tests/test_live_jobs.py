"""Live jobs give the same result wherever the stream is cut, keep little, and go on after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows
from tidemark.operators.joins import count_within, latest_before
from tidemark.operators.scan import running_aggregates
from tidemark.functions.pages import register_page_parameters
from tidemark.plans import lines, live, pages, readings, reports
from tidemark.sources import read_table, stream_table
from tidemark.sources.feeds import write_in_order
from tidemark.streaming.corrections import CorrectedHighLows
from tidemark.streaming.runner import run_to_files

ORDERS = {
    "sensor_readings": live.READING_ORDER,
    "click_events": ["ingest_ts", "click_id"],
    "browse_events": ["ingest_ts", "browse_id"],
    "text_lines": ["recv_ts", "line_id"],
}


def cut(spark, root: str, files: dict[str, int]) -> str:
    """A folder with the given tables, each cut into so many files in the order of arrival."""
    folder = tempfile.mkdtemp(prefix="tidemark-cut-")
    for name, number in files.items():
        write_in_order(read_table(spark, root, name), ORDERS[name], f"{folder}/{name}.parquet", number)
    return folder


@pytest.mark.parametrize("files", [2, 5])
def test_corrections_do_not_depend_on_cuts(spark, sf0001, files):
    out = tempfile.mkdtemp(prefix="tidemark-live-")
    folder = cut(spark, sf0001, {"sensor_readings": files})
    found = live.live_high_low_corrections(spark, folder, out=out, max_files_per_trigger=1)
    assert_same_rows(found, *duckdb_rows(sf0001, live.LIVE_HIGH_LOW_CORRECTIONS_SQL))

    published = spark.read.parquet(f"{out}/results")
    assert published.select("batch").distinct().count() == files
    assert {r.kind for r in published.select("kind").distinct().collect()} == {"running", "first", "correction"}
    assert published.where("kind = 'correction'").count() == found.agg(F.sum("corrections")).first()[0]
    assert published.where("kind = 'first'").groupBy("key", "window_start_ms").count().where("count > 1").isEmpty()
    late, all_rows = spark.read.parquet(f"{out}/late").drop("batch"), read_table(spark, sf0001, "sensor_readings")
    assert late.count() > 0 and late.exceptAll(all_rows).isEmpty()
    kept = os.listdir(f"{out}/state/windows")
    assert len(kept) <= 2 and spark.read.parquet(f"{out}/state/windows/{max(kept)}").count() < found.count() / 10


def test_corrections_go_on_after_a_stop(spark, sf0001):
    folder = cut(spark, sf0001, {"sensor_readings": 4})
    table = f"{folder}/sensor_readings.parquet"
    parts = sorted(name for name in os.listdir(table) if name.startswith("part-"))
    waiting = tempfile.mkdtemp(prefix="tidemark-waiting-")
    for name in parts[2:]:
        shutil.move(f"{table}/{name}", waiting)
    out = tempfile.mkdtemp(prefix="tidemark-live-")
    live.live_high_low_corrections(spark, folder, out=out, max_files_per_trigger=1)
    for name in parts[2:]:
        shutil.move(f"{waiting}/{name}", table)
    found = live.live_high_low_corrections(spark, folder, out=out, max_files_per_trigger=1)
    assert_same_rows(found, *duckdb_rows(sf0001, live.LIVE_HIGH_LOW_CORRECTIONS_SQL))


def test_corrections_compute_a_batch_only_to_find_late_rows(spark, odd):
    """Once for the first arrivals and once to compare rows with them; the highs, lows and times start from what that left."""
    readings, passed = read_table(spark, odd, "sensor_readings"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    job = CorrectedHighLows(spark, tempfile.mkdtemp(prefix="tidemark-live-"), "sensor_id", "ts_ms", "temperature", live.READING_ORDER, 5000, 5000, 5000)
    job.apply(readings.mapInArrow(counted, readings.schema), 0)
    assert passed.value == 2 * readings.count()
    assert job.clock.before(1) == readings.agg(F.max("ts_ms")).first()[0]
    assert_same_rows(job.current(), *duckdb_rows(odd, live.LIVE_HIGH_LOW_CORRECTIONS_SQL))


@pytest.mark.parametrize("clicks,browses", [(1, 4), (5, 3)])
def test_attribution_does_not_depend_on_cuts(spark, sf0001, clicks, browses):
    out = tempfile.mkdtemp(prefix="tidemark-live-")
    folder = cut(spark, sf0001, {"click_events": clicks, "browse_events": browses})
    found = live.live_click_attribution(spark, folder, out=out, max_files_per_trigger=1)
    assert_same_rows(found, *duckdb_rows(sf0001, live.LIVE_CLICK_ATTRIBUTION_SQL))
    for name in ("click", "browse"):
        side = "left" if name == "click" else "right"
        late = spark.read.parquet(f"{out}/late/{side}").drop("batch")
        assert late.columns == read_table(spark, sf0001, f"{name}_events").columns
        behind = F.unix_micros("ingest_ts") > F.col("ts_ms") * 1000 + 300_000_000
        assert late.count() == read_table(spark, sf0001, f"{name}_events").where(behind).count()
    rows = read_table(spark, sf0001, "click_events").count() + read_table(spark, sf0001, "browse_events").count()
    last = max(os.listdir(f"{out}/state/rows"), key=lambda name: int(name.split("=")[1]))
    assert spark.read.parquet(f"{out}/state/rows/{last}").count() < rows / 5


@pytest.mark.parametrize("folder,files", [("sf0001", 2), ("sf0001", 5), ("odd", 3)])
def test_streamed_rolling_minimum_equals_batch(spark, request, folder, files):
    root = request.getfixturevalue(folder)
    found = live.stream_parity_rolling_min(spark, root, files=files)
    assert_same_rows(found, *duckdb_rows(root, readings.ROLLING_MIN_TEMPERATURE_SQL))


def test_running_aggregates_take_nan_for_the_largest(spark):
    nan = float("nan")
    values = [nan, 5.0, nan, None, 3.0, nan, 7.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 9, None), ("b", 10, nan)], "k string, i long, v double")
    for slices in (1, 5):
        found = running_aggregates(df, ["i"], {"low": ("min", "v"), "high": ("max", "v")}, ["k"], inclusive=True, num_slices=slices)
        rows = {r.i: (str(r.low), str(r.high)) for r in found.collect()}
        assert [rows[i][0] for i in range(7)] == ["nan", "5.0", "5.0", "5.0", "3.0", "3.0", "3.0"]
        assert {rows[i][1] for i in range(7)} == {"nan"}
        assert rows[9] == ("None", "None") and rows[10] == ("nan", "nan")


def test_range_joins_take_nulls_and_copies(spark):
    left = spark.createDataFrame([("a", 100), ("a", 100), ("a", 5), (None, 100), ("b", 100), ("a", -20)], "k string, t long")
    right = spark.createDataFrame([("a", 100, None), ("a", 100, "x"), ("a", 91, "y"), ("a", -25, "z"), (None, 100, "n"), ("b", 89, "far")], "k string, u long, page string")
    found = latest_before(left, right, "k", "t", "u", 10, ["page"])
    assert sorted(str((r.k, r.t, r.match and r.match.page)) for r in found.collect()) == sorted(
        map(str, [("a", 100, "x"), ("a", 100, "x"), ("a", 5, None), (None, 100, None), ("b", 100, None), ("a", -20, "z")])
    )
    counted = count_within(left, right, "k", "t", "u", -10, 10, "n")
    assert sorted(map(str, map(tuple, counted.collect()))) == sorted(
        map(str, [("a", 100, 3, 100), ("a", 100, 3, 100), ("a", 5, 0, None), (None, 100, 0, None), ("b", 100, 0, None), ("a", -20, 1, -25)])
    )


@pytest.mark.parametrize("files", [1, 4])
def test_late_routes_do_not_depend_on_cuts(spark, sf0001, files):
    out = tempfile.mkdtemp(prefix="tidemark-live-")
    folder = cut(spark, sf0001, {"sensor_readings": files, "text_lines": files})
    found = live.live_late_rows(spark, folder, out=out, max_files_per_trigger=1)
    assert_same_rows(found, *duckdb_rows(sf0001, lines.LATE_ROW_SIDE_OUTPUT_SQL))
    hours = live.live_late_windows(spark, folder, max_files_per_trigger=1)
    assert_same_rows(hours, *duckdb_rows(sf0001, readings.LATE_READING_COUNTS_HOURLY_SQL))
    # After a stop the next run adds nothing and loses nothing.
    again = live.live_late_rows(spark, folder, out=out, max_files_per_trigger=1)
    assert_same_rows(again, *duckdb_rows(sf0001, lines.LATE_ROW_SIDE_OUTPUT_SQL))
    assert len(os.listdir(f"{out}/rows")) == files


def test_page_parameters_follow_the_call(spark, sf0001):
    register_page_parameters(spark)
    call = "SELECT * FROM page_parameters('/a?x=1&ref=r1&x=2&y&=3&z=a=b?c', 'z', 'x', 'y', 'ref')"
    found = spark.sql(call)
    assert found.columns == ["z", "x", "y", "ref"] and tuple(found.first()) == ("a=b?c", "1", None, "r1")
    # The same query over a stream of the same actions.
    stream = stream_table(spark, sf0001, "click_events").select("action", "user_id", "page")
    out = tempfile.mkdtemp(prefix="tidemark-live-")
    run_to_files(pages.referrals(stream), f"{out}/rows", f"{out}/_checkpoint")
    clicks = duckdb_rows(sf0001, f"SELECT sum(clicks) FROM ({pages.REFERRAL_REPORT_SQL})")[1][0][0]
    assert spark.read.parquet(f"{out}/rows").count() == clicks > 0


def test_streamed_accumulator_equals_batch(spark, sf0001):
    folder = cut(spark, sf0001, {"sensor_readings": 3})
    found = live.live_temperature_trend(spark, folder, max_files_per_trigger=1)
    batch = reports.hourly_temperature_trend(spark, sf0001)
    trends = {(r.sensor_id, r.window_start_ms): (r.readings, r.trend) for r in batch.collect()}
    rows = found.collect()
    assert len(rows) == len(trends)
    for r in rows:
        count, trend = trends[r.sensor_id, r.window_start_ms]
        assert r.readings == count and (r.trend == trend or r.trend == pytest.approx(trend, rel=1e-6, abs=1e-6))


def test_open_windows_report_growing_counts(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-feed-")
    batches = [["a 0", "a 1", "b 1"], ["a 2"], ["a 2", "a 4"], ["a 4", "c 9"], ["a 3", "c 20"], ["c 21"]]
    for i, rows in enumerate(batches):
        path = f"{folder}/text_lines.parquet"
        spark.createDataFrame([(10 * i + j, row) for j, row in enumerate(rows)], "line_id long, line string").coalesce(1).write.mode("append").parquet(path)
    found = live.live_early_counts(spark, folder, max_files_per_trigger=1).collect()
    counts = [(r.row_count, r.is_final) for r in sorted(found, key=lambda r: (r.row_count, r.is_final)) if r.key == "a"]
    assert [final for _, final in counts] == [False] * (len(counts) - 1) + [True] and len(counts) > 2
    assert counts[-1] == (6, True)  # the line "a 3" came after the window had ended
    assert [(r.window_start_ms, r.row_count) for r in found if r.key == "c" and r.is_final] == [(5000, 1)]


def test_a_silent_input_holds_the_union_back(spark, sf0001):
    """Browses come in four files and clicks in two, so the clicks fall silent halfway."""
    folder = cut(spark, sf0001, {"browse_events": 4, "click_events": 2})
    met = live.live_union_watermark(spark, folder, max_files_per_trigger=1)
    assert met.count() == sum(read_table(spark, sf0001, f"{side}_events").count() for side in ("browse", "click"))

    def reached(side: str) -> list[int]:
        """The largest time of the input after each of its files."""
        files = read_table(spark, folder, f"{side}_events").groupBy(F.input_file_name().alias("file")).agg(F.max("ts_ms").alias("t"))
        times = [r.t for r in files.orderBy("file").collect()]
        return [max(times[: i + 1]) for i in range(len(times))]

    browse, click = reached("browse"), reached("click")
    seen = {r.watermark_ms for r in met.select("watermark_ms").distinct().collect()}
    assert seen == {None, min(browse[0], click[0]), min(browse[1], click[1]), min(browse[2], click[1])}
