"""The history of a table against SQL, however the updates are cut, repeated or interrupted."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duckdb_rows
from tidemark.plans import history
from tidemark.sources import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_sql_and_a_second_run_adds_nothing(spark, folder):
    root, target = os.path.join(data_dir(), folder), tempfile.mkdtemp(prefix="tidemark-history-")
    want = duckdb_rows(root, history.TEMPS_HISTORY_SQL)
    for _ in range(2):
        assert_same_rows(history.temps_history(spark, root, target), *want)


def test_batches_write_their_own_changes_only(spark, odd):
    target = tempfile.mkdtemp(prefix="tidemark-history-")
    table = history.stored_history(spark, odd, target)
    updates = history.temperature_updates(read_table(spark, odd, "sensor_readings"))
    place = F.struct(*history.UPDATE_ORDER)
    first, second = (updates.orderBy(place).limit(updates.count() // n) for n in (3, 2))
    for batch in (first, second, first):  # the second repeats the first, which then comes once more
        table.apply(batch)
    os.makedirs(f"{target}/batch-00000004")  # an interrupted attempt
    table.apply(updates)
    assert_same_rows(table.periods(), *duckdb_rows(odd, history.TEMPS_HISTORY_SQL))
    assert spark.read.parquet(f"{target}/batch-00000003").isEmpty()


def test_equal_times_nan_and_the_table_as_of_a_time(spark):
    target = tempfile.mkdtemp(prefix="tidemark-history-")
    schema = "id string, temp double, ingest_ts timestamp, reading_id long, ts_ms long"
    nan = float("nan")
    rows = [("a", 5.0, 1, 1), ("a", 6.0, 2, 2), ("a", 5.0, 2, 3), ("a", nan, 3, 4), ("a", nan, 9000, 5), ("b", 1.0, 9001, 6), ("a", 7.0, 20000, 7)]
    updates = spark.createDataFrame([(k, v, None, i, s) for k, v, s, i in rows], schema).withColumn("ingest_ts", F.timestamp_seconds("ts_ms"))
    table = history.ValueHistory(spark, target, "id", "temp", "ingest_ts", history.UPDATE_ORDER)
    table.start(spark.createDataFrame([("a", None), ("c", 3.0)], "id string, temp double"), updates)
    for low, high in ((1, 2), (3, 4), (5, 7)):  # the readings at second 2 come in two batches
        table.apply(updates.where(F.col("reading_id").between(low, high)))
    got = table.periods().select("id", F.col("temp").cast("string"), F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert {tuple(r) for r in got} == {
        ("a", None, None, 1), ("a", "5.0", 1, 3), ("a", "NaN", 3, 20000), ("a", "7.0", 20000, None),
        ("b", "1.0", 9001, None), ("c", "3.0", None, None),
    }
    assert {tuple(r) for r in table.as_of(F.timestamp_seconds(F.lit(2))).collect()} == {("a", 5.0), ("c", 3.0)}
    assert {tuple(r) for r in table.as_of().collect()} == {("a", 7.0), ("b", 1.0), ("c", 3.0)}


def test_rows_stay_with_their_stretch(spark, odd):
    """Picking the last of equal times needs no shuffle of its own."""
    table = history.stored_history(spark, odd, tempfile.mkdtemp(prefix="tidemark-history-"))
    plan = table.periods()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+, _stretch#", plan)
    assert not re.search(r"hashpartitioning\(id#\d+, at#", plan)


def test_the_stored_changes_are_scanned_and_shuffled_once(spark, odd):
    table = history.stored_history(spark, odd, tempfile.mkdtemp(prefix="tidemark-history-"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is then settled before it runs
    try:
        plan = table.periods()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1


def test_updates_without_a_key_or_a_time(spark):
    """Without a key they set nothing but count as applied; without a time they replace what was held from the start."""
    schema = "id string, temp double, ingest_ts timestamp, reading_id long, ts_ms long"
    rows = [("a", 2.0, 1, 1), ("a", 2.0, 8000, 2), (None, 9.0, 8001, 3), ("a", 4.0, 8000, 4), ("b", 5.0, None, 5), ("b", 5.0, 10, 6)]
    updates = spark.createDataFrame([(k, v, None, i, s) for k, v, s, i in rows], schema).withColumn("ingest_ts", F.timestamp_seconds("ts_ms"))
    table = history.ValueHistory(spark, tempfile.mkdtemp(prefix="tidemark-history-"), "id", "temp", "ingest_ts", history.UPDATE_ORDER)
    table.start(spark.createDataFrame([("b", 1.0)], "id string, temp double"), updates)
    table.apply(updates.where("reading_id <> 4"))
    table.apply(updates)  # reading 4 comes after one that is already applied
    got = table.periods().select("id", "temp", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert {tuple(r) for r in got} == {("a", 2.0, 1, None), ("b", 5.0, None, None)} and len(got) == 2
