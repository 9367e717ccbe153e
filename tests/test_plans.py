"""Physical plans keep the properties the jobs rely on at scale.

* Filters reach the Parquet scan and only the needed columns are read.
* Jobs built from SQL operators run no Python stage.
* No stage moves raw rows into a single partition; a single-partition
  exchange only ever gathers small per-cell or per-slice tables.
"""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_dir
from tidemark.plans import actions, lines, logins, readings, tags

PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(data_dir(), "sf0.01")


NATIVE = [
    (readings, "hourly_high_low"),
    (readings, "sliding_window_avg_temperature"),
    (readings, "window_min_temperature"),
    (readings, "window_avg_temperature"),
    (readings, "window_high_low"),
    (readings, "late_reading_counts_hourly"),
    (readings, "temperature_quantiles_per_sensor_hour_approx"),
    (lines, "custom_watermark_window_count"),
    (lines, "window_lateness_updates"),
    (lines, "early_firing_window_counts"),
    (lines, "line_key_counts_arrival_window"),
    (lines, "late_row_side_output"),
    (lines, "event_time_followup_timers"),
    (actions, "click_browse_interval_join"),
    (actions, "window_join_pairs"),
    (actions, "click_through_hourly"),
    (logins, "login_fail_strict"),
    (logins, "login_fail_relaxed"),
    (logins, "failed_logins_per_address_minute"),
    (logins, "distinct_ips_per_user_hour_approx"),
    (tags, "split_tags_lateral"),
    (tags, "split_tags_sql_left"),
]


@pytest.mark.parametrize("module,name", NATIVE, ids=[n for _, n in NATIVE])
def test_native_jobs_run_no_python(spark, module, name):
    plan = _plan(getattr(module, name)(spark, _root()))
    assert not [node for node in PYTHON_NODES if node in plan], plan


CLOSING = [
    (lines, "custom_watermark_window_count"),
    (lines, "early_firing_window_counts"),
    (readings, "late_reading_counts_hourly"),
]


@pytest.mark.parametrize("module,name", CLOSING, ids=[n for _, n in CLOSING])
def test_window_closing_leaves_raw_rows_where_they_are(spark, module, name):
    """Rows meet the small lookup table of closed windows by a broadcast, and only aggregates are shuffled."""
    plan = _plan(getattr(module, name)(spark, _root()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
    assert "SortAggregate" not in plan, plan
    rows = plan.splitlines()
    shuffled = [rows[i + 1] for i, row in enumerate(rows) if re.search(r"\bExchange (hash|Single)", row)]
    assert shuffled and all("Aggregate" in row for row in shuffled), plan


@pytest.mark.parametrize("module,name", [(lines, "watermark_trace"), (readings, "rolling_min_temperature")])
def test_ordered_scans_gather_nothing_in_one_task(spark, module, name):
    assert "Exchange SinglePartition" not in _plan(getattr(module, name)(spark, _root()))


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(readings.single_sensor_feed(spark, _root()))
    assert "EqualTo(sensor_id,th-000-000001)" in plan
    plan = _plan(readings.hourly_high_low(spark, _root()))
    assert "ReadSchema: struct<sensor_id:string,ts_ms:bigint,temperature:double>" in plan
    plan = _plan(logins.failed_logins_per_address_minute(spark, _root()))
    assert "ReadSchema: struct<user_id:string,ip_addr:string,event_type:string,ts_ms:bigint>" in plan
    assert "IsNotNull(ip_addr)" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    plan = _plan(readings.hourly_high_low(spark, _root()))
    assert "partial_max" in plan and "partial_min" in plan


def test_a_left_lateral_call_joins_nothing(spark):
    """The words of a string come beside it, so neither strings nor words are shuffled or broadcast."""
    plan = _plan(tags.split_tags_sql_left(spark, _root()))
    assert "Generate" in plan and "Join" not in plan and "Exchange" not in plan, plan
