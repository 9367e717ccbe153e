"""Every job with a SQL statement of its result equals that SQL run by DuckDB.

The jobs run on Spark over the sf0.01 tables and over the small table copy
with nulls, repeated rows and repeated keys; DuckDB runs the SQL constant
kept beside each job over the same Parquet files.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duckdb_rows
from tidemark.plans import actions, exports, lines, live, logins, pages, readings, reports, tags, topics

CASES = [
    (readings, "hourly_high_low"),
    (readings, "sliding_window_avg_temperature"),
    (readings, "reading_sessions"),
    (readings, "window_min_temperature"),
    (readings, "window_avg_temperature"),
    (readings, "window_high_low"),
    (readings, "window_end_avg_report"),
    (readings, "single_sensor_feed"),
    (readings, "two_sensor_union"),
    (readings, "rolling_min_temperature"),
    (readings, "hourly_high_low_late_split"),
    (readings, "late_reading_counts_hourly"),
    (readings, "hourly_high_low_records"),
    (lines, "parse_key_seconds_lines"),
    (lines, "watermark_trace"),
    (lines, "bounded_watermark_window_count"),
    (lines, "custom_watermark_window_count"),
    (lines, "late_window_side_output"),
    (lines, "late_row_side_output"),
    (lines, "window_lateness_updates"),
    (lines, "early_firing_window_counts"),
    (lines, "line_key_counts_arrival_window"),
    (actions, "click_browse_interval_join"),
    (actions, "window_join_pairs"),
    (actions, "click_through_hourly"),
    (actions, "flat_map_actions"),
    (actions, "co_map_actions"),
    (actions, "union_watermark_trace"),
    (actions, "user_sessions"),
    (actions, "window_join_pair_lines"),
    (logins, "login_fail_strict"),
    (logins, "login_fail_relaxed"),
    (logins, "failed_logins_per_address_minute"),
    (logins, "login_fail_event_lines"),
    (logins, "account_takeover_report"),
    (live, "live_high_low_corrections"),
    (live, "live_click_attribution"),
    (pages, "referral_report"),
    (tags, "split_tags_lateral"),
    (tags, "split_tags_lateral_left"),
    (tags, "split_tags_sql"),
    (tags, "split_tags_sql_left"),
    (exports, "freezing_alerts"),
    (exports, "upsert_latest_temps"),
    (exports, "sensor_hash_latest"),
    (topics, "consume_topic_values"),
    (topics, "parse_topic_readings"),
    (topics, "topic_to_temps_upsert"),
    (reports, "sensor_health_report"),
    (reports, "freezing_spells"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_sql(spark, module, name, folder):
    root = os.path.join(data_dir(), folder)
    sql = getattr(module, name.upper() + "_SQL")
    cols, rows = duckdb_rows(root, sql)
    assert_same_rows(getattr(module, name)(spark, root), cols, rows)
