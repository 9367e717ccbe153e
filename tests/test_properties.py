"""Properties that hold between jobs on the whole sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from tidemark.plans import lines, logins


def _root():
    return os.path.join(data_dir(), "sf0.01")


def test_strict_matches_are_relaxed_matches(spark):
    strict = {
        (r.user_id, r.first_login_id, r.second_login_id, r.third_login_id)
        for r in logins.login_fail_strict(spark, _root()).collect()
    }
    relaxed = {(r.user_id, *r.login_ids) for r in logins.login_fail_relaxed(spark, _root()).collect()}
    assert strict and strict <= relaxed


def test_late_and_on_time_rows_partition_the_lines(spark):
    late_path = os.path.join(tempfile.mkdtemp(prefix="tidemark-late-"), "late")
    main_path = os.path.join(tempfile.mkdtemp(prefix="tidemark-main-"), "main")
    marked = lines.late_row_side_output(spark, _root(), late_path=late_path, main_path=main_path)
    late = {r.line_id for r in spark.read.parquet(late_path).collect()}
    main = {r.line_id for r in spark.read.parquet(main_path).collect()}
    valid = {r.line_id for r in lines.valid_lines(spark, _root()).collect()}
    assert late and main and not (late & main)
    assert late | main == valid
    assert {r.line_id for r in marked.where("is_late").collect()} == late
