"""Watermark, lateness, firing and timer rules on short hand-made arrival sequences.

Each sequence is a list of event seconds for key 'a' in arrival order; the
expected results follow the rules step by step.  A brute-force simulation of
the same rules also runs over the whole sf0.01 text-line table.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators.closing import with_closed_flags
from tidemark.operators.lateness import (
    behind_watermark,
    closed_window_counts,
    early_firing_counts,
    followup_timer_firings,
    lateness_updates,
    union_watermark,
    watermark_ms,
    with_watermark_position,
)
from tidemark.plans import lines


def _rows(spark, seconds, key="a"):
    rows = [(i, key, s * 1000) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "seq long, key string, ts_ms long")


def _arrivals(spark, seconds, key="a"):
    return with_watermark_position(_rows(spark, seconds, key), ["seq"])


def _flagged(spark, seconds, size_ms, delays):
    return with_closed_flags(_rows(spark, seconds), ["seq"], "ts_ms", size_ms, delays)


def test_bounded_disorder_drops_rows_of_closed_windows(spark):
    df = _flagged(spark, [1, 4, 7, 2, 10, 3, 15], 5000, [5000])
    counts, late = closed_window_counts(df, "key", "closed_after_5000")
    got = {(r.window_start_ms, r.row_count) for r in counts.collect()}
    assert got == {(0, 3), (5000, 1), (10000, 1), (15000, 1)}
    assert [r.ts_ms for r in late.collect()] == [3000]


def test_watermark_trace_values(spark):
    df = _arrivals(spark, [10, 7, 12, 13])
    got = [r[0] for r in df.orderBy("seq").select(watermark_ms("m", 5000)).collect()]
    assert got == [None, 4999, 4999, 6999]


def test_allowed_lateness_updates(spark):
    df = _flagged(spark, [1, 2, 10, 3, 4, 15, 1], 5000, [5000, 10000])
    out = lateness_updates(df, "key", "closed_after_5000", "closed_after_10000")
    got = sorted((r.window_start_ms, r.row_count, r.is_update) for r in out.collect())
    assert got == [(0, 2, False), (0, 3, True), (0, 4, True), (10000, 1, False), (15000, 1, False)]


def test_lateness_first_emission_from_a_late_row(spark):
    # Window [0, 5) gets its first row only after the watermark passed its end.
    df = _flagged(spark, [11, 1, 2], 5000, [5000, 10000])
    out = lateness_updates(df, "key", "closed_after_5000", "closed_after_10000")
    got = sorted((r.window_start_ms, r.row_count, r.is_update) for r in out.collect())
    assert got == [(0, 1, False), (0, 2, True), (10000, 1, False)]


def test_late_window_side_output_rule(spark):
    df = _flagged(spark, [1, 8, 3, 8, 10, 9], 10_000, [0])
    counts, late = closed_window_counts(df, "key", "closed_after_0")
    assert {(r.window_start_ms, r.row_count) for r in counts.collect()} == {(0, 4), (10000, 1)}
    assert [r.ts_ms for r in late.collect()] == [9000]


def test_late_row_rule(spark):
    df = _arrivals(spark, [1, 8, 3, 8, 10, 9])
    got = [r[0] for r in df.orderBy("seq").select(behind_watermark("ts_ms", "m", 0)).collect()]
    assert got == [False, False, True, False, False, True]


def test_early_firing_ticks(spark):
    df = _flagged(spark, [1, 2, 3, 5], 5000, [0])
    out = early_firing_counts(df, "key", "ts_ms", "closed_after_0", 1000)
    got = sorted((r.window_start_ms, r.tick_ms, r.row_count, r.is_final) for r in out.collect())
    assert got == [
        (0, 2000, 1, False), (0, 3000, 2, False), (0, 4000, 3, False), (0, 5000, 3, True),
        (5000, 6000, 1, False), (5000, 7000, 1, False), (5000, 8000, 1, False), (5000, 9000, 1, False),
        (5000, 10000, 1, True),
    ]


def _fires_at_once(df, offset_ms=5000):
    return df.withColumn("now", F.coalesce(F.col("m") >= F.col("ts_ms") + offset_ms + 1, F.lit(False)))


def test_followup_timers(spark):
    df = _fires_at_once(_arrivals(spark, [1, 1, 6, 7]))
    got = Counter((r.key, r.fire_ms) for r in followup_timer_firings(df, "key", "ts_ms", "now", 5000).collect())
    assert got == Counter({("a", 6000): 1, ("a", 11000): 1, ("a", 12000): 1})


def test_followup_timer_fires_again_after_it_fired(spark):
    # The second registration of (a, 6000) comes after that timer fired.
    df = _fires_at_once(_arrivals(spark, [1, 7, 1]))
    got = Counter((r.key, r.fire_ms) for r in followup_timer_firings(df, "key", "ts_ms", "now", 5000).collect())
    assert got == Counter({("a", 6000): 2, ("a", 12000): 1})


def test_union_watermark_is_the_smaller_and_waits_for_both(spark):
    rows = [(0, "L", 10_000), (1, "R", 3000), (2, "L", 20_000), (3, "R", 4000), (4, "L", 30_000)]
    df = spark.createDataFrame(rows, "seq long, side string, ts_ms long").select(
        "seq",
        F.when(F.col("side") == "L", F.col("ts_ms")).alias("lt"),
        F.when(F.col("side") == "R", F.col("ts_ms")).alias("rt"),
    )
    out = union_watermark(df, ["seq"], "lt", "rt")
    assert [r.watermark_ms for r in out.orderBy("seq").collect()] == [None, None, 2999, 2999, 3999]


def _simulate_followup(events):
    """Follow the timer rules row by row: register unless pending, fire at or below the watermark."""
    pending: set[tuple[str, int]] = set()
    fired = Counter()
    top = None
    for key, ts in events:
        timer = (key, ts + 5000)
        if timer not in pending:
            pending.add(timer)
        top = ts if top is None else max(top, ts)
        for t in [t for t in pending if t[1] <= top - 1]:
            fired[t] += 1
            pending.discard(t)
    for t in pending:
        fired[t] += 1
    return fired


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_followup_timers_match_simulation_on_table(spark, folder):
    root = os.path.join(data_dir(), folder)
    valid = lines.valid_lines(spark, root).orderBy("recv_ts", "line_id").select("key", "ts_ms").collect()
    expected = _simulate_followup([(r.key, r.ts_ms) for r in valid])
    got = Counter((r.key, r.fire_ms) for r in lines.event_time_followup_timers(spark, root).collect())
    assert got == expected


def _simulate_lateness(events, size=5000, delay=5000, lateness=5000):
    """Allowed-lateness emissions, row by row."""
    top = None
    counts: Counter = Counter()
    emitted: set = set()
    out = []
    for key, ts in events:
        s = ts - ts % size
        e = s + size
        w = (key, s)
        if top is not None and top >= e + delay + lateness:
            pass
        else:
            counts[w] += 1
            if w in emitted or (top is not None and top >= e + delay):
                out.append((key, s, counts[w], w in emitted))
                emitted.add(w)
        top = ts if top is None else max(top, ts)
        for (k2, s2), c in counts.items():
            if (k2, s2) not in emitted and s2 + size + delay <= top:
                out.append((k2, s2, c, False))
                emitted.add((k2, s2))
    for w, c in counts.items():
        if w not in emitted:
            out.append((w[0], w[1], c, False))
    return Counter(out)


@pytest.mark.parametrize("seconds", [[1, 2, 10, 3, 4, 15, 1], [11, 1, 2, 16, 3, 12, 30, 14]])
def test_lateness_matches_simulation(spark, seconds):
    df = _flagged(spark, seconds, 5000, [5000, 10000])
    got = Counter(
        (r.key, r.window_start_ms, r.row_count, r.is_update)
        for r in lateness_updates(df, "key", "closed_after_5000", "closed_after_10000").collect()
    )
    assert got == _simulate_lateness([("a", s * 1000) for s in seconds])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lateness_updates_match_simulation_on_table(spark, folder):
    root = os.path.join(data_dir(), folder)
    valid = lines.valid_lines(spark, root).orderBy("recv_ts", "line_id").select("key", "ts_ms").collect()
    expected = _simulate_lateness([(r.key, r.ts_ms) for r in valid])
    got = Counter(
        (r.key, r.window_start_ms, r.row_count, r.is_update) for r in lines.window_lateness_updates(spark, root).collect()
    )
    assert got == expected


def test_closed_flags_equal_watermark_rule(spark):
    # Random arrival of made-up event times, compared with the rule on m from the ordered scan;
    # a zero row limit sends the first-arrival table through the distributed scan.
    import random

    rnd = random.Random(5)
    seconds = [rnd.randint(-20, 400) for _ in range(600)]
    flagged = _flagged(spark, seconds, 5000, [0, 5000, 10000]).select(
        "seq", "window_end_ms", "closed_after_0", "closed_after_5000", "closed_after_10000"
    )
    with_m = _arrivals(spark, seconds).select("seq", "m")
    for r in flagged.join(with_m, "seq").collect():
        for d in (0, 5000, 10000):
            expected = r.m is not None and r.m >= r.window_end_ms + d
            assert r[f"closed_after_{d}"] == expected, (r, d)


def test_reached_flag_equals_watermark_rule(spark):
    # Made-up whole-second times in random arrival order.
    import random

    from tidemark.operators.closing import with_reached_flag

    rnd = random.Random(9)
    seconds = [rnd.randint(-30, 300) for _ in range(500)]
    flagged = with_reached_flag(
        _rows(spark, seconds), ["seq"], "ts_ms", F.col("ts_ms") + 1000, 1000, "late"
    )
    with_m = _arrivals(spark, seconds).select("seq", "m")
    for r in flagged.join(with_m, "seq").collect():
        assert r.late == (r.m is not None and r.ts_ms < r.m - 1), r
