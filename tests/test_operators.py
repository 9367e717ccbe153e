"""Ordered scans, sessions, patterns and joins against brute-force versions
on small generated rows with a hot key, ties, copies and nulls."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.patterns import three_in_a_row
from tidemark.operators.scan import running_aggregates
from tidemark.operators.sessions import gap_sessions


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        ts = rnd.randint(0, 200_000)
        value = None if rnd.random() < 0.1 else float(rnd.randint(-500, 500)) / 4
        rows.append((i, key, ts, value))
        if rnd.random() < 0.05:
            rows.append((i, key, ts, value))  # an exact copy
    return rows


SCHEMA = "seq long, key string, ts long, v double"


@pytest.mark.parametrize("num_slices", [1, 5, 23])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keyed", [True, False])
def test_running_aggregates_match_pandas(spark, inclusive, keyed, num_slices):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_aggregates(
        df,
        order_by=["seq"],
        aggregates={"vmax": ("max", "v"), "tmin": ("min", "ts"), "vfirst": ("first", "v")},
        partition_by=["key"] if keyed else [],
        inclusive=inclusive,
        num_slices=num_slices,
    ).collect()
    pdf = pd.DataFrame(rows, columns=["seq", "key", "ts", "v"]).sort_values("seq", kind="stable")
    groups = pdf.groupby("key" if keyed else (lambda _: 0), sort=False)
    expected = Counter()
    for _, g in groups:
        vmax, tmin, vfirst = None, None, None
        for r in g.itertuples():
            before = (vmax, tmin, vfirst)
            if r.v == r.v:
                vmax = r.v if vmax is None else max(vmax, r.v)
                vfirst = r.v if vfirst is None else vfirst
            tmin = r.ts if tmin is None else min(tmin, r.ts)
            shown = (vmax, tmin, vfirst) if inclusive else before
            expected[(r.seq, r.key, *shown)] += 1
    # Copies tie on the order; either copy first gives the same pair of rows.
    got = Counter((r.seq, r.key, r.vmax, r.tmin, r.vfirst) for r in out)
    assert got == expected


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_struct_minimum_matches_pandas(spark, inclusive):
    from datetime import datetime, timedelta, timezone

    rnd = random.Random(13)
    t0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = []
    for i in range(2500):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"
        stamp = None if rnd.random() < 0.1 else (t0 + timedelta(microseconds=rnd.randint(0, 50)), rnd.randint(0, 9))
        rows.append((i, key, stamp))
    df = spark.createDataFrame(rows, "seq long, key string, v struct<t: timestamp, n: long>")
    out = running_aggregates(df, ["seq"], {"lo": ("min", "v"), "hi": ("max", "v")}, partition_by=["key"],
                             inclusive=inclusive, num_slices=7).collect()
    expected = {}
    state: dict = {}
    for seq, key, v in rows:
        lo, hi = state.get(key, (None, None))
        before = (lo, hi)
        if v is not None:
            lo = v if lo is None or v < lo else lo
            hi = v if hi is None or v > hi else hi
        state[key] = (lo, hi)
        expected[seq] = (lo, hi) if inclusive else before

    def plain(x):
        return None if x is None else (x[0].replace(tzinfo=None), x[1])

    for r in out:
        lo, hi = expected[r.seq]
        got_lo = None if r.lo is None else (r.lo.t, r.lo.n)
        got_hi = None if r.hi is None else (r.hi.t, r.hi.n)
        assert (got_lo, got_hi) == (plain(lo), plain(hi)), r


def _brute_sessions(rows, gap):
    out = Counter()
    by_key = {}
    for _, key, ts, v in rows:
        by_key.setdefault(key, []).append((ts, v))
    for key, items in by_key.items():
        items.sort(key=lambda x: x[0])
        start, last, count, total, n = None, None, 0, 0.0, 0
        for ts, v in items:
            if start is not None and ts >= last + gap:
                out[(key, start, last + gap, count, total if n else None)] += 1
                start, count, total, n = None, 0, 0.0, 0
            if start is None:
                start = ts
            last = max(last or ts, ts)
            count += 1
            if v is not None:
                total += v
                n += 1
        out[(key, start, last + gap, count, total if n else None)] += 1
    return out


def test_gap_sessions_match_brute_force(spark):
    rows = _rows(seed=11, n=2000)
    df = spark.createDataFrame(rows, SCHEMA)
    out = gap_sessions(
        df, ["key"], "ts", 700, sums={"vsum": F.col("v").cast("decimal(38,12)")}, num_slices=6
    ).collect()
    got = Counter(
        (r.key, r.session_start_ms, r.session_end_ms, r.row_count, float(r.vsum) if r.vsum is not None else None)
        for r in out
    )
    assert got == _brute_sessions(rows, 700)


LOGINS = "user_id string, login_id long, ip_addr string, event_type string, ts_ms long"


def _fails(spark, rows):
    return spark.createDataFrame(rows, LOGINS)


def _strict(df):
    ok = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    return three_in_a_row(df, "user_id", "ts_ms", "login_id", ok, 5000, ["ts_ms"])


def _relaxed(df):
    return three_in_a_row(df.where(F.col("event_type") == "fail"), "user_id", "ts_ms", "login_id", F.lit(True), 5000, ["ts_ms"])


BASE = [
    ("user_1", 1, "0.0.0.0", "fail", 2000),
    ("user_1", 2, "0.0.0.1", "fail", 3000),
    ("user_1", 3, "0.0.0.2", "fail", 4000),
    ("user_1", 4, "0.0.0.3", "fail", 4500),
]


def _firsts(df):
    return sorted(r.first_ts_ms for r in df.collect())


def test_patterns_on_consecutive_failures(spark):
    df = _fails(spark, BASE)
    assert _firsts(_strict(df)) == [2000, 3000]
    assert _firsts(_relaxed(df)) == [2000, 3000]


def test_success_between_failures_breaks_only_strict(spark):
    df = _fails(spark, BASE + [("user_1", 9, "0.0.0.9", "success", 3500)])
    assert _firsts(_strict(df)) == []
    assert _firsts(_relaxed(df)) == [2000, 3000]


@pytest.mark.parametrize("third,matches", [(6000, False), (5999, True)])
def test_pattern_time_bound_is_strict(spark, third, matches):
    df = _fails(spark, [("u", 1, None, "fail", 1000), ("u", 2, None, "fail", 2000), ("u", 3, None, "fail", third)])
    assert _firsts(_strict(df)) == ([1000] if matches else [])


def test_patterns_across_bucket_borders_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        user = "hot" if rnd.random() < 0.5 else f"u{rnd.randint(0, 5)}"
        kind = rnd.choice(["fail", "fail", "fail", "success", "FAIL", None])
        rows.append((user, i, f"10.0.0.{i % 7}", kind, rnd.randint(0, 600_000)))
    df = _fails(spark, rows)
    got = Counter((r.user_id, r.first_ts_ms, r.third_ts_ms) for r in
                  three_in_a_row(df, "user_id", "ts_ms", "login_id",
                                 F.coalesce(F.col("event_type") == "fail", F.lit(False)), 5000, ["ts_ms"],
                                 bucket_ms=5000).collect())
    expected = Counter()
    pdf = pd.DataFrame(rows, columns=["user_id", "login_id", "ip", "event_type", "ts_ms"])
    for user, g in pdf.sort_values(["ts_ms", "login_id"]).groupby("user_id"):
        recs = list(g.itertuples())
        for i in range(len(recs) - 2):
            a, b, c = recs[i], recs[i + 1], recs[i + 2]
            if all(x.event_type == "fail" for x in (a, b, c)) and c.ts_ms - a.ts_ms < 5000:
                expected[(user, a.ts_ms, c.ts_ms)] += 1
    assert got == expected


def test_interval_join_bounds(spark):
    clicks = spark.createDataFrame(
        [("user_1", 1, 600_000), ("user_1", 2, 960_000), ("user_2", 3, 1_200_000)], "user_id string, click_id long, c_ts long"
    )
    browses = spark.createDataFrame(
        [("user_1", 10, 300_000), ("user_1", 11, 360_000)], "user_id string, browse_id long, b_ts long"
    )
    pairs = interval_join(clicks, browses, "user_id", "c_ts", "b_ts", -600_000, 0)
    assert sorted((r.c_ts, r.b_ts) for r in pairs.collect()) == [(600_000, 300_000), (600_000, 360_000), (960_000, 360_000)]
    semi = interval_join(clicks, browses, "user_id", "c_ts", "b_ts", -600_000, 0, how="left_semi")
    assert sorted(r.click_id for r in semi.collect()) == [1, 2]
    anti = interval_join(clicks, browses, "user_id", "c_ts", "b_ts", -600_000, 0, how="left_anti")
    assert [r.click_id for r in anti.collect()] == [3]


def test_window_join_pairs_within_one_window(spark):
    left = spark.createDataFrame([(k, t) for k in "ab" for t in (1000, 2000)], "key string, l_ts long")
    right = spark.createDataFrame([(k, t) for k in "ab" for t in (3000, 4000)] + [("a", 5000)], "key string, r_ts long")
    pairs = window_join(left, right, "key", "l_ts", "r_ts", 5000).collect()
    assert len(pairs) == 8
    assert all(r.r_ts < 5000 for r in pairs)
