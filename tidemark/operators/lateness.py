"""Watermarks, late data and window firing rules over rows in arrival order.

A row's watermark position is ``m``: the largest event time among rows that
arrived before it, over all keys (null for the first row).  Rules that only
ask whether a window had closed use the flags of
:mod:`tidemark.operators.closing`; rules that need ``m`` itself (the trace of
watermarks, rows behind the watermark, timers) get it from the sliced ordered
scan in :mod:`tidemark.operators.scan`.  Either way each rule becomes a
per-row test plus a grouped aggregate:

* a window ``[s, e)`` with allowed disorder ``d`` has closed for a row when
  ``m >= e + d``; such a row is dropped or routed to a late output;
* a row is behind the watermark ``m - d - 1`` when its time is smaller;
* since ``m`` never decreases in arrival order, "the window had already fired"
  and "the row came after the firing" are the same test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import running_aggregates


def with_watermark_position(
    df: DataFrame, order_by: Sequence[str], ts_col: str = "ts_ms", out: str = "m"
) -> DataFrame:
    """Add ``out``: the largest ``ts_col`` among rows strictly earlier in ``order_by``."""
    return running_aggregates(df, order_by, {out: ("max", ts_col)})


def watermark_ms(m: Column | str, delay_ms: int) -> Column:
    """Watermark a row meets: ``m - delay - 1``, null before any row."""
    col = F.col(m) if isinstance(m, str) else m
    return col - F.lit(delay_ms + 1)


def behind_watermark(ts: Column | str, m: Column | str, delay_ms: int = 0) -> Column:
    """True when the event time is smaller than the watermark ``m - delay - 1``."""
    tc = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(tc < watermark_ms(m, delay_ms), F.lit(False))


def closed_window_counts(df: DataFrame, key: str, closed: str) -> tuple[DataFrame, DataFrame]:
    """Rows per key and window, leaving out rows that arrived after their window closed.

    ``df`` carries ``window_start_ms``, ``window_end_ms`` and the boolean
    column ``closed`` (see :func:`tidemark.operators.closing.with_closed_flags`).
    Returns ``(counts, late_rows)``: counts per ``key, window_start_ms,
    window_end_ms`` over admitted rows (windows still open after the last row
    included), and the rows that came after their window closed.
    """
    counts = (
        df.where(~F.col(closed))
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts, df.where(F.col(closed))


def lateness_updates(df: DataFrame, key: str, fired: str, expired: str) -> DataFrame:
    """Window counts with allowed lateness: a first result, then one update per late row.

    ``fired`` marks rows that arrived after their window fired (closed at end
    plus the allowed disorder) and ``expired`` rows that arrived after the
    allowed lateness too.  A row that is not ``fired`` is on time.  A fired but
    unexpired row re-emits the full count (or fires the window, if it had no
    on-time row); expired rows are dropped.  With ``n0`` on-time and ``L``
    late-accepted rows a window emits the counts ``max(n0, 1) .. n0 + L``, the
    first one with ``is_update`` false.  Only per-window counts are shuffled.
    """
    on_time = ~F.col(fired)
    accepted = ~F.col(expired)
    per_window = df.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.count_if(on_time).alias("_n0"), F.count_if(accepted & ~on_time).alias("_late")
    )
    first = F.greatest(F.col("_n0"), F.lit(1))
    return (
        per_window.where(F.col("_n0") + F.col("_late") > 0)
        .withColumn("row_count", F.explode(F.sequence(first, F.col("_n0") + F.col("_late"))))
        .select(
            key, "window_start_ms", "window_end_ms", "row_count",
            (F.col("row_count") > first).alias("is_update"),
        )
    )


def early_firing_counts(df: DataFrame, key: str, ts_col: str, closed: str, tick_ms: int) -> DataFrame:
    """Running counts of each open window at every tick, then the final count.

    Rows marked ``closed`` (their window had closed before they arrived) are
    dropped.  For each window with kept rows, ticks run from the first tick
    after its earliest row through the window end; a tick counts kept rows
    with time smaller than the tick.  Rows are first reduced to counts per
    tick slot, so a window's work is bounded by ``size / tick`` whatever its
    row count.
    """
    kept = df.where(~F.col(closed) & F.col("window_start_ms").isNotNull() & F.col("window_end_ms").isNotNull())
    ts = F.col(ts_col)
    slot = F.try_subtract(ts, F.pmod(ts, F.lit(tick_ms)))
    per_slot = kept.groupBy(key, "window_start_ms", "window_end_ms", slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_window = per_slot.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.min("_slot").alias("_first_slot"),
        F.collect_list(F.struct("_slot", "_n")).alias("_slots"),
    )
    ticks = per_window.withColumn(
        "tick_ms",
        F.explode(F.sequence(F.col("_first_slot") + F.lit(tick_ms), F.col("window_end_ms"), F.lit(tick_ms).cast("bigint"))),
    )
    count_before = F.aggregate(
        F.filter("_slots", lambda s: s["_slot"] < F.col("tick_ms")),
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + s["_n"],
    )
    return ticks.select(
        key, "window_start_ms", "tick_ms", count_before.alias("row_count"),
        (F.col("tick_ms") == F.col("window_end_ms")).alias("is_final"),
    )


def followup_timer_firings(df: DataFrame, key: str, ts_col: str, fires_at_once: str, offset_ms: int) -> DataFrame:
    """Firings of per-row event-time timers at ``ts + offset``, once per pending timer.

    After a row the watermark is the largest time so far minus 1, so the
    timer a row registers fires at once when an earlier row already had a
    time of at least ``ts + offset + 1`` (the boolean column
    ``fires_at_once``) and waits otherwise.  Because the watermark never
    decreases, every waiting registration of a (key, time) precedes every
    immediate one: the waiting ones share a single firing and each immediate
    one fires on its own.  A time too far away for a 64-bit integer never comes.
    """
    fire = F.try_add(ts_col, F.lit(offset_ms))
    waits = ~F.col(fires_at_once)
    grouped = df.where(fire.isNotNull()).groupBy(F.col(key).alias("key"), fire.alias("fire_ms")).agg(
        F.count_if(waits).alias("_waiting"), F.count_if(~waits).alias("_immediate")
    )
    n = F.when(F.col("_waiting") > 0, 1).otherwise(0) + F.col("_immediate")
    return grouped.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), n))).select("key", "fire_ms")


def union_watermark(
    merged: DataFrame, order_by: Sequence[str], first_ts: str, second_ts: str, out: str = "watermark_ms"
) -> DataFrame:
    """Watermark of a union of two inputs, current when each row is processed.

    ``merged`` holds both inputs; ``first_ts`` is a row's event time when it
    comes from the first input (null otherwise) and ``second_ts`` likewise.
    Each input's watermark is its own largest earlier event time minus 1; the
    union's is the smaller of the two, and null while either input has had no
    row, so a silent input holds the union back.
    """
    traced = running_aggregates(
        merged, order_by, {"_first_max": ("max", first_ts), "_second_max": ("max", second_ts)}
    )
    both = F.col("_first_max").isNotNull() & F.col("_second_max").isNotNull()
    return traced.withColumn(out, F.when(both, F.least("_first_max", "_second_max") - F.lit(1))).drop(
        "_first_max", "_second_max"
    )
