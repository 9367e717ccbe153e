"""Tumbling and sliding event-time windows, and exact window aggregates.

Event times are epoch milliseconds (BIGINT).  Window bounds are aligned to the
epoch and half-open, ``[start, start + size)``; a window with no rows emits
nothing.  All aggregates here are plain SQL aggregates, so Spark plans them as
a partial aggregate before the shuffle and a final one after it: a hot key is
combined inside each task before any row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact decimal type used to sum doubles so a sum does not depend on how rows
# were split into partial sums.
EXACT_SUM_TYPE = "decimal(38,12)"


def window_start_ms(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of length ``size_ms`` holding ``ts_ms``."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))


def with_tumbling_window(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window of each row."""
    start = window_start_ms(ts_ms, size_ms)
    return df.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def with_sliding_windows(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) for windows of ``size_ms`` starting every ``slide_ms``.

    Each row lies in ``ceil(size / slide)`` windows; the candidate starts are
    generated with ``sequence`` and exploded, so the expansion stays inside the
    scan's code-generated stage.
    """
    last = window_start_ms(ts_ms, slide_ms)
    first = last - F.lit(((size_ms + slide_ms - 1) // slide_ms - 1) * slide_ms)
    starts = F.filter(
        F.sequence(first, last, F.lit(slide_ms).cast("bigint")),
        lambda s: F.col(ts_ms) < s + F.lit(size_ms),
    )
    return df.withColumn("window_start_ms", F.explode(starts)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-null values, null when there are none.

    Where the decimal type holds all values exactly, as it does readings, the sum
    is taken in it, so the result is the same however the rows are split between
    tasks and partial aggregates.  NaN, infinities and values too small or large
    for it make the sum a plain one of doubles.
    """
    v = F.col(value) if isinstance(value, str) else value
    exact = v.try_cast(EXACT_SUM_TYPE)
    fits = F.coalesce(F.bool_and(F.coalesce(exact.cast("double") == v, v.isNull())), F.lit(True))
    total = F.when(fits, F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(v)) / F.nullif(F.count(v), F.lit(0))


def high_low(value: str) -> list[Column]:
    """Highest and lowest non-null value (both null when all are null)."""
    return [F.max(value).alias("high"), F.min(value).alias("low")]
