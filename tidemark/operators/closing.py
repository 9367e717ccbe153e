"""When did a window close?  Window-closing rules without ordering all rows.

An event-time window ``[s, e)`` with allowed disorder ``d`` is closed for a
row once any row that arrived earlier had an event time of at least
``e + d`` (the largest earlier event time reached the threshold).  So a row
is behind its window exactly when the *first arrival* among rows with event
time ``>= e + d`` came before it.

The first arrivals are computed without a global order.  Rows are grouped once
by event-time cell, a grid that every threshold falls on; each cell keeps its
earliest arrival (a partial aggregate, so hot keys and hot cells are combined
inside each task).  A running minimum from the latest cell down gives the
earliest arrival at or after any threshold.  It has two levels, inside blocks of
cells and over one row for each block, so no task orders all cells.  The lookup
table has one row per threshold, so its size follows the event-time span and
not the row count.  It is written and read back, which tells Spark its true size:
a small one is broadcast to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored


def closed_flag_name(delay_ms: int) -> str:
    """Name of the flag column for windows closed at their end plus ``delay_ms``."""
    return f"closed_after_{delay_ms}"


# Cells that the running minimum takes in one block.
BLOCK_CELLS = 4096


def _arrival(df: DataFrame, order_by: Sequence[str]) -> Column:
    """The place of a row in ``order_by`` order, as one number if that is a time and an id.

    Spark aggregates such a number by hash, but sorts all rows to aggregate a
    struct.
    """
    kinds = [df.schema[c].dataType.typeName() for c in order_by]
    if kinds != ["timestamp", "long"]:
        return F.struct(*[F.col(c) for c in order_by])
    # Microseconds have at most 18 digits, and 64-bit integers span less than 2 * 10**19; nulls come first.
    micros = F.coalesce(F.unix_micros(order_by[0]), F.lit(-(10**18) + 1)).cast("decimal(18,0)")
    number = F.coalesce(order_by[1], F.lit(-(2**63)).cast("bigint")).cast("decimal(19,0)")
    return (micros * F.lit(str(2 * 10**19)).cast("decimal(20,0)") + number).cast("decimal(38,0)")


def _cell(ts: Column, grid: int) -> Column:
    """First millisecond of the grid cell of ``ts``; null if that is out of range."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(grid)))


def _first_arrivals(cells: DataFrame, thresholds: DataFrame, grid: int) -> DataFrame:
    """For each ``_threshold`` (a multiple of ``grid``): the earliest arrival ``_first_from`` in cells from there on.

    ``cells`` has ``_cell`` and its earliest arrival ``_first``.
    """
    block = F.floor(F.col("_cell") / F.lit(grid * BLOCK_CELLS))
    marks = stored(
        cells.select("_cell", "_first", F.lit(None).cast("bigint").alias("_threshold"))
        .unionByName(thresholds.select(F.col("_threshold").alias("_cell"), "_threshold"), allowMissingColumns=True)
        .withColumn("_block", block),
        "first-arrivals",
    )
    from_here = Window.partitionBy("_block").orderBy(F.col("_cell").desc()).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = marks.groupBy("_block").agg(F.min("_first").alias("_first")).select("_block", F.min("_first").over(later).alias("_later"))
    return stored(
        marks.withColumn("_inside", F.min("_first").over(from_here)).where("_threshold IS NOT NULL").join(blocks, "_block")
        .select("_threshold", F.least("_inside", "_later").alias("_first_from")),
        "first-arrivals",
    )


def with_closed_flags(
    df: DataFrame, order_by: Sequence[str], ts_col: str, size_ms: int, delays_ms: Sequence[int]
) -> DataFrame:
    """Add the row's tumbling window and, per delay ``d``, ``closed_after_<d>``.

    ``closed_after_<d>`` is true when a row earlier in ``order_by`` order had
    an event time of at least ``window_end_ms + d``.  Rows that tie on every
    order column count as simultaneous, not earlier.  A bound that does not fit
    a 64-bit integer is null, and such a window never closes.
    """
    delays = sorted(set(int(d) for d in delays_ms))
    grid = reduce(gcd, [size_ms, *[d for d in delays if d]])
    ts = F.col(ts_col)
    windowed = (
        df.withColumn("window_start_ms", _cell(ts, size_ms))
        .withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))
        .withColumn("_arrival", _arrival(df, order_by))
    )
    cells = stored(
        windowed.groupBy(_cell(ts, grid).alias("_cell")).agg(F.min("_arrival").alias("_first")).where("_cell IS NOT NULL"),
        "first-arrivals",
    )
    end_of_cell = F.try_add(_cell(F.col("_cell"), size_ms), F.lit(size_ms))
    ends = cells.select(end_of_cell.alias("_end")).where("_end IS NOT NULL").distinct()
    thresholds = ends.select(F.explode(F.array(*[F.try_add("_end", F.lit(d)) for d in delays])).alias("_threshold"))
    first_from = _first_arrivals(cells, thresholds.where("_threshold IS NOT NULL").distinct(), grid)
    of_delay = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.try_subtract("_threshold", F.lit(d)).alias("_end")) for d in delays]))
    per_end = stored(
        first_from.select(of_delay.alias("of"), "_first_from").groupBy("of._end")
        .agg(*[F.min(F.when(F.col("of.d") == d, F.col("_first_from"))).alias(f"_first_{d}") for d in delays]),
        "first-arrivals",
    )
    joined = windowed.join(per_end, windowed["window_end_ms"] == per_end["_end"], "left")
    flags = [
        F.coalesce(F.col(f"_first_{d}") < F.col("_arrival"), F.lit(False)).alias(closed_flag_name(d)) for d in delays
    ]
    return joined.select(*df.columns, "window_start_ms", "window_end_ms", *flags)


def with_reached_flag(
    df: DataFrame, order_by: Sequence[str], ts_col: str, threshold: Column, grid_ms: int, name: str
) -> DataFrame:
    """Add ``name``: whether a row earlier in ``order_by`` order had time >= the row's ``threshold``.

    ``threshold`` must be a multiple of ``grid_ms``, or null for one that is never
    reached; the lookup table then has one entry per threshold.
    """
    rows = df.withColumn("_arrival", _arrival(df, order_by)).withColumn("_row_threshold", threshold)
    cells = rows.groupBy(_cell(F.col(ts_col), grid_ms).alias("_cell")).agg(F.min("_arrival").alias("_first"))
    thresholds = rows.select(F.col("_row_threshold").alias("_threshold")).where("_threshold IS NOT NULL").distinct()
    first_from = _first_arrivals(cells.where("_cell IS NOT NULL"), thresholds, grid_ms)
    joined = rows.join(first_from, rows["_row_threshold"] == first_from["_threshold"], "left")
    reached = F.coalesce(F.col("_first_from") < F.col("_arrival"), F.lit(False)).alias(name)
    return joined.select(*df.columns, reached)
