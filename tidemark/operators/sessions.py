"""Gap-based sessions per key, with hot keys split across tasks.

A row joins its key's current session when its time is less than the
session's largest time plus the gap; otherwise it opens a new session.  Rows
are range-partitioned on (key, time), so a hot key's rows spread over many
tasks.  Each task cuts its ordered slice into partial sessions in one pass;
only partial-session totals are shuffled, and a window over those (a key has
at most one partial per session plus one per slice it spans) stitches
partials that continue across slice borders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.session import ship_package


def _partial_session_marker(keys: Sequence[str], ts_col: str, gap_ms: int):
    def mark(batches):
        from pyspark import TaskContext

        slice_id = TaskContext.get().partitionId()
        last_key: tuple | None = None
        last_ts = None
        last_start = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ts = np.asarray(batch.column(ts_col).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.zeros(n, dtype=bool)
            key_arrays = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            for arr in key_arrays:
                if n > 1:
                    starts[1:] |= arr[1:] != arr[:-1]
            if n > 1:
                starts[1:] |= (ts[1:] - ts[:-1]) >= gap_ms
            first_key = tuple(a[0] for a in key_arrays)
            continuing = last_key is not None and first_key == last_key and ts[0] - last_ts < gap_ms
            starts[0] = not continuing
            idx = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            local_start = ts[idx]
            if continuing:
                # Rows before this batch's first cut continue the previous batch's session.
                local_start = np.where(idx == 0, last_start, local_start)
            last_key = tuple(a[-1] for a in key_arrays)
            last_ts = ts[-1]
            last_start = local_start[-1]
            yield pa.RecordBatch.from_arrays(
                list(batch.columns)
                + [pa.array(np.full(n, slice_id, dtype=np.int32)), pa.array(local_start, type=pa.int64())],
                names=list(batch.schema.names) + ["_slice", "_local_start"],
            )

    return mark


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap_ms: int,
    sums: Mapping[str, Column] | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Sessions per key: ``keys``, ``session_start_ms``, ``session_end_ms``, ``row_count``.

    ``session_end_ms`` is the session's largest time plus the gap.  ``sums``
    maps output names to per-row expressions that are summed over a session
    (use decimals for exact sums of doubles).  ``ts_col`` must be non-null.
    """
    spark = df.sparkSession
    ship_package(spark)
    sums = dict(sums or {})
    measure_cols = [expr.alias(f"_m_{name}") for name, expr in sums.items()]
    narrow = df.select(*keys, F.col(ts_col).cast("long").alias(ts_col), *measure_cols)
    sort_cols = list(keys) + [ts_col]
    schema = StructType(
        list(narrow.schema.fields)
        + [StructField("_slice", IntegerType(), False), StructField("_local_start", LongType(), False)]
    )
    ranged = narrow.repartitionByRange(num_slices, *sort_cols) if num_slices else narrow.repartitionByRange(*sort_cols)
    marked = (
        ranged.sortWithinPartitions(*sort_cols)
        .mapInArrow(_partial_session_marker(keys, ts_col, gap_ms), schema)
    )
    partials = marked.groupBy(*keys, "_slice", "_local_start").agg(
        F.min(ts_col).alias("_first"),
        F.max(ts_col).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(f"_m_{name}").alias(f"_s_{name}") for name in sums],
    )
    order = Window.partitionBy(*keys).orderBy("_first", "_slice")
    reach = F.max(F.col("_last") + F.lit(gap_ms)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = partials.withColumn(
        "_opens", F.when(reach.isNull() | (F.col("_first") >= reach), 1).otherwise(0)
    ).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return opened.groupBy(*keys, "_session").agg(
        F.min("_first").alias("session_start_ms"),
        (F.max("_last") + F.lit(gap_ms)).alias("session_end_ms"),
        F.sum("_rows").alias("row_count"),
        *[F.sum(f"_s_{name}").alias(name) for name in sums],
    ).drop("_session")
