"""Running aggregates in a total order, computed across many tasks.

Stream jobs ask questions such as "what is the largest event time among all
rows that arrived before this one?" (the watermark a row meets) or "what is
this sensor's lowest temperature so far?".  A window function ordered over the
whole table would run in a single task, and one partitioned by a hot key would
put that key's rows in one task.  Instead the rows are range-partitioned on
(group keys, order keys), so every task holds one contiguous slice of the
order and a hot key spans many slices.

Each task scans its slice once in Arrow batches.  Because slices are
contiguous, only the first key of a slice can continue a group from earlier
slices; its carry is the combination of the last-group totals of the earlier
slices that end with the same key, which form a run just before it.  The
carry is computed with windows over one row per slice, has at most one row
per slice, is broadcast (its size is bounded by the slice count), and is
applied without moving the scanned rows again.  Work per task is bounded by
the slice size whatever the skew of keys or arrival times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.session import checkpoint_root, ship_package

_SLICE = "_slice"
_POS = "_pos"
OPS = ("max", "min", "first")


def _sentinel(op: str, dtype: np.dtype):
    if np.issubdtype(dtype, np.floating):
        return -np.inf if op == "max" else np.inf
    info = np.iinfo(dtype)
    return info.min if op == "max" else info.max


def _running(op: str, values: np.ndarray, valid: np.ndarray, gid: np.ndarray):
    """Inclusive running aggregate per group id over non-null values: (result, has_value)."""
    n = len(values)
    if op == "first":
        pos = np.where(valid, np.arange(n), n)
        first = pd.Series(pos).groupby(gid, sort=False).cummin().to_numpy()
        has = first < n
        return values[np.minimum(first, n - 1)], has
    # NaN counts as larger than any number, as in Spark's own aggregates.
    nan = valid & np.isnan(values)
    filled = np.where(valid & ~nan, values, _sentinel(op, values.dtype))
    grouped = pd.Series(filled).groupby(gid, sort=False)
    result = (grouped.cummax() if op == "max" else grouped.cummin()).to_numpy()
    has = _seen(valid, gid)
    if nan.any():
        result = np.where(_seen(nan, gid) if op == "max" else ~_seen(valid & ~nan, gid), np.nan, result)
    return result, has


def _seen(flags: np.ndarray, gid: np.ndarray) -> np.ndarray:
    """Whether a row or one before it in its group is flagged."""
    return pd.Series(flags.astype(np.int64)).groupby(gid, sort=False).cumsum().to_numpy() > 0


def _lex_less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise lexicographic ``a < b`` for matrices (or a row broadcast against a matrix)."""
    a = np.broadcast_to(a, b.shape) if a.ndim == 1 else a
    b = np.broadcast_to(b, a.shape) if b.ndim == 1 else b
    less = np.zeros(a.shape[0], dtype=bool)
    equal = np.ones(a.shape[0], dtype=bool)
    for j in range(a.shape[1]):
        less |= equal & (a[:, j] < b[:, j])
        equal &= a[:, j] == b[:, j]
    return less


def _running_struct(op: str, values: np.ndarray, valid: np.ndarray, gid: np.ndarray):
    """Inclusive running lexicographic min/max of the rows of ``values`` per group id."""
    n = values.shape[0]
    order = np.lexsort(values.T[::-1])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    if op == "min":
        best = pd.Series(np.where(valid, rank, n)).groupby(gid, sort=False).cummin().to_numpy()
        has = best < n
    else:
        best = pd.Series(np.where(valid, rank, -1)).groupby(gid, sort=False).cummax().to_numpy()
        has = best >= 0
    return values[order[np.clip(best, 0, n - 1)]], has


def _combine(op: str, earlier, later):
    if op == "first":
        return earlier
    return np.maximum(earlier, later) if op == "max" else np.fmin(earlier, later)


def _slice_scanner(keys: Sequence[str], specs: Sequence[tuple[str, str, str]], inclusive: bool):
    """Build the per-task function: running aggregates within one ordered slice."""

    def struct_output(out, op, column, gid, starts, first_group, continuing, n):
        """Lexicographic running min/max of a struct column of integers or timestamps."""
        children = column.flatten()
        matrix = np.stack(
            [np.asarray(c.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) for c in children],
            axis=1,
        )
        valid = ~column.is_null().to_numpy(zero_copy_only=False)
        running, seen = _running_struct(op, matrix, valid, gid)
        previous = carry[out] if continuing else None
        if previous is not None:
            prev = np.asarray(previous, dtype=np.int64)
            rows = np.flatnonzero(first_group)
            current = running[rows]
            wins = _lex_less(prev, current) if op == "min" else _lex_less(current, prev)
            take = ~seen[rows] | wins
            running[rows[take]] = prev
            seen[first_group] = True
        if inclusive:
            result, result_valid = running, seen
        else:
            result = np.empty_like(running)
            result_valid = np.zeros(n, dtype=bool)
            if n > 1:
                result[1:] = running[:-1]
                result_valid[1:] = seen[:-1] & ~starts[1:]
            if previous is not None:
                result[0] = previous
                result_valid[0] = True
            else:
                result[0] = running[0]
        carry[out] = tuple(int(v) for v in running[-1]) if seen[-1] else None
        fields = [column.type.field(j) for j in range(column.type.num_fields)]
        arrays = [pa.array(result[:, j], type=pa.int64()).cast(f.type) for j, f in enumerate(fields)]
        return pa.StructArray.from_arrays(arrays, fields=fields, mask=pa.array(~result_valid))

    carry: dict[str, object] = {out: None for out, _, _ in specs}

    def scan(batches):
        from pyspark import TaskContext

        slice_id = TaskContext.get().partitionId()
        last_key: tuple | None = None
        have_last = False
        offset = 0
        for out, _, _ in specs:
            carry[out] = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            key_arrays = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            for arr in key_arrays:
                if n > 1:
                    starts[1:] |= arr[1:] != arr[:-1]
            first_key = tuple(a[0] for a in key_arrays)
            continuing = have_last and first_key == last_key
            starts[0] = not continuing
            gid = np.cumsum(starts)
            first_group = gid == gid[0]
            outputs = []
            for out, op, col in specs:
                column = batch.column(col)
                if pa.types.is_struct(column.type):
                    outputs.append(struct_output(out, op, column, gid, starts, first_group, continuing, n))
                    continue
                valid = ~column.is_null().to_numpy(zero_copy_only=False)
                wide = pa.float64() if pa.types.is_floating(column.type) else pa.int64()
                dtype = np.float64 if wide == pa.float64() else np.int64
                values = np.asarray(column.cast(wide).fill_null(0).to_numpy(zero_copy_only=False), dtype=dtype)
                running, seen = _running(op, values, valid, gid)
                previous = carry[out] if continuing else None
                if previous is not None:
                    held = first_group & seen
                    running[held] = _combine(op, previous, running[held])
                    running[first_group & ~seen] = previous
                    seen[first_group] = True
                if inclusive:
                    result, result_valid = running, seen
                else:
                    result = np.empty_like(running)
                    result_valid = np.zeros(n, dtype=bool)
                    if n > 1:
                        result[1:] = running[:-1]
                        result_valid[1:] = seen[:-1] & ~starts[1:]
                    if previous is not None:
                        result[0] = previous
                        result_valid[0] = True
                    else:
                        result[0] = running[0]
                carry[out] = running[-1] if seen[-1] else None
                outputs.append(pa.array(result, type=wide, mask=~result_valid).cast(column.type))
            last_key = tuple(a[-1] for a in key_arrays)
            have_last = True
            slice_col = pa.array(np.full(n, slice_id, dtype=np.int32))
            pos_col = pa.array(np.arange(offset, offset + n, dtype=np.int64))
            offset += n
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [slice_col, pos_col] + outputs,
                names=list(batch.schema.names) + [_SLICE, _POS] + [out for out, _, _ in specs],
            )

    return scan


def _total(op: str, col: str):
    """Aggregate of one slice's group, with fixed-width buffers so it hash-aggregates."""
    if op == "first":
        present = F.col(col).isNotNull()
        return F.min_by(F.when(present, F.col(col)), F.when(present, F.col(_POS)))
    return F.max(col) if op == "max" else F.min(col)


def _along(op: str, col: str):
    """Running combination of slice totals in slice order (a window aggregate)."""
    if op == "first":
        return F.first(col, ignorenulls=True)
    return F.max(col) if op == "max" else F.min(col)


def running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    partition_by: Sequence[str] = (),
    inclusive: bool = False,
    num_slices: int | None = None,
) -> DataFrame:
    """Append running aggregates over a total order.

    ``aggregates`` maps an output column to ``(op, input column)`` with op
    ``max``, ``min`` or ``first`` (the first non-null value); ``max`` and
    ``min`` also take a struct of integer or timestamp fields, compared
    field by field.  With
    ``inclusive`` the aggregate covers rows up to and including the current
    one, otherwise strictly earlier rows only (null when there are none).
    ``partition_by`` restarts the aggregate for each key; nulls are skipped
    like SQL aggregates.  Rows that tie on every order column must be
    interchangeable copies, since their relative order is not fixed.

    The scanned slices are checkpointed to the shared checkpoint folder so the
    per-slice totals and the rows they are applied to come from one fixed
    partitioning, and so a lost executor re-reads rather than re-plans them.
    The small carry table is checkpointed too, so every consumer of the result
    only reads the slices and joins the broadcast carry.
    """
    for _, (op, _) in aggregates.items():
        if op not in OPS:
            raise ValueError(f"unknown running aggregate {op!r}")
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keys = list(partition_by)
    order = list(order_by)
    sort_cols = keys + order
    specs = [(out, op, col) for out, (op, col) in aggregates.items()]
    out_fields = [StructField(out, df.schema[col].dataType, True) for out, _, col in specs]
    schema = StructType(
        list(df.schema.fields)
        + [StructField(_SLICE, IntegerType(), False), StructField(_POS, LongType(), False)]
        + out_fields
    )

    # Without a fixed count, AQE sizes the slices by bytes, merging only adjacent
    # ranges, so slices stay contiguous and numbered in order.
    ranged = (
        df.repartitionByRange(num_slices, *sort_cols) if num_slices else df.repartitionByRange(*sort_cols)
    ).sortWithinPartitions(*sort_cols)
    local = ranged.mapInArrow(_slice_scanner(keys, specs, inclusive), schema).checkpoint(eager=True)

    key_struct = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    # Totals per slice and key, then per slice its first key and its last key's totals.
    totals = local.groupBy(_SLICE, *keys).agg(
        F.min(_POS).alias("_first_pos"),
        F.max(_POS).alias("_last_pos"),
        *[_total(op, col).alias(f"_total_{out}") for out, op, col in specs],
    )
    per_slice = totals.groupBy(_SLICE).agg(
        F.min_by(key_struct, F.col("_first_pos")).alias("_first_key"),
        F.max_by(
            F.struct(key_struct.alias("_key"), *[F.col(f"_total_{out}") for out, _, _ in specs]), F.col("_last_pos")
        ).alias("_last"),
    )
    slices = per_slice.select(
        _SLICE,
        "_first_key",
        F.col("_last._key").alias("_last_key"),
        *[F.col(f"_last._total_{out}").alias(f"_total_{out}") for out, _, _ in specs],
    )
    # Slices that end with one key form a contiguous run of the order; combine
    # their last-group totals along the run.  A slice's carry is that running
    # total at the slice before it, when that slice ends with this slice's first
    # key.  Both windows run over one row per slice.
    run = Window.partitionBy("_last_key").orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, 0)
    along = slices.select(
        _SLICE,
        "_first_key",
        "_last_key",
        *[_along(op, f"_total_{out}").over(run).alias(f"_run_{out}") for out, op, _ in specs],
    )
    previous = Window.orderBy(_SLICE)
    carry = (
        along.select(
            F.col(_SLICE).alias("_carry_slice"),
            "_first_key",
            F.lag("_last_key").over(previous).alias("_previous_key"),
            *[F.lag(f"_run_{out}").over(previous).alias(f"_carry_{out}") for out, _, _ in specs],
        )
        .where(F.col("_previous_key").eqNullSafe(F.col("_first_key")))
        .drop("_previous_key")
        .checkpoint(eager=True)
    )
    joined = local.join(F.broadcast(carry), local[_SLICE] == carry["_carry_slice"], "left")
    applies = F.coalesce(key_struct.eqNullSafe(F.col("_first_key")), F.lit(False)) if keys else F.col(
        "_carry_slice"
    ).isNotNull()
    results = []
    for out, op, _ in specs:
        c = F.col(f"_carry_{out}")
        mine = local[out]
        if op == "first":
            merged = F.coalesce(c, mine)
        elif op == "max":
            merged = F.greatest(mine, c)
        else:
            merged = F.least(mine, c)
        results.append(F.when(applies, merged).otherwise(mine).alias(out))
    return joined.select(*[local[c] for c in df.columns], *results)
