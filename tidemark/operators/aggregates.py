"""User-defined window aggregates: mergeable accumulators and whole-window functions.

Built-in aggregates cover most jobs.  When a user needs an aggregate of their
own per key and tumbling window, :func:`accumulate_by_window` runs it in two
phases like Spark's own partial aggregation: each task folds its rows into one
accumulator per (key, window) and emits only those accumulators; a second
step merges the partial accumulators of each group and
finishes them.  Rows of one group go to one task first, so that most groups are
folded in one call, but a hot one is split over several tasks, which
is why the accumulator must have a real ``merge``.

:func:`process_window` instead hands every row of a window to a user function
at once, for logic that needs the whole window (such as reporting the window
end with a statistic over all its rows).  It holds one window's rows in a
task, so prefer accumulators when the logic can be decomposed.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package


# Accumulators that a task holds before it passes them on; a group may have several partial ones.
MOST_HELD = 50_000
# Rows that a task sorts into groups at once, and results that it returns together.
ROWS_AT_ONCE, RESULTS_AT_ONCE = 500_000, 10_000


class Accumulator(Protocol):
    """An aggregate with partial states: create, add a batch of rows, merge, finish."""

    def create(self) -> Any: ...

    def add(self, acc: Any, rows: pd.DataFrame) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> dict: ...


def accumulate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_ms: int,
    accumulator: Accumulator,
    value_cols: Sequence[str],
    result_schema: str,
) -> DataFrame:
    """Apply ``accumulator`` per key and tumbling event-time window of ``size_ms``.

    Returns ``keys, window_start_ms, window_end_ms`` and the fields of
    ``result_schema`` (a DDL string of what ``result`` returns).
    """
    partials = partial_accumulators(df, keys, ts_col, size_ms, accumulator, value_cols)
    group_cols = partials.columns[:-1]

    def finish(group: tuple, rows: pd.DataFrame) -> dict:
        return {**dict(zip(group_cols, group)), **accumulator.result(merge_pickled(accumulator, None, rows["_acc"]))}

    finished = _call_per_group(partials, group_cols, finish, f"{key_schema(partials)}, {result_schema}")
    return finished.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def merge_pickled(accumulator: Accumulator, acc: Any, pickled: Iterable[bytes]) -> Any:
    """Merge stored accumulators into ``acc``, or into the first of them if that is None."""
    for part in map(pickle.loads, pickled):
        acc = part if acc is None else accumulator.merge(acc, part)
    return acc


def key_schema(partials: DataFrame) -> str:
    """The schema of the group's columns, all but the accumulator."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in partials.schema.fields[:-1])


def partial_accumulators(
    df: DataFrame, keys: Sequence[str], ts_col: str, size_ms: int, accumulator: Accumulator, value_cols: Sequence[str]
) -> DataFrame:
    """What each task accumulates per key and window: ``keys, window_start_ms`` and the pickled accumulator ``_acc``.

    ``df`` may be a stream.  A group's rows meet in one task, or in several if
    they are very many, and then cost a row for each.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    start = F.col(ts_col) - F.pmod(ts_col, F.lit(size_ms))
    rows = df.select(*keys, start.alias("window_start_ms"), *value_cols)
    group_cols = keys + ["window_start_ms"]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in group_cols)
    # Streams are not re-planned as they run, so they can't split a hot group.
    rows = rows.repartition(*group_cols) if df.isStreaming else rows.hint("rebalance", *group_cols)

    def packed(accs: dict[tuple, Any]) -> pd.DataFrame:
        out = pd.DataFrame([list(g) for g in accs], columns=group_cols)
        out["_acc"] = [pickle.dumps(a) for a in accs.values()]
        return out

    def partial(batches):
        accs: dict[tuple, Any] = {}
        for pdf in _joined(batches, ROWS_AT_ONCE):
            number = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(number, kind="stable")
            pdf, starts = pdf.take(order), np.flatnonzero(np.diff(number[order], prepend=-1))
            groups = zip(*(pdf[name].iloc[starts] for name in group_cols))
            for group, start, end in zip(groups, starts.tolist(), [*starts[1:].tolist(), len(pdf)]):
                acc = accs.get(group)
                accs[group] = accumulator.add(accumulator.create() if acc is None else acc, pdf.iloc[start:end])
            if len(accs) >= MOST_HELD:
                yield packed(accs)
                accs = {}
        if accs:
            yield packed(accs)

    return rows.mapInPandas(partial, f"{key_ddl}, _acc binary")


def _joined(batches: Iterable[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """The rows of the batches in frames of at least ``least`` rows, but for the last."""
    held, rows = [], 0
    for pdf in batches:
        held.append(pdf)
        rows += len(pdf)
        if rows >= least:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


def process_window(
    df: DataFrame,
    keys: Sequence[str],
    window_col: str,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | dict],
    schema: str,
) -> DataFrame:
    """Call ``fn(group_key, rows)`` once with all rows of each key and window.

    ``window_col`` is a column identifying the window (for example the
    ``window`` struct from ``F.window`` or a start in ms); ``schema`` is the DDL
    of what ``fn`` returns: a frame, or a dict for a single row, which costs less.
    """
    return _call_per_group(df, [*keys, window_col], fn, schema)


def _call_per_group(df: DataFrame, group_cols: Sequence[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | dict], schema: str) -> DataFrame:
    """What ``fn(group, rows)`` returns for every group.

    Rows reach Python many groups at a time, as most groups are small.
    """
    ship_package(df.sparkSession)
    group_cols = list(group_cols)
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(F.lit(0)))

    def called(batches):
        results = []
        for group, rows in _whole_groups(batches, group_cols):
            results.append(fn(group, rows))
            if len(results) >= RESULTS_AT_ONCE:
                yield _frame(results)
                results = []
        if results:
            yield _frame(results)

    return df.withColumn("_first", place == 1).mapInPandas(called, schema)


def _whole_groups(batches: Iterable[pd.DataFrame], group_cols: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Each group and its rows; they follow each other, and ``_first`` marks where a group begins."""
    group, held = (), []
    for pdf in batches:
        first = pdf.pop("_first").to_numpy(dtype=bool)
        columns = [pdf[name].to_numpy() for name in group_cols]
        edges = [0, *(np.flatnonzero(first[1:]) + 1).tolist(), len(pdf)] if len(pdf) else []
        for start, end in zip(edges, edges[1:]):
            if first[start]:
                if held:
                    yield group, _one(held)
                group, held = tuple(column[start] for column in columns), []
            held.append(pdf.iloc[start:end])
    if held:
        yield group, _one(held)


def _one(parts: list[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(parts) if len(parts) > 1 else parts[0]
    rows.index = pd.RangeIndex(len(rows))
    return rows


def _frame(results: list[pd.DataFrame | dict]) -> pd.DataFrame:
    if not isinstance(results[0], dict):
        return pd.concat(results, ignore_index=True)
    columns = {name: [row[name] for row in results] for name in results[0]}
    # Whole numbers beside a null stay whole.
    return pd.DataFrame({name: pd.Series(values, dtype=object if None in values else None) for name, values in columns.items()})
