"""Stateful stream operators built on ``transformWithStateInPandas``.

These are the streaming forms of keyed operators whose batch forms live in
:mod:`tidemark.operators`: state is kept per key in the state store (use the
RocksDB provider for large state), rows of one key in a micro-batch are
sorted by the operator's order before they are applied, and timers replace
the batch forms' closed-form rules.

* :func:`running_min_stream` - a key's running minimum and first row.
* :func:`followup_timer_stream` - event-time timers at ``t + offset``, one
  per pending (key, time), firing as the watermark passes.
* :func:`buffered_count_stream` - a cumulative row count reported whenever a
  processing-time timer set by a row fires.
* :func:`accumulate_stream` - a caller's mergeable aggregate per key and window.
* :func:`early_count_stream` - counts of open windows every second, then the final one.
* :func:`with_live_watermark` - every row with the engine's watermark at its micro-batch.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tidemark.operators.aggregates import Accumulator, key_schema, partial_accumulators
from tidemark.session import ship_package

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep stream state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _running_extrema_processor(key, order, value, first_cols, row):
    # Defined per call so the class travels with the job by value: the
    # stream's driver-side Python runner need not import this package.
    at_once = 100_000

    class RunningExtremaProcessor(StatefulProcessor):
        """Per key: the lowest value so far and the first row's id and time, one output per row.

        Micro-batches are taken to arrive in the operator's order (as files of an
        arrival-ordered feed do); within a batch a key's rows are sorted.  A key may
        have a large share of all rows, so only the columns needed are held, as
        plain arrays, and results leave in pieces.
        """

        def __init__(self, key: str, order: Sequence[str], value: str, first_cols: Sequence[str], row: str):
            self.key, self.order, self.value, self.first_cols, self.row = key, list(order), value, list(first_cols), row

        def init(self, handle: StatefulProcessorHandle) -> None:
            fields = [StructField("low", DoubleType(), True)] + [
                StructField(f"first_{c}", LongType(), True) for c in self.first_cols
            ]
            self.state = handle.getValueState("running", StructType(fields))

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            names = list(dict.fromkeys([*self.order, self.value, *self.first_cols, self.row]))
            parts = [[pdf[name] for name in names] for pdf in rows]
            columns = {name: pd.concat(column, ignore_index=True) for name, column in zip(names, zip(*parts))}
            del parts
            order = self._arrival(columns)
            low, *firsts = self.state.get() if self.state.exists() else (None, *[None] * len(self.first_cols))
            if firsts and firsts[0] is None:
                firsts = [int(columns[c].iloc[order[0]]) for c in self.first_cols]
            values, row_ids = columns[self.value].to_numpy(dtype=np.float64), columns[self.row].to_numpy()
            lowest = np.inf if low is None else low
            for start in range(0, len(order), at_once):
                at = order[start : start + at_once]
                running = np.minimum.accumulate(np.concatenate([[lowest], np.where(np.isnan(values[at]), np.inf, values[at])]))[1:]
                lowest = running[-1]
                out = pd.DataFrame({self.key: key[0], "row": row_ids[at], "min_value": np.where(np.isposinf(running), np.nan, running)})
                for c, v in zip(self.first_cols, firsts):
                    out[f"first_{c}"] = v
                yield out
            self.state.update((None if np.isposinf(lowest) else float(lowest), *firsts))

        def _arrival(self, columns: dict[str, pd.Series]) -> np.ndarray:
            """The places of the rows in the operator's order, nulls first."""
            keys = []
            for name in reversed(self.order):
                column = columns[name]
                keys.append(pd.factorize(column, sort=True)[0] if column.dtype == object else column.to_numpy())
                if column.hasnans:
                    keys.append(column.notna().to_numpy())
            return np.lexsort(tuple(keys))

        def close(self) -> None:
            pass

    return RunningExtremaProcessor(key, order, value, first_cols, row)


def running_min_stream(
    stream: DataFrame, key: str, order: Sequence[str], value: str, first_cols: Sequence[str], row: str | None = None
) -> DataFrame:
    """Per row of a stream: its key's lowest ``value`` so far and the key's first row's ``first_cols``.

    Returns ``key, row`` (the id column of that name, by default the last order
    column), ``min_value`` and ``first_<col>``; rows of one key in a micro-batch are applied in ``order``.
    """
    ship_package(stream.sparkSession)
    schema = StructType(
        [StructField(key, stream.schema[key].dataType, True), StructField("row", LongType(), True),
         StructField("min_value", DoubleType(), True)]
        + [StructField(f"first_{c}", LongType(), True) for c in first_cols]
    )
    columns = list(dict.fromkeys([key, *order, value, *first_cols, row or order[-1]]))
    return stream.select(*columns).groupBy(key).transformWithStateInPandas(
        _running_extrema_processor(key, order, value, first_cols, row or order[-1]), schema, "Append", "None"
    )


def _followup_timer_processor(key, ts_col, offset_ms):
    # Defined per call so the class travels with the job by value: the
    # stream's driver-side Python runner need not import this package.
    class FollowupTimerProcessor(StatefulProcessor):
        """Registers an event-time timer at ``ts + offset`` per row unless one is pending; emits firings."""

        def __init__(self, key: str, ts_col: str, offset_ms: int):
            self.key, self.ts_col, self.offset_ms = key, ts_col, offset_ms

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            pending = set(self.handle.listTimers())
            for pdf in rows:
                for ts in pdf[self.ts_col].to_numpy(dtype=np.int64):
                    fire = int(ts) + self.offset_ms
                    if fire not in pending:
                        self.handle.registerTimer(fire)
                        pending.add(fire)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            yield pd.DataFrame({self.key: [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

        def close(self) -> None:
            pass

    return FollowupTimerProcessor(key, ts_col, offset_ms)


def followup_timer_stream(stream: DataFrame, key: str, ts_col: str, offset_ms: int, delay: str = "0 seconds") -> DataFrame:
    """Event-time follow-up firings of a stream, as the engine's watermark passes each timer.

    The watermark is taken on a timestamp derived from ``ts_col`` and the
    timestamp column is dropped before the processor, so rows behind the
    watermark still reach it (and register timers that fire at once).
    """
    ship_package(stream.sparkSession)
    stamped = stream.withColumn("_event_time", F.timestamp_millis(F.col(ts_col))).withWatermark("_event_time", delay)
    schema = StructType([StructField(key, stream.schema[key].dataType, True), StructField("fire_ms", LongType(), True)])
    return stamped.select(key, ts_col).groupBy(key).transformWithStateInPandas(
        _followup_timer_processor(key, ts_col, offset_ms), schema, "Append", "EventTime"
    )


def _buffered_count_processor(key, period_ms):
    # Defined per call so the class travels with the job by value: the
    # stream's driver-side Python runner need not import this package.
    class BufferedCountProcessor(StatefulProcessor):
        """Counts a key's rows; a row finding no pending timer sets one ``period`` ahead on the wall clock."""

        def __init__(self, key: str, period_ms: int):
            self.key, self.period_ms = key, period_ms

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.count = handle.getValueState("count", StructType([StructField("n", LongType(), True)]))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            n = self.count.get()[0] if self.count.exists() else 0
            for pdf in rows:
                n += len(pdf)
            self.count.update((n,))
            if not list(self.handle.listTimers()):
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.period_ms)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            n = self.count.get()[0] if self.count.exists() else 0
            yield pd.DataFrame(
                {self.key: [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()], "reading_count": [n]}
            )

        def close(self) -> None:
            pass

    return BufferedCountProcessor(key, period_ms)


def buffered_count_stream(stream: DataFrame, key: str, period_ms: int) -> DataFrame:
    """Cumulative row counts per key reported at processing-time timer firings.

    Processing-time timers keep the query running batches as the clock moves,
    so run this with a processing-time trigger and stop the query when done
    rather than with ``availableNow``.
    """
    ship_package(stream.sparkSession)
    schema = StructType(
        [StructField(key, stream.schema[key].dataType, True), StructField("fire_ms", LongType(), True),
         StructField("reading_count", LongType(), True)]
    )
    return stream.select(key).groupBy(key).transformWithStateInPandas(
        _buffered_count_processor(key, period_ms), schema, "Append", "ProcessingTime"
    )


def _three_in_a_row_processor(key_col: str, ts_col: str, tie_col: str, carry: Sequence[str], within_ms: int):
    # Defined per call so the class travels with the job by value.
    fields = [StructField(ts_col, LongType(), True), StructField(tie_col, LongType(), True),
              StructField("condition_met", LongType(), True)] + [StructField(c, StringType(), True) for c in carry]

    class ThreeInARowProcessor(StatefulProcessor):
        """Buffers a key's events until the watermark passes them, then matches in time order.

        The last two finalised events stay buffered so a match can span
        firings; events behind the watermark when they arrive are dropped.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.pending = handle.getListState("pending", StructType(fields))
            self.tail = handle.getListState("tail", StructType(fields))

        def _rows(self, state) -> list[tuple]:
            return [tuple(r) for r in state.get()] if state.exists() else []

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            watermark = timerValues.getCurrentWatermarkInMs()
            fresh = []
            for pdf in rows:
                keep = pdf[pdf[ts_col] >= watermark] if watermark > 0 else pdf
                fresh.extend(
                    tuple(r) for r in keep[[ts_col, tie_col, "condition_met", *carry]].itertuples(index=False, name=None)
                )
            if fresh:
                self.pending.appendList(fresh)
                first = min(r[0] for r in self._rows(self.pending))
                for t in list(self.handle.listTimers()):
                    self.handle.deleteTimer(t)
                self.handle.registerTimer(int(first) + 1)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            watermark = timerValues.getCurrentWatermarkInMs()
            pending = sorted(self._rows(self.pending), key=lambda r: (r[0], r[1]))
            ready = [r for r in pending if r[0] < watermark]
            later = [r for r in pending if r[0] >= watermark]
            tail = sorted(self._rows(self.tail), key=lambda r: (r[0], r[1]))
            seq = tail + ready
            out = []
            for i in range(len(tail), len(seq)):
                if i < 2:
                    continue
                a, b, c = seq[i - 2], seq[i - 1], seq[i]
                if a[2] and b[2] and c[2] and c[0] - a[0] < within_ms:
                    out.append((key[0], a[0], a[1], b[1], c[1], *[(a[3 + j], b[3 + j], c[3 + j]) for j in range(len(carry))]))
            self.tail.clear()
            if seq:
                self.tail.put(seq[-2:])
            self.pending.clear()
            if later:
                self.pending.put(later)
                self.handle.registerTimer(int(min(r[0] for r in later)) + 1)
            if out:
                frame = pd.DataFrame(
                    {
                        key_name: [o[k] for o in out]
                        for k, key_name in enumerate([key_col, f"first_{ts_col}", f"first_{tie_col}", f"second_{tie_col}", f"third_{tie_col}"])
                    }
                )
                for j, c in enumerate(carry):
                    frame[f"{c}s"] = [list(o[5 + j]) for o in out]
                yield frame

        def close(self) -> None:
            pass

    return ThreeInARowProcessor()


def three_in_a_row_stream(
    stream: DataFrame,
    key: str,
    ts_col: str,
    tie_col: str,
    condition,
    within_ms: int,
    carry: Sequence[str] = (),
    delay: str = "0 seconds",
) -> DataFrame:
    """Streaming form of three consecutive matching events per key within ``within_ms``.

    Events are ordered by ``(ts_col, tie_col)`` once the engine's watermark
    (largest event time minus ``delay``) has passed them; events arriving
    behind the watermark are dropped.  Returns ``key``, the first event's
    time, the three ``tie_col`` ids, and for each ``carry`` column a list of
    the three values (as text).  Matches still waiting for the watermark when
    the input ends are not reported, as the engine has no end-of-input flush.
    """
    ship_package(stream.sparkSession)
    stamped = (
        stream.withColumn("condition_met", F.coalesce(condition, F.lit(False)).cast("long"))
        .withColumn("_event_time", F.timestamp_millis(F.col(ts_col)))
        .withWatermark("_event_time", delay)
        .select(key, ts_col, tie_col, "condition_met", *[F.col(c).cast("string").alias(c) for c in carry])
    )
    schema = StructType(
        [StructField(key, stream.schema[key].dataType, True), StructField(f"first_{ts_col}", LongType(), True)]
        + [StructField(f"{p}_{tie_col}", LongType(), True) for p in ("first", "second", "third")]
        + [StructField(f"{c}s", ArrayType(StringType()), True) for c in carry]
    )
    return stamped.groupBy(key).transformWithStateInPandas(
        _three_in_a_row_processor(key, ts_col, tie_col, list(carry), within_ms), schema, "Append", "EventTime"
    )


#: Over how many state entries the groups of one window are dealt out.  Stored state relies on it.
GROUP_SLOTS = 64


def _accumulating_processor(group_cols, accumulator, ttl_ms):
    # Defined per call, as the others are; the accumulator may come from any module, so only tasks unpack it.
    packed = cloudpickle.dumps(accumulator)

    class AccumulatingProcessor(StatefulProcessor):
        """Merges what the tasks of a micro-batch accumulated into the stored accumulators of a slot's groups."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getValueState("accumulated", "groups binary", ttl_ms)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            from tidemark.operators.aggregates import merge_pickled

            accumulator = pickle.loads(packed)
            stored = self.state.get()
            held = pickle.loads(stored[0]) if stored else {}
            now = timerValues.getCurrentProcessingTimeInMs() if ttl_ms else 0
            if ttl_ms:
                held = {group: kept for group, kept in held.items() if now - kept[1] < ttl_ms}
            changed = {}
            for pdf in rows:
                for *group, part in pdf[[*group_cols, "accumulated"]].itertuples(index=False, name=None):
                    group = tuple(group)
                    acc = held[group][0] if group in held else None
                    held[group] = (merge_pickled(accumulator, acc, [part]), now)
                    changed[group] = None
            self.state.update((pickle.dumps(held),))
            results = [{**dict(zip(group_cols, group)), **accumulator.result(held[group][0])} for group in changed]
            yield pd.DataFrame({name: pd.Series([r[name] for r in results], dtype=object) for name in results[0]})

        def close(self) -> None:
            pass

    return AccumulatingProcessor()


def accumulate_stream(
    stream: DataFrame, keys: Sequence[str], ts_col: str, size_ms: int, accumulator: Accumulator,
    value_cols: Sequence[str], result_schema: str, ttl_ms: int | None = None,
) -> DataFrame:
    """The streaming form of :func:`tidemark.operators.aggregates.accumulate_by_window`.

    Every micro-batch gives the new result of each group it has rows of (update
    mode).  With ``ttl_ms`` the accumulator of a group that gets no rows for so long is
    dropped; such a stream watches the clock, so it runs until it is stopped and
    never ends by itself.  The groups of a window are kept and reported many at a
    time, in slots that a hash of the keys picks.
    """
    # Spark renames columns that begin with an underscore on their way to a stateful processor.
    partials = partial_accumulators(stream, keys, ts_col, size_ms, accumulator, value_cols).withColumnRenamed("_acc", "accumulated")
    group_cols = partials.columns[:-1]
    slot = F.pmod(F.xxhash64("window_start_ms", *keys), F.lit(GROUP_SLOTS))
    return partials.withColumn("slot", slot).groupBy("window_start_ms", "slot").transformWithStateInPandas(
        _accumulating_processor(group_cols, accumulator, ttl_ms), f"{key_schema(partials)}, {result_schema}", "Update", "ProcessingTime" if ttl_ms else "None"
    )


#: Over how many state entries the open windows of a stream are dealt out.  Stored state relies on it.
WINDOW_SLOTS = 128


def _early_count_processor(key_name, size_ms, tick_ms):
    # Defined per call, as the others are.
    group = [key_name, "window_start_ms"]

    class EarlyCountProcessor(StatefulProcessor):
        """Counts the rows of a slot's open windows; a timer reports each count at its next tick until the window ends."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.windows = handle.getValueState("windows", "counts binary")

        def _open(self) -> pd.DataFrame | None:
            stored = self.windows.get()
            return pickle.loads(stored[0]) if stored else None

        def _keep(self, windows: pd.DataFrame) -> None:
            """Store the windows, with a timer at the first of their next ticks."""
            if not len(windows):
                self.windows.clear()
                return
            self.windows.update((pickle.dumps(windows),))
            self.handle.registerTimer(int(windows["tick"].min()))

        def _next_tick(self, start: pd.Series, reached: int) -> pd.Series:
            """The next tick that the watermark has not reached, or the window's end."""
            ticks = (reached - start).clip(lower=0) // tick_ms + 1
            return (start + ticks * tick_ms).clip(upper=start + size_ms)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            reached = timerValues.getCurrentWatermarkInMs()
            arrived = pd.concat([pdf.groupby(group, dropna=False, as_index=False)["row_count"].sum() for pdf in rows])
            arrived = arrived[arrived["window_start_ms"] + size_ms > reached]
            if len(arrived):
                arrived = arrived.assign(tick=self._next_tick(arrived["window_start_ms"], reached))
                windows = pd.concat([self._open(), arrived])
                # A window that was open before keeps its tick, which comes first.
                self._keep(windows.groupby(group, dropna=False, as_index=False).agg({"row_count": "sum", "tick": "first"}))
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            reached, windows = timerValues.getCurrentWatermarkInMs(), self._open()
            if windows is None:
                return
            due = windows["tick"] <= reached
            final = windows["window_start_ms"] + size_ms <= reached
            if due.any():
                left = windows[~(due & final)]
                again = self._next_tick(left["window_start_ms"], reached)
                self._keep(left.assign(tick=left["tick"].where(~due[left.index], again)).reset_index(drop=True))
                yield windows[group + ["row_count"]].assign(is_final=final)[due]

        def close(self) -> None:
            pass

    return EarlyCountProcessor()


def early_count_stream(stream: DataFrame, key: str, ts_col: str, size_ms: int, tick_ms: int, delay: str = "0 seconds") -> DataFrame:
    """Counts per ``key`` and event-time window of ``size_ms``: every ``tick_ms`` while it is open, and once when it ends.

    Time is the engine's watermark, which moves between micro-batches; ticks that
    it passes together are reported once.  Rows of ended windows are dropped.
    The windows are kept and reported many at a time, in slots that a hash of key and window picks.
    """
    ship_package(stream.sparkSession)
    stamped = stream.withColumn("_event_time", F.timestamp_millis(F.col(ts_col))).withWatermark("_event_time", delay)
    start = F.col(ts_col) - F.pmod(ts_col, F.lit(size_ms))
    schema = f"`{key}` {stream.schema[key].dataType.simpleString()}, window_start_ms bigint, row_count bigint, is_final boolean"
    rows = stamped.select(key, start.alias("window_start_ms"), F.lit(1).cast("long").alias("row_count"))
    slot = F.pmod(F.xxhash64(key, "window_start_ms"), F.lit(WINDOW_SLOTS))
    return rows.withColumn("slot", slot).groupBy("slot").transformWithStateInPandas(
        _early_count_processor(key, size_ms, tick_ms), schema, "Append", "EventTime"
    )


def _watermark_reader(out):
    # Defined per call, as the others are.
    class WatermarkReader(StatefulProcessor):
        """Keeps no state; it only sees the watermark that the engine hands to stateful steps."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            pass

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            reached = timerValues.getCurrentWatermarkInMs()
            for pdf in rows:
                yield pdf.drop(columns="slot").assign(**{out: pd.array([reached or None] * len(pdf), "Int64")})

        def close(self) -> None:
            pass

    return WatermarkReader()


def with_live_watermark(inputs: Sequence[DataFrame], ts_col: str, spread_by: str, delay: str = "0 seconds", out: str = "watermark_ms") -> DataFrame:
    """The union of streams with equal columns, each row with the watermark of its micro-batch.

    Each input has a watermark of its own, its largest event time less ``delay``.
    That of the union is the smallest of them, so an input that is silent or
    behind holds it back; it is null until every input has had a row.  Rows are
    spread over the tasks by a hash of ``spread_by``, and no row is dropped as late.
    """
    spark = inputs[0].sparkSession
    ship_package(spark)
    columns = inputs[0].columns
    stamped = [
        stream.withColumn("_event_time", F.timestamp_millis(F.col(ts_col))).withWatermark("_event_time", delay).select(*columns)
        for stream in inputs
    ]
    union = functools.reduce(DataFrame.unionByName, stamped)
    schema = StructType([*(StructField(f.name, f.dataType) for f in union.schema), StructField(out, LongType())])
    slot = F.pmod(F.xxhash64(spread_by), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return union.withColumn("slot", slot).groupBy("slot").transformWithStateInPandas(_watermark_reader(out), schema, "Append", "EventTime")
