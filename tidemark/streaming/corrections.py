"""Highs and lows of event-time windows over a live stream, corrected as late rows arrive.

A window ``[s, e)`` shows a running result while it is open.  Once some row of any
key has reached ``e`` plus the allowed disorder, that result is its first one.
Rows that arrive later still count for a while, and each publishes a correction;
rows that are later than that go to a late output.

Whether a row is late depends on all rows that arrived before it and not on the
micro-batch it comes in.  So each micro-batch takes over the largest event time so
far and the windows that can still change, and settles the order of its own rows
as :mod:`tidemark.operators.closing` does.  Files must arrive in the order of
their rows; where they are cut makes no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.closing import closed_flag_name, with_closed_flags
from tidemark.session import stored
from tidemark.sinks.files import read_output, write_batch
from tidemark.streaming.carried import CarriedTable, EventClock
from tidemark.streaming.runner import run_batches

RESULT = ["first_high", "first_low", "high", "low", "corrections"]


class CorrectedHighLows:
    """Highs and lows of ``value`` per ``key`` and window of ``size_ms``, kept below the folder ``out``.

    ``order_by`` is the order of arrival.  ``out`` gets three folders:

    * ``results``: every result as it is published, with ``kind`` (running, first
      or correction) and its place (``batch``, ``turn``) in the order of publication;
    * ``late``: the rows that came too late to count, unchanged;
    * ``state``: what the next micro-batch takes over.
    """

    def __init__(
        self, spark: SparkSession, out: str, key: str, ts: str, value: str, order_by: Sequence[str],
        size_ms: int, disorder_ms: int, lateness_ms: int,
    ):
        self.spark, self.out = spark, out
        self.key, self.ts, self.value, self.order_by = key, ts, value, list(order_by)
        self.size_ms, self.disorder_ms, self.gone_ms = size_ms, disorder_ms, disorder_ms + lateness_ms
        figures = "first_high double, first_low double, high double, low double, corrections bigint"
        self.schema = f"key string, window_start_ms bigint, {figures}"
        self.clock = EventClock(spark, f"{out}/state/clock")
        self.open = CarriedTable(spark, f"{out}/state/windows", self.schema)

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Run over ``stream``: until all files present are read, or with ``interval`` until the caller stops it."""
        return run_batches(stream, self.apply, checkpoint, interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch.

        Its rows are read twice once their lateness is known: for the late ones, and
        for the windows of all others.  Both are stored, and every output starts there.
        """
        before = self.clock.before(batch_id)
        flagged = with_closed_flags(batch, self.order_by, self.ts, self.size_ms, [self.disorder_ms, self.gone_ms])
        late, gone = (
            F.col(closed_flag_name(d)) | self._closed(before, F.col("window_start_ms"), d) for d in (self.disorder_ms, self.gone_ms)
        )
        rows = stored(flagged.withColumn("_late", late).withColumn("_gone", gone), "high-low-corrections")
        late_rows = stored(rows.where("_late"), "high-low-corrections")
        held = stored(self._held(rows.where("NOT _late"), self.open.before(batch_id)), "high-low-corrections")
        write_batch(late_rows.where("_gone").select(*batch.columns), f"{self.out}/late", batch_id)

        times = held.select(F.col("latest").alias(self.ts)).union(late_rows.select(self.ts))
        before, reached = self.clock.advance(times, self.ts, batch_id)
        results = self._results(held, late_rows.where("NOT _gone"), before, reached)
        write_batch(results.where("kind IS NOT NULL").drop("last"), f"{self.out}/results", batch_id)
        can_change = ~self._closed(reached, F.col("window_start_ms"), self.gone_ms)
        self.open.leave(batch_id, results.where(F.col("last") & can_change))

    def _closed(self, reached: int | None, start: Column, delay_ms: int) -> Column:
        """Whether the event time ``reached`` closes a window at its end plus ``delay_ms``."""
        closing = F.try_add(start, F.lit(self.size_ms + delay_ms).cast("bigint"))
        return F.coalesce(F.lit(reached).cast("bigint") >= closing, F.lit(False))

    def _held(self, on_time: DataFrame, open_windows: DataFrame) -> DataFrame:
        """The windows that are open or get rows that are on time, each with what it held and those rows.

        ``new`` tells whether there were such rows, and ``latest`` is their largest event time.
        """
        own = [F.col(self.value).alias(name) for name in RESULT[:4]]
        each = open_windows.withColumns({"new": F.lit(False), "latest": F.lit(None).cast("bigint")}).unionByName(
            on_time.select(
                F.col(self.key).alias("key"), "window_start_ms", *own, F.lit(0).cast("bigint").alias("corrections"),
                F.lit(True).alias("new"), F.col(self.ts).alias("latest"),
            )
        )
        return each.groupBy("key", "window_start_ms").agg(
            F.max("first_high").alias("first_high"), F.min("first_low").alias("first_low"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.sum("corrections").alias("corrections"), F.bool_or("new").alias("new"), F.max("latest").alias("latest"),
        )

    def _results(self, held: DataFrame, late_rows: DataFrame, before: int | None, reached: int | None) -> DataFrame:
        """All results of the windows ``held`` or with late rows; those not to be published have no ``kind``.

        A window's rows that are on time make one result with what it held.  Each
        late row then adds itself to the results before it; one that finds none is
        the window's first result.
        """
        by = ["key", "window_start_ms"]
        late_rows = late_rows.select(F.col(self.key).alias("key"), "window_start_ms", F.col(self.value).alias("value"), F.struct(*self.order_by).alias("arrival"))
        closes = self._closed(reached, F.col("window_start_ms"), self.disorder_ms)
        closed = self._closed(before, F.col("window_start_ms"), self.disorder_ms)
        kind = F.when(closes & ~closed, F.lit("first")).when(F.col("new"), F.lit("running"))
        own = [F.col("value").alias(name) for name in RESULT[:4]]
        each = held.select(*by, *RESULT, kind.alias("kind"), F.lit(None).cast(late_rows.schema["arrival"].dataType).alias("arrival")).unionByName(
            late_rows.select(*by, *own, F.lit(0).cast("bigint").alias("corrections"), F.lit("correction").alias("kind"), "arrival")
        )
        window = Window.partitionBy(*by)
        order = window.orderBy(F.col("arrival").asc_nulls_first(), "high")  # the same each time, even for rows that tie
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        turn = F.row_number().over(order)
        return each.select(
            *by, F.first("first_high").over(so_far).alias("first_high"), F.first("first_low").over(so_far).alias("first_low"),
            F.max("high").over(so_far).alias("high"), F.min("low").over(so_far).alias("low"),
            (F.first("corrections").over(so_far) + turn - 1).alias("corrections"),
            F.when((turn == 1) & (F.col("kind") == "correction"), F.lit("first")).otherwise(F.col("kind")).alias("kind"),
            turn.alias("turn"), (turn == F.count("*").over(window)).alias("last"),
        )

    def published(self) -> DataFrame:
        """Every result published so far: key, window_start_ms, the figures, kind, turn and batch."""
        empty = self.spark.createDataFrame([], f"{self.schema}, kind string, turn int, batch int")
        return read_output(self.spark, f"{self.out}/results", empty.schema)

    def current(self) -> DataFrame:
        """The live table: the last result of every window."""
        figures = F.struct(*RESULT)
        latest = self.published().groupBy("key", "window_start_ms").agg(F.max_by(figures, F.struct("batch", "turn")).alias("r"))
        return latest.select(F.col("key").alias(self.key), "window_start_ms", "r.*")
