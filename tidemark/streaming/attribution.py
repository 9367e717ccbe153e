"""The last match of each row of one live stream among the rows of another.

Both streams are read together.  Rows may arrive up to ``lateness_ms`` after their
event time; later ones join nothing and go to a late output.  So once both streams
have arrived that far past a row, nothing new can match it: its last match is
settled and it is forgotten, and so are the other stream's rows that no open or
future row can reach back to.  What is kept follows the span of time that can
still match and not the length of the streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import latest_before
from tidemark.sinks.files import read_output, write_batch
from tidemark.session import stored
from tidemark.streaming.carried import CarriedTable
from tidemark.streaming.runner import run_batches


class LastMatches:
    """For every row of ``left`` the last row of ``right`` of the same ``key`` in the ``within_ms`` up to it.

    Both streams have the columns ``key``, ``ts`` (event time in milliseconds) and
    ``arrival`` (a timestamp).  ``order_by`` settles ties among rows of ``right``.
    The folder ``out`` gets ``settled``, the rows of ``left`` with their ``match``;
    ``late/left`` and ``late/right``, rows that came too late, unchanged; and
    ``state``.
    """

    def __init__(
        self, spark: SparkSession, out: str, left: DataFrame, right: DataFrame, key: str, ts: str, arrival: str,
        within_ms: int, lateness_ms: int, order_by: Sequence[str] = (),
    ):
        self.out, self.key, self.ts, self.arrival = out, key, ts, arrival
        self.within_ms, self.lateness_ms, self.order_by = within_ms, lateness_ms, order_by
        self.both = _side(left, "left").unionByName(_side(right, "right"), allowMissingColumns=True)
        self.spark, schema = spark, spark.createDataFrame([], self.both.schema)
        self.open = CarriedTable(spark, f"{out}/state/rows", schema.schema)
        self.clocks = CarriedTable(spark, f"{out}/state/clocks", "side string, reached_ms bigint")
        self.results = self._matched(schema).schema

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Run until all files present are read, or with ``interval`` until the caller stops it."""
        return run_batches(self.both, self.apply, checkpoint, interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch."""
        arrived = F.unix_micros(F.coalesce(f"left.{self.arrival}", f"right.{self.arrival}"))
        event = F.coalesce(f"left.{self.ts}", f"right.{self.ts}")
        in_time = F.coalesce(F.ceil((arrived - 1000 * self.lateness_ms) / 1000) <= event, F.lit(False))
        for side in ("left", "right"):
            write_batch(batch.where(~in_time & F.col(side).isNotNull()).select(f"{side}.*"), f"{self.out}/late/{side}", batch_id)

        clocks = batch.select(F.when(F.col("left").isNotNull(), "left").otherwise("right").alias("side"), F.floor(arrived / 1000).alias("reached_ms"))
        clocks = clocks.union(self.clocks.before(batch_id)).groupBy("side").agg(F.max("reached_ms").alias("reached_ms")).collect()
        # A stream that has not shown anything yet holds everything back.
        reached = min(c.reached_ms for c in clocks) if len(clocks) == 2 else None
        settled_ms = F.lit(None if reached is None else reached - self.lateness_ms).cast("bigint")

        rows = stored(self.open.before(batch_id).union(batch.where(in_time)), "last-matches")
        settled = F.coalesce(F.col(f"left.{self.ts}") < settled_ms, F.lit(False))
        passed = F.coalesce(F.col(f"right.{self.ts}") < settled_ms - self.within_ms, F.lit(False))
        write_batch(self._matched(rows.where(settled | F.col("left").isNull())), f"{self.out}/settled", batch_id)
        self.open.leave(batch_id, rows.where(~settled & ~passed))
        self.clocks.leave(batch_id, self.spark.createDataFrame(clocks, "side string, reached_ms bigint"))

    def _matched(self, rows: DataFrame) -> DataFrame:
        left, right = (rows.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("left", "right"))
        return latest_before(left, right, self.key, self.ts, self.ts, self.within_ms, self.order_by)

    def current(self) -> DataFrame:
        """All rows of ``left`` that came in time, with their ``match``; open ones with the last so far."""
        settled = read_output(self.spark, f"{self.out}/settled", self.results)
        return settled.select(*self.results.names).union(self._matched(self.open.latest()))


def _side(stream: DataFrame, name: str) -> DataFrame:
    return stream.select(F.struct(*stream.columns).alias(name))
