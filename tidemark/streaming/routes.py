"""Late rows of a live stream, kept apart from those on time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from tidemark.operators.closing import with_reached_flag
from tidemark.sinks.files import read_output
from tidemark.streaming.carried import EventClock
from tidemark.streaming.runner import run_batches


class LateRoutes:
    """Give each row of a stream one of two routes: late or on time.

    A row is late if one that arrived before it, in ``order_by`` order and in
    whatever micro-batch, had an event time ``ts`` of at least its ``limit``.  Limits
    are multiples of ``grid_ms``; a null one is never reached.

    Each micro-batch is written once, into ``out/rows`` with a folder for each route.
    A micro-batch that is replayed after a failure replaces its own folder, so both
    routes together always hold every row once.
    """

    def __init__(self, spark: SparkSession, out: str, ts: str, order_by: Sequence[str], limit: Column, grid_ms: int):
        self.spark, self.out = spark, out
        self.ts, self.order_by, self.limit, self.grid_ms = ts, list(order_by), limit, grid_ms
        self.clock = EventClock(spark, f"{out}/state/clock")

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Run until all files present are read, or with ``interval`` until the caller stops it."""
        return run_batches(stream, self.apply, checkpoint, interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Route the rows of one micro-batch."""
        before, _ = self.clock.advance(batch, self.ts, batch_id)
        flagged = with_reached_flag(batch, self.order_by, self.ts, self.limit, self.grid_ms, "is_late")
        passed = F.coalesce(F.lit(before).cast("bigint") >= self.limit, F.lit(False))
        routed = flagged.withColumn("is_late", F.col("is_late") | passed)
        routed.write.mode("overwrite").partitionBy("is_late").parquet(f"{self.out}/rows/batch={batch_id}")

    def rows(self, schema: StructType) -> DataFrame:
        """All rows so far, of the stream's ``schema``, with ``is_late``."""
        return read_output(self.spark, f"{self.out}/rows", StructType(schema.fields).add("is_late", BooleanType()))
