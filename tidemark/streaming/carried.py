"""Tables that one micro-batch of a stream leaves for the next.

Some questions span micro-batches but not keys, such as "what is the largest
event time so far?", and some state is best joined and aggregated like any table.
Such state is written as a small table after every micro-batch.  A micro-batch
that is replayed after a failure finds what the one before it left, so it writes
the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks.files import read_output, write_batch


class CarriedTable:
    """A table below ``path`` that every micro-batch reads from the one before it and writes anew.

    Of the folders that this run wrote, those that no replay can need any more
    are removed, so what is kept doesn't grow with the number of micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path, self.schema = spark, path, spark.createDataFrame([], schema).schema
        self._written: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` left; empty for the first."""
        return read_output(self.spark, f"{self.path}/batch={batch_id - 1}", self.schema)

    def leave(self, batch_id: int, table: DataFrame) -> None:
        """Write what the micro-batch ``batch_id`` leaves."""
        write_batch(table.select(*self.schema.names), self.path, batch_id)
        self._written.append(batch_id)
        while self._written[0] < batch_id - 1:
            self._remove(self._written.pop(0))

    def latest(self) -> DataFrame:
        """What the last micro-batch left."""
        fs, place = self._files()
        if not fs.exists(place):
            return self.spark.createDataFrame([], self.schema)
        names = [status.getPath().getName() for status in fs.listStatus(place)]
        return self.before(1 + max(int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")))

    def _remove(self, batch_id: int) -> None:
        fs, place = self._files(f"/batch={batch_id}")
        fs.delete(place, True)

    def _files(self, below: str = ""):
        sc = self.spark.sparkContext
        place = sc._jvm.org.apache.hadoop.fs.Path(self.path + below)
        return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


class EventClock:
    """The largest event time that a stream has shown, over all keys, after each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table = spark, CarriedTable(spark, path, "reached_ms bigint")

    def before(self, batch_id: int) -> int | None:
        """The largest time before the micro-batch; None while there is none."""
        left = self.table.before(batch_id).first()
        return left.reached_ms if left else None

    def advance(self, batch: DataFrame, ts: str, batch_id: int) -> tuple[int | None, int | None]:
        """The largest ``ts`` before the micro-batch, and after it; None while there is none."""
        before = self.before(batch_id)
        latest = batch.agg(F.max(ts)).first()[0]
        reached = max((t for t in (before, latest) if t is not None), default=None)
        self.table.leave(batch_id, self.spark.createDataFrame([(reached,)], "reached_ms bigint"))
        return before, reached
