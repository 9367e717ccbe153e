"""Keyed upsert targets: last-write-wins merges into a file table.

A stream of updates is reduced to the latest row per key with ``max_by`` over
the update order (a partial aggregate, so a hot key costs one row per task),
and these rows alone are written, beside the target.  Readers merge them: keys with
an update take it, other keys keep their stored row.  The order key of the applied update is
stored beside each row, and an update only replaces a row when its order key
is newer, so replaying a batch or applying batches out of order leaves the
same table.

:class:`SnapshotTable` keeps the target as a stored table and a folder of changes.
Once the changes outgrow the table they are folded into a new copy of it; so over
time a row is rewritten a few times, however many batches there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COLUMN = "_order"


def latest_per_key(
    updates: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The last row per ``key`` in ``order_by`` order: ``key, *values, _order``."""
    order = F.struct(*order_by)
    payload = F.struct(*values, order.alias(ORDER_COLUMN))
    latest = updates.groupBy(key).agg(F.max_by(payload, order).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{v}").alias(v) for v in values], F.col(f"_latest.{ORDER_COLUMN}").alias(ORDER_COLUMN))


def merge_latest(current: DataFrame, latest: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Full outer merge: a key takes its update when the update is newer than the stored row.

    ``current`` may lack the order column (a table never merged into), in
    which case any update wins.
    """
    if ORDER_COLUMN not in current.columns:
        current = current.withColumn(ORDER_COLUMN, F.lit(None).cast(latest.schema[ORDER_COLUMN].dataType))
    c = current.alias("c")
    u = latest.alias("u")
    take_update: Column = F.col(f"u.{key}").isNotNull() & (
        F.col(f"c.{ORDER_COLUMN}").isNull() | (F.col(f"u.{ORDER_COLUMN}") > F.col(f"c.{ORDER_COLUMN}"))
    )
    merged = c.join(u, F.col(f"c.{key}") == F.col(f"u.{key}"), "full_outer")
    return merged.select(
        F.coalesce(F.col(f"u.{key}"), F.col(f"c.{key}")).alias(key),
        *[F.when(take_update, F.col(f"u.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in values],
        F.when(take_update, F.col(f"u.{ORDER_COLUMN}")).otherwise(F.col(f"c.{ORDER_COLUMN}")).alias(ORDER_COLUMN),
    )


class SnapshotTable:
    """A table below ``path``: committed copies ``v=00000001``, and ``changes`` to each of them.

    One writer at a time is assumed.  Readers take the newest copy whose write
    committed (``_SUCCESS`` present), so a failed one is never seen.  Changes that a
    failed batch left in part do no harm: the batch is repeated, and a change counts
    once however often it is written.
    """

    #: Batches of changes that are kept apart at least.
    FEWEST_CHANGES = 8

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _names(self, below: str) -> list[str]:
        """What lies in a folder below the table's own, if it exists."""
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(self.path + below)
        return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []

    def _bytes(self, below: str) -> int:
        fs, jvm = self._fs()
        return fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(self.path + below)).getLength()

    def versions(self) -> list[int]:
        """The committed copies."""
        return [number for number in self._numbers() if "_SUCCESS" in self._names(f"/v={number:08d}")]

    def _numbers(self) -> list[int]:
        return sorted(int(name[2:]) for name in self._names("") if name.startswith("v="))

    def read(self) -> DataFrame:
        """The table with all changes applied."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no committed snapshot in {self.path}")
        base = self.spark.read.parquet(f"{self.path}/v={versions[-1]:08d}")
        below = f"/changes/v={versions[-1]:08d}"
        if not any(self._names(f"{below}/{name}") for name in self._names(below)):
            return base
        changes = self.spark.read.parquet(self.path + below).drop("batch")
        key, *values = (name for name in changes.columns if name != ORDER_COLUMN)
        return merge_latest(base, latest_per_key(changes, key, [f"{ORDER_COLUMN}.*"], values), key, values)

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next copy; folders that an interrupted commit left are passed over.

        The copy before it stays for those who still read it.  Older ones are removed
        if this object wrote them.
        """
        version = max(self._numbers(), default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version:08d}")
        fs, jvm = self._fs()
        for old in [made for made in self._made if made < version - 1]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={old:08d}"), True)
            self._made.remove(old)
        self._made.append(version)
        return version

    def change(self, latest: DataFrame) -> None:
        """Apply one row for each changed key: the key first, then its values and their place in the order of updates."""
        version = self.versions()[-1]
        below = f"/changes/v={version:08d}"
        batches = [int(name.removeprefix("batch=")) for name in self._names(below) if name.startswith("batch=")]
        latest.write.mode("errorifexists").parquet(f"{self.path}{below}/batch={max(batches, default=0) + 1}")
        if len(batches) + 1 >= self.FEWEST_CHANGES and self._bytes(below) > self._bytes(f"/v={version:08d}"):
            self.commit(self.read())

    def upsert(self, updates: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]) -> None:
        """Set the ``values`` of each key to those of its last update, unless a later one is stored."""
        self.change(latest_per_key(updates, key, order_by, values))
