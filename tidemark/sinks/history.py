"""Which value each key held, from when until when: a table that only ever grows.

A batch of updates adds the values it set, in a folder of its own, and never reads
or rewrites what is stored.  The periods follow on reading: equal values one
after the other are one period, which lasts until the next begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sinks.files import path_exists

#: A key's rows are put in order in stretches of an hour, so that no task needs all rows of a key.
STRETCH_US = 3_600_000_000


def dealt(df: DataFrame, key: str, at: Column) -> DataFrame:
    """Put the rows of each key and stretch together, once for all steps that need it, and number the stretches in ``_stretch``.

    Rows without a key are left out here, so that the steps agree on the rows and can share the shuffle.
    """
    stretch = F.floor(F.coalesce(at, F.lit(-(2**63))) / STRETCH_US)
    return df.withColumn("_stretch", stretch).where(F.col(key).isNotNull() & F.col("_stretch").isNotNull()).repartition(key, "_stretch")


def neighbour(df: DataFrame, key: str, at: str, value: Column, out: str, later: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the key's row before, or with ``later`` after, each row in the order of ``at``.

    It is null where there is none, so wrap values that can be null themselves
    in a struct.  ``at`` is a number of microseconds, null for a row before all
    others, and different in all rows of a key.  A stretch with rows hands one
    value on to the next, so a key costs one row for each stretch there.  ``df``
    is ``dealt``, so its rows stay where they are, and in the order they have.
    """
    order = F.coalesce(F.col(at), F.lit(-(2**63)))
    edge, step = (F.min_by, F.lead) if later else (F.max_by, F.lag)
    handed = df.groupBy(key, "_stretch").agg(edge(value, order).alias("_edge")).select(
        F.col(key).alias("_key"), F.col("_stretch").alias("_to"),
        step("_edge").over(Window.partitionBy(key).orderBy("_stretch")).alias("_handed"),
    )
    inside = step(value).over(Window.partitionBy(key, "_stretch").orderBy(F.col(at).asc_nulls_first()))
    return (
        df.withColumn("_inside", inside)
        .join(handed, (F.col(key) == F.col("_key")) & (F.col("_stretch") == F.col("_to")))
        .withColumn(out, F.coalesce("_inside", "_handed"))
        .select(*df.columns, out)
    )


class ValueHistory:
    """The history of the values of keys below ``path``; one writer at a time is assumed.

    Updates come in the order of ``order_by``.  Each batch also stores the place
    in that order which it reached, and rows up to there are passed over.  So a
    batch that is repeated, whole or in part, changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value: str, at: str, order_by: Sequence[str]):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.value, self.at, self.order_by = key, value, at, list(order_by)

    def _folders(self) -> list[str]:
        if not path_exists(self.spark, self.path):
            return []
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        found = folder.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(folder)
        return sorted(name for name in (s.getPath().getName() for s in found) if name.startswith("batch-"))

    def _batches(self) -> list[str]:
        """The batches whose writing ended; what interrupted ones left doesn't count."""
        return [f"{self.path}/{name}" for name in self._folders() if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def started(self) -> bool:
        return bool(self._batches())

    def _write(self, rows: DataFrame) -> None:
        number = max((int(name.removeprefix("batch-")) for name in self._folders()), default=-1) + 1
        rows.write.mode("errorifexists").parquet(f"{self.path}/batch-{number:08d}")

    def start(self, stored: DataFrame, updates: DataFrame) -> None:
        """Begin with one value for each key, held from the start; ``updates`` only lend their types."""
        place = F.struct(*(F.col(name) for name in self.order_by))
        kind = updates.select(place.alias("place")).schema["place"].dataType
        self._write(stored.select(self.key, self.value, F.lit(None).cast("long").alias("at"), F.lit(None).cast(kind).alias("place")))

    def apply(self, updates: DataFrame) -> None:
        """Add a batch of updates.  Of a key's updates at one time only the last counts."""
        reached = self._changes().where(F.col(self.key).isNull()).agg(F.max("place").alias("p")).first().p
        place = F.struct(*(F.col(name) for name in self.order_by))
        new = updates
        if reached is not None:
            fields = zip(self.order_by, reached, updates.select(place.alias("place")).schema["place"].dataType, strict=True)
            new = updates.where(place > F.struct(*(F.lit(v).cast(f.dataType).alias(name) for name, v, f in fields)))
        at = F.unix_micros(self.at)
        last = dealt(new, self.key, at).groupBy(self.key, "_stretch", at.alias("at")).agg(
            F.max(F.struct(place.alias("place"), self.value)).alias("last")
        )
        set_here = last.select(self.key, f"last.{self.value}", "at", "last.place", "_stretch")
        changed = neighbour(set_here, self.key, "at", F.struct(self.value), "before").where(
            F.col("before").isNull() | ~F.col(f"before.{self.value}").eqNullSafe(F.col(self.value))
        )
        mark = new.agg(F.max(place).alias("place")).where("place is not null")
        empty = [F.lit(None).cast(set_here.schema[name].dataType).alias(name) for name in (self.key, self.value, "at")]
        self._write(changed.drop("before", "_stretch").unionByName(mark.select(*empty, "place")))

    def _changes(self) -> DataFrame:
        return self.spark.read.parquet(*self._batches())

    def periods(self) -> DataFrame:
        """All periods: the key, its value, valid_from (null from the start) and valid_to (null until now)."""
        changes = dealt(self._changes(), self.key, F.col("at"))
        last = changes.groupBy(self.key, "_stretch", "at").agg(F.max(F.struct("place", self.value)).alias("last"))
        held = neighbour(last.select(self.key, f"last.{self.value}", "at", "_stretch"), self.key, "at", F.struct(self.value), "before")
        begun = held.where(F.col("before").isNull() | ~F.col(f"before.{self.value}").eqNullSafe(F.col(self.value)))
        return neighbour(begun.drop("before"), self.key, "at", F.col("at"), "until", later=True).select(
            self.key, self.value, F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to")
        )

    def as_of(self, time: Column | None = None) -> DataFrame:
        """The table as it was at ``time``, or as it is now: one row for each key."""
        periods = self.periods()
        if time is None:
            return periods.where("valid_to is null").select(self.key, self.value)
        held = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
        return periods.where(held).select(self.key, self.value)
