"""Cutting a stored table into files that a stream reads in the order of arrival."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_in_order(df: DataFrame, order_by: Sequence[str], path: str, files: int) -> str:
    """Write ``df`` below the new folder ``path`` as up to ``files`` files, each a stretch of ``order_by`` order (nulls first).

    A file stream takes files by their time of modification.  All are written at
    once, and their times are then set in the order of their rows.  A store whose
    files keep the time of writing can't be used for this.
    """
    order = [F.col(name).asc_nulls_first() for name in order_by]
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    sc = df.sparkSession.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    parts = sorted(str(status.getPath()) for status in fs.listStatus(folder) if status.getPath().getName().startswith("part-"))
    first = int(time.time() * 1000) - 1000 * len(parts)
    for i, part in enumerate(parts):
        fs.setTimes(sc._jvm.org.apache.hadoop.fs.Path(part), first + 1000 * i, -1)
    return path
