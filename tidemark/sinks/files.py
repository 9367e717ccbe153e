"""File outputs: side outputs, text exports and batch-keyed appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_side_output(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new output folder; an existing folder is an error."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_text_lines(df: DataFrame, line: Column | str, path: str) -> str:
    """Write one text line per row to a new folder (one file per task)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own sub-folder, replacing an earlier attempt.

    A micro-batch replayed after a failure overwrites the files of its first
    attempt, so the folder holds every batch exactly once.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_output(spark, path: str, schema) -> DataFrame:
    """Read a Parquet output folder with a known schema; one nothing was written to yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def fan_out(df: DataFrame, writers) -> None:
    """Send one DataFrame to several sinks, computing it once.

    The rows are persisted (memory, spilling to disk) while each writer runs
    and released afterwards.  Writers are independent: a failure after the
    first writer leaves the earlier outputs written, so each writer should be
    idempotent (overwrite its own folder, upsert by key) for a safe retry.
    """
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()
