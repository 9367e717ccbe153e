"""Declared schemas of the event tables and readers for batch and stream use.

Schemas are fixed rather than inferred: a reader never samples files, a stream
can start on an empty folder, and a file with a drifting schema fails loudly.
Readers select only the columns a job names, so the Parquet scan prunes the
rest and pushes filters down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "sensor_readings": _schema(
        ("reading_id", LongType()),
        ("sensor_id", StringType()),
        ("ts_ms", LongType()),
        ("temperature", DoubleType()),
        ("ingest_ts", TimestampType()),
    ),
    "login_events": _schema(
        ("login_id", LongType()),
        ("user_id", StringType()),
        ("ip_addr", StringType()),
        ("event_type", StringType()),
        ("ts_ms", LongType()),
        ("user_agent", StringType()),
        ("ingest_ts", TimestampType()),
    ),
    "browse_events": _schema(
        ("browse_id", LongType()),
        ("user_id", StringType()),
        ("ts_ms", LongType()),
        ("action", StringType()),
        ("page", StringType()),
        ("ingest_ts", TimestampType()),
    ),
    "click_events": _schema(
        ("click_id", LongType()),
        ("user_id", StringType()),
        ("ts_ms", LongType()),
        ("action", StringType()),
        ("page", StringType()),
        ("ingest_ts", TimestampType()),
    ),
    "text_lines": _schema(
        ("line_id", LongType()),
        ("line", StringType()),
        ("recv_ts", TimestampType()),
    ),
    "tag_strings": _schema(
        ("row_id", LongType()),
        ("s", StringType()),
    ),
    "topic_records": _schema(
        ("topic", StringType()),
        ("kafka_partition", IntegerType()),
        ("kafka_offset", LongType()),
        ("msg_key", StringType()),
        ("value", StringType()),
        ("broker_ts", TimestampType()),
    ),
    "temps": _schema(
        ("id", StringType()),
        ("temp", DoubleType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table from ``root`` with its declared schema, keeping ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read one table incrementally as a file stream with its declared schema.

    A table that is a folder of part files streams from that folder.  For one
    that is a single file, Spark watches the folder it lies in, where files are
    matched by name (``<name>.parquet`` unless ``file_glob`` says otherwise).  New files
    that land in the folder later are picked up by the next micro-batch, and the
    files already read are recorded in the query's checkpoint.
    """
    path = table_path(root, name)
    own_folder = file_glob is None and _is_folder(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if not own_folder:
        reader = reader.option("pathGlobFilter", file_glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path if own_folder else root)
    return df.select(*columns) if columns else df


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(sc._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()
