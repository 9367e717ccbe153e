"""Raw text sources: one record per line, read once or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, folder: str, line_sep: str | None = None) -> DataFrame:
    """Lines of the text files in ``folder`` as ``line``, with the file they came from."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(folder).select(F.col("value").alias("line"), F.input_file_name().alias("source_file"))


def text_line_stream(spark: SparkSession, folder: str, line_sep: str | None = None) -> DataFrame:
    """New text files landing in ``folder`` as a stream of ``line`` with an arrival time.

    ``recv_ts`` is the processing time of the micro-batch that read the line,
    the stream's own notion of arrival.
    """
    reader = spark.readStream.option("lineSep", line_sep) if line_sep else spark.readStream
    return reader.text(folder).select(F.col("value").alias("line"), F.current_timestamp().alias("recv_ts"))
