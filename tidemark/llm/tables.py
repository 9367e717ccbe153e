"""Reading the text tables, and working tables that several steps of one operator share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure, scratch_path, ship_package
from tidemark.sources.tables import table_path

#: Rows and bytes that Spark hands to Python at once.  Texts vary from nothing
#: to megabytes, so the number of rows alone doesn't bound memory.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare(spark: SparkSession) -> None:
    """Apply the settings the text operators assume and ship the package to the workers."""
    configure(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root`` with all its columns."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executor is lost, and Spark knows the true size of the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
