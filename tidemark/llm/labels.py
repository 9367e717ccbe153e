"""Labelled documents: the part to learn from, and the part held out to test what was learnt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for about a quarter of the ids, whose labels nothing is learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def training_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to about ``rows`` labels to learn from, as (doc_id, label), drawn by a hash of the id."""
    usable = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    share = min(1.0, rows / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["doc_id"])
