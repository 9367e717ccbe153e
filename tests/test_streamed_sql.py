"""SQL over a streamed view and raw text streams give the same rows as batch reads."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.functions.text import key_seconds_fields
from tidemark.plans import tags
from tidemark.sources import stream_table
from tidemark.sources.text import text_line_stream, text_lines


def test_split_sql_over_a_stream_equals_batch(spark):
    root = os.path.join(data_dir(), "sf0.01")
    batch = Counter(tuple(r) for r in tags.split_tags_sql(spark, root).collect())
    tags.register_split(stream_table(spark, root, "tag_strings"))
    streamed = spark.sql(tags.LATERAL_QUERY_SQL)
    assert streamed.isStreaming
    out = tempfile.mkdtemp(prefix="tidemark-sql-stream-")
    q = (
        streamed.writeStream.format("parquet")
        .option("path", os.path.join(out, "rows"))
        .option("checkpointLocation", os.path.join(out, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(os.path.join(out, "rows")).select("s", "word", "length").collect())
    assert got == batch


def test_raw_text_lines_batch_and_stream(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-text-")
    # Made-up typed lines, including malformed ones.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("a 1\na 1 x\na\na b\n")
    key, ts = key_seconds_fields(F.col("line"))
    parsed = text_lines(spark, folder).select(key.alias("key"), ts.alias("ts_ms"))
    assert sorted((r.key, r.ts_ms) for r in parsed.where("ts_ms IS NOT NULL").collect()) == [("a", 1000), ("a", 1000)]
    out = tempfile.mkdtemp(prefix="tidemark-text-out-")
    stream = text_line_stream(spark, folder).select(key.alias("key"), ts.alias("ts_ms"), "recv_ts")
    q = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(out, "rows"))
        .option("checkpointLocation", os.path.join(out, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "rows")).collect()
    assert len(rows) == 4 and all(r.recv_ts is not None for r in rows)
