"""Message-topic sources with one schema, live from Kafka or replayed from a table.

Both return ``topic, kafka_partition, kafka_offset, msg_key, value, broker_ts``
with key and value as text.  Consumed offsets live in the streaming query's
checkpoint, so a restarted consumer resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import stream_table

TOPIC_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "broker_ts"]


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    group_id: str | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster (needs the Spark Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def recorded_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay recorded topic records (the ``topic_records`` table) as a stream."""
    return stream_table(spark, root, "topic_records", TOPIC_COLUMNS)


def topic_stream(
    spark: SparkSession,
    root: str | None,
    topics: Sequence[str],
    bootstrap_servers: str | None = None,
    starting_offsets: str = "latest",
    group_id: str | None = None,
) -> DataFrame:
    """Records of ``topics`` from Kafka when a broker is given, else from the recorded table."""
    if bootstrap_servers:
        return kafka_stream(spark, bootstrap_servers, topics, starting_offsets, group_id)
    return recorded_topic_stream(spark, root).where(F.col("topic").isin(list(topics)))
