"""Jobs consuming reading topics: raw values, parsed readings with quarantine,
and an upsert of each sensor's latest temperature.

A record is identified by (topic, partition, offset) and never changes, so a
record read twice is kept once.  Within a micro-batch copies are dropped
before writing; across batches the written rows are read back distinct on the
record coordinates, which is a partial aggregate and costs no extra state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import reading_payload_fields
from tidemark.session import lasting_path, scratch_path
from tidemark.sinks.files import read_output, write_batch
from tidemark.sinks.tables import SnapshotTable
from tidemark.sources import read_table
from tidemark.sources.topics import topic_stream
from tidemark.streaming.runner import run_batches

READING_TOPICS = ["plant-temps", "plant-temps-backfill"]
COORDINATES = ["topic", "kafka_partition", "kafka_offset"]
BROKER_ORDER = ["broker_ts", "topic", "kafka_partition", "kafka_offset"]


def consume_topic_values(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    bootstrap_servers: str | None = None,
    group_id: str = "consumer-group",
    interval: str | None = None,
) -> DataFrame:
    """Values of topic ``plant-temps`` as text, one row per (partition, offset)."""
    out = out or scratch_path(spark, "consume_topic_values")
    stream = topic_stream(spark, root, ["plant-temps"], bootstrap_servers, "latest", group_id).select(
        "kafka_partition", "kafka_offset", "value"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["kafka_partition", "kafka_offset"]), f"{out}/values", batch_id)

    run_batches(stream, process, checkpoint or f"{out}/_checkpoint", interval)
    return (
        read_output(spark, f"{out}/values", stream.schema)
        .select("kafka_partition", "kafka_offset", "value")
        .dropDuplicates(["kafka_partition", "kafka_offset"])
    )


CONSUME_TOPIC_VALUES_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, value FROM topic_records WHERE topic = 'plant-temps'
"""


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into parsed readings and quarantined (malformed or null) payloads."""
    sensor_id, ts_ms, temperature = reading_payload_fields(F.col("value"))
    parsed = records.select(
        *COORDINATES, "value", "broker_ts",
        sensor_id.alias("sensor_id"), ts_ms.alias("ts_ms"), temperature.alias("temperature"),
    )
    valid = parsed.where(F.col("sensor_id").isNotNull()).select(
        *COORDINATES, "sensor_id", "ts_ms", "temperature", "broker_ts"
    )
    quarantine = parsed.where(F.col("sensor_id").isNull()).select(*COORDINATES, "value", "broker_ts")
    return valid, quarantine


def parse_topic_readings(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    bootstrap_servers: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parsed readings of the reading topics; bad payloads go to ``out/quarantine``."""
    out = out or scratch_path(spark, "parse_topic_readings")
    stream = topic_stream(spark, root, READING_TOPICS, bootstrap_servers, "earliest")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = parse_records(batch.dropDuplicates(COORDINATES))
        write_batch(valid, f"{out}/readings", batch_id)
        write_batch(quarantine, f"{out}/quarantine", batch_id)

    run_batches(stream, process, checkpoint or f"{out}/_checkpoint", interval)
    return (
        read_output(spark, f"{out}/readings", parse_records(stream)[0].schema)
        .select(*COORDINATES, "sensor_id", "ts_ms", "temperature")
        .dropDuplicates(COORDINATES)
    )


_PARSED_SQL = r"""
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, broker_ts FROM topic_records
           WHERE topic IN ('plant-temps', 'plant-temps-backfill')),
f AS (SELECT *, string_split(value, ',') AS p FROM d),
v AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, p[1] AS sensor_id,
         TRY_CAST(p[2] AS BIGINT) AS ts_ms, TRY_CAST(p[3] AS DOUBLE) AS temperature
  FROM f
  WHERE len(p) = 3 AND p[1] <> '' AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
)"""

PARSE_TOPIC_READINGS_SQL = _PARSED_SQL + """
SELECT topic, kafka_partition, kafka_offset, sensor_id, ts_ms, temperature FROM v"""


def topic_to_temps_upsert(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    bootstrap_servers: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each sensor's latest temperature from the reading topics into the temps table.

    The stored table is copied once into ``target``, by default one lasting folder
    for each ``root``, and updated there from then on.

    Offsets are committed with each micro-batch, and each upsert only
    replaces a stored value with a later record (by broker time, then
    coordinates), so a restart neither skips nor double-applies records.
    """
    target = target or lasting_path(spark, "topic_temps", root)
    table = SnapshotTable(spark, target)
    if not table.versions():
        table.commit(read_table(spark, root, "temps"))
    stream = topic_stream(spark, root, READING_TOPICS, bootstrap_servers, "earliest")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, _ = parse_records(batch)
        updates = valid.select(F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), *BROKER_ORDER)
        table.upsert(updates, "id", BROKER_ORDER, ["temp"])

    run_batches(stream, process, checkpoint or f"{target}/_checkpoint", interval)
    return table.read().select("id", "temp")


TOPIC_TO_TEMPS_UPSERT_SQL = _PARSED_SQL + """
, latest AS (
  SELECT sensor_id AS id, arg_max(temperature, (broker_ts, topic, kafka_partition, kafka_offset)) AS temp
  FROM v GROUP BY sensor_id
)
SELECT id, temp FROM latest
UNION ALL
SELECT id, temp FROM temps WHERE id NOT IN (SELECT id FROM latest)"""
