"""Reading jobs that deliver records to outputs: text exports, copies, upserts,
hashes, search documents, topics, and user functions with a task lifecycle.

Every job writes below a folder it is given (by default a fresh folder under
the session's shared checkpoint folder) and returns the delivered records as a
DataFrame read back from, or equal to, what it wrote.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import plain_double_text, sensor_reading_text
from tidemark.operators.lifecycle import map_with_lifecycle
from tidemark.operators.timers import buffered_count_firings
from tidemark.session import lasting_path, scratch_path
from tidemark.sinks.files import fan_out, read_output, write_batch, write_side_output
from tidemark.sinks.stores import hash_fields, send_messages, topic_messages, write_documents, write_hash_fields
from tidemark.sinks.tables import SnapshotTable
from tidemark.sources import read_table, stream_table
from tidemark.streaming.runner import run_batches, run_to_files

HOT_SENSOR = "th-000-000001"
ALERT_TEXT = "temperature below 32"
ARRIVAL_ORDER = ["ingest_ts", "reading_id"]
# How often a live copy job commits its progress.
SNAPSHOT_INTERVAL = "10 seconds"

log = logging.getLogger(__name__)


def reading_text(prefix: str = "") -> F.Column:
    """Record text of a reading row (columns ``sensor_id``, ``ts_ms``, ``temperature``)."""
    return sensor_reading_text(F.col(f"{prefix}sensor_id"), F.col(f"{prefix}ts_ms"), F.col(f"{prefix}temperature"))


def _text_and_rows(stream: DataFrame, line: str, keep: list[str], out: str, checkpoint: str, interval: str | None):
    """Per micro-batch, write ``line`` as text and ``keep`` columns as rows, once per batch id."""

    def process(batch: DataFrame, batch_id: int) -> None:
        fan_out(
            batch,
            [
                lambda b: write_batch(b.select(F.col(line).alias("value")), f"{out}/text", batch_id, fmt="text"),
                lambda b: write_batch(b.select(*keep), f"{out}/rows", batch_id),
            ],
        )

    return run_batches(stream, process, checkpoint, interval)


def reading_text_export(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, interval: str | None = None
) -> DataFrame:
    """Stream reading files with the declared schema and write each reading as a text line.

    Progress lives in ``checkpoint``; a restarted run skips files already
    exported and re-runs an unfinished batch into the same batch folder, so no
    line is lost or written twice.  Returns ``reading_id, line`` as written.
    """
    out = out or scratch_path(spark, "reading_text_export")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    stream = stream_table(spark, root, "sensor_readings").select("reading_id", reading_text().alias("line"))
    _text_and_rows(stream, "line", ["reading_id", "line"], out, checkpoint, interval)
    return read_output(spark, f"{out}/rows", stream.schema).select("reading_id", "line")


def sensor_id_feed(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, interval: str | None = None
) -> DataFrame:
    """Map each incoming reading to its sensor id and write the ids as text lines."""
    out = out or scratch_path(spark, "sensor_id_feed")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    stream = stream_table(spark, root, "sensor_readings", ["reading_id", "sensor_id"])
    _text_and_rows(stream, "sensor_id", ["reading_id", "sensor_id"], out, checkpoint, interval)
    return read_output(spark, f"{out}/rows", stream.schema).select("reading_id", "sensor_id")


def checkpointed_reading_copy(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, live: bool = False
) -> DataFrame:
    """Copy the reading stream into a Parquet table, committing progress every 10 seconds.

    The stream runs on a ``SNAPSHOT_INTERVAL`` processing-time trigger, so its
    progress is snapshotted to the checkpoint folder at that cadence.  A live
    job (``live=True``) keeps running; otherwise it stops once it has caught up
    with the files present.  The file sink and the checkpoint together make
    the copy exactly-once across stops and restarts.  Returns the table.
    """
    out = out or scratch_path(spark, "checkpointed_reading_copy")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    stream = stream_table(spark, root, "sensor_readings")
    run_to_files(stream, f"{out}/table", checkpoint, interval=SNAPSHOT_INTERVAL, stop_when_caught_up=not live)
    return read_output(spark, f"{out}/table", stream.schema)


def freezing_alerts(
    spark: SparkSession, root: str, main_path: str | None = None, alerts_path: str | None = None
) -> DataFrame:
    """Pass every reading to the main output and emit an alert for each reading below 32."""
    main_path = main_path or scratch_path(spark, "freezing_alerts/main")
    alerts_path = alerts_path or scratch_path(spark, "freezing_alerts/alerts")
    df = read_table(spark, root, "sensor_readings")
    alerts = df.where(F.col("temperature") < 32).select(
        "reading_id", "sensor_id", "temperature", F.lit(ALERT_TEXT).alias("alert")
    )
    fan_out(df, [lambda d: write_side_output(d, main_path), lambda d: write_side_output(alerts, alerts_path)])
    return spark.read.parquet(alerts_path)


FREEZING_ALERTS_SQL = """
SELECT reading_id, sensor_id, temperature, 'temperature below 32' AS alert FROM sensor_readings WHERE temperature < 32
"""


def upsert_latest_temps(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge readings into the temps table so each id holds its latest temperature.

    The stored table is copied once into ``target``, by default one lasting folder
    for each ``root``, and updated there from then on; readings with a null
    temperature are skipped; per sensor the last reading in arrival order wins,
    inserting new ids.  A replay or a split into batches gives the same table.
    """
    table = SnapshotTable(spark, target or lasting_path(spark, "temps", root))
    if not table.versions():
        table.commit(read_table(spark, root, "temps"))
    updates = read_table(spark, root, "sensor_readings").where(F.col("temperature").isNotNull()).select(
        F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), *ARRIVAL_ORDER
    )
    table.upsert(updates, "id", ARRIVAL_ORDER, ["temp"])
    return table.read().select("id", "temp")


UPSERT_LATEST_TEMPS_SQL = """
WITH latest AS (
  SELECT sensor_id AS id, arg_max(temperature, (ingest_ts, reading_id)) AS temp
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
)
SELECT id, temp FROM latest
UNION ALL
SELECT id, temp FROM temps WHERE id NOT IN (SELECT id FROM latest)
"""


def sensor_hash_latest(spark: SparkSession, root: str, store: str | None = None, client_factory=None) -> DataFrame:
    """Each sensor's last temperature as text in hash ``sensor``, one field per sensor id."""
    df = read_table(spark, root, "sensor_readings")
    value = F.coalesce(plain_double_text(F.col("temperature")), F.lit("null"))
    fields = hash_fields(df, "sensor", "sensor_id", value, ARRIVAL_ORDER)
    if client_factory is not None:
        write_hash_fields(fields, client_factory=client_factory)
        return fields.select("hash", "field", "value")
    store = store or scratch_path(spark, "sensor_hash")
    write_hash_fields(fields, store_path=store)
    return SnapshotTable(spark, store).read().select("hash", "field", "value")


SENSOR_HASH_LATEST_SQL = """
SELECT 'sensor' AS hash, sensor_id AS field,
       coalesce(CAST(arg_max(temperature, (ingest_ts, reading_id)) AS VARCHAR), 'null') AS value
FROM sensor_readings GROUP BY sensor_id
"""


def _documents(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(reading_text().alias("data")))


def reading_search_documents(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Append every reading as a ``{"data": record text}`` document to index ``sensor``."""
    df = read_table(spark, root, "sensor_readings")
    docs = df.select(F.lit("sensor").alias("index"), "reading_id", _documents(df).alias("document"))
    write_documents(docs, index_path=index_path or scratch_path(spark, "search_index"))
    return docs


def reading_search_documents_idempotent(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Upsert readings into index ``sensor`` with ``reading_id`` as document id."""
    index_path = index_path or scratch_path(spark, "search_index_by_id")
    df = read_table(spark, root, "sensor_readings")
    docs = df.select(
        F.lit("sensor").alias("index"), F.col("reading_id").alias("doc_id"), _documents(df).alias("document"),
        "ingest_ts",
    )
    write_documents(docs, index_path=index_path, id_column="doc_id", order_by=["ingest_ts"])
    return SnapshotTable(spark, index_path).read().select("index", "doc_id", "document")


def produce_topic_values(
    spark: SparkSession, root: str, topic_log: str | None = None, text_path: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Send each reading's record text as a keyless message to topic ``test`` and print it as text."""
    df = read_table(spark, root, "sensor_readings")
    messages = topic_messages(df, "test", reading_text())
    send_messages(messages, bootstrap_servers=bootstrap_servers, log_path=topic_log or scratch_path(spark, "topics"))
    messages.select("value").write.mode("errorifexists").text(text_path or scratch_path(spark, "produce_topic_values"))
    return messages


def _log_open(ctx):
    log.info("open task %s", ctx.partitionId())
    return {"rows": 0}


def _log_close(ctx, state):
    log.info("close task %s after %s rows", ctx.partitionId(), state["rows"] if state else 0)


def _sensor_id_with_task(batch: pa.RecordBatch, ctx, state) -> pa.RecordBatch:
    state["rows"] += batch.num_rows
    task = pa.array([ctx.partitionId()] * batch.num_rows, type=pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column("reading_id"), batch.column("sensor_id"), task], names=["reading_id", "mapped", "task_id"]
    )


def rich_map_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Map readings to their sensor id with a per-task set-up and tear-down."""
    df = read_table(spark, root, "sensor_readings", ["reading_id", "sensor_id"])
    return map_with_lifecycle(
        df, _sensor_id_with_task, "reading_id bigint, mapped string, task_id int", _log_open, _log_close
    )


def buffered_count_timer(spark: SparkSession, root: str, sensor_id: str = HOT_SENSOR) -> DataFrame:
    """For one sensor, cumulative reading counts at each 10 s arrival-clock timer firing."""
    df = read_table(spark, root, "sensor_readings", ["sensor_id", "ingest_ts"]).where(
        F.col("sensor_id") == F.lit(sensor_id)
    )
    return buffered_count_firings(df, "sensor_id", "ingest_ts", 10_000)
