"""Sinks for key-value hashes, search indexes, message topics and JDBC tables.

Each sink takes a DataFrame already shaped for its target and writes it from
the executors, one connection per task, batching requests inside the task.
Targets that need a client library take a ``client_factory`` callable that is
shipped to the executors; without one, the sink writes the same records to a
file-backed store under a folder, which keeps the delivery semantics (append
for id-less documents and topic messages, last-write-wins for hash fields and
documents with ids) and can be read back with Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import SnapshotTable, latest_per_key

# --- key-value hashes ---------------------------------------------------------------


def hash_fields(df: DataFrame, hash_name: str, field: str, value, order_by: Sequence[str]) -> DataFrame:
    """Final value per field of hash ``hash_name``: the value of the field's last row.

    Returns ``hash, field, value``.  Only one write per field is needed, so the
    result does not depend on write order and a replay changes nothing.
    """
    shaped = df.select(F.col(field).alias("field"), value.alias("value"), *order_by)
    latest = latest_per_key(shaped, "field", order_by, ["value"])
    return latest.select(F.lit(hash_name).alias("hash"), "field", "value", "_order")


def write_hash_fields(
    fields: DataFrame,
    client_factory: Callable[[], object] | None = None,
    store_path: str | None = None,
    batch_size: int = 500,
) -> None:
    """Write ``hash, field, value`` rows with HSET, or merge them into a file store.

    ``client_factory`` returns a client with ``pipeline()`` offering
    ``hset(name, key, value)`` and ``execute()`` (the shape of common Redis
    clients).  Without a client the rows are merged into ``store_path``.
    """
    if client_factory is not None:

        def send(rows: Iterable) -> None:
            client = client_factory()
            try:
                pipe = client.pipeline()
                pending = 0
                for row in rows:
                    pipe.hset(row["hash"], row["field"], row["value"])
                    pending += 1
                    if pending >= batch_size:
                        pipe.execute()
                        pending = 0
                if pending:
                    pipe.execute()
            finally:
                close = getattr(client, "close", None)
                if close:
                    close()

        fields.select("hash", "field", "value").foreachPartition(send)
        return
    if store_path is None:
        raise ValueError("either client_factory or store_path is required")
    _merge_into(fields, store_path, "field", ["hash", "value"])


# --- search index documents ---------------------------------------------------------


def write_documents(
    docs: DataFrame,
    index_path: str | None = None,
    id_column: str | None = None,
    order_by: Sequence[str] = (),
    client_factory: Callable[[], object] | None = None,
    batch_size: int = 500,
) -> None:
    """Index ``index, document`` rows (plus ``id_column`` when documents have ids).

    Without an id every row is appended, so a replay adds documents again.
    With an id the last row per id in ``order_by`` order is upserted, so
    replays and redeliveries leave one document per id.  ``client_factory``
    returns a client with ``bulk(actions)`` taking a list of
    ``{"index": ..., "id": ... or None, "document": ...}`` actions.
    """
    if id_column is not None:
        if not order_by:
            raise ValueError("documents with ids need order_by to pick the last version of an id")
        docs = latest_per_key(docs, id_column, order_by, ["index", "document"])
    if client_factory is not None:
        cols = ["index", "document"] + ([id_column] if id_column else [])

        def send(rows: Iterable) -> None:
            client = client_factory()
            actions = []
            try:
                for row in rows:
                    actions.append(
                        {"index": row["index"], "id": row[id_column] if id_column else None, "document": row["document"]}
                    )
                    if len(actions) >= batch_size:
                        client.bulk(actions)
                        actions = []
                if actions:
                    client.bulk(actions)
            finally:
                close = getattr(client, "close", None)
                if close:
                    close()

        docs.select(*cols).foreachPartition(send)
        return
    if index_path is None:
        raise ValueError("either client_factory or index_path is required")
    if id_column is None:
        docs.select("index", "document").write.mode("append").parquet(index_path)
    else:
        _merge_into(docs, index_path, id_column, ["index", "document"])


# --- message topics -----------------------------------------------------------------


def topic_messages(df: DataFrame, topic: str, value, key=None) -> DataFrame:
    """Shape rows as ``topic, msg_key, value`` messages (``msg_key`` null when keyless)."""
    k = key if key is not None else F.lit(None).cast("string")
    return df.select(F.lit(topic).alias("topic"), k.alias("msg_key"), value.alias("value"))


def send_messages(
    messages: DataFrame, bootstrap_servers: str | None = None, log_path: str | None = None
) -> None:
    """Publish ``topic, msg_key, value`` rows to Kafka, or append them to a topic log folder.

    Kafka delivery is at least once: a retried task can send its messages again.
    """
    if bootstrap_servers:
        (
            messages.select("topic", F.col("msg_key").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )
        return
    if log_path is None:
        raise ValueError("either bootstrap_servers or log_path is required")
    messages.write.mode("append").partitionBy("topic").parquet(log_path)


# --- JDBC tables --------------------------------------------------------------------


def jdbc_upsert(
    latest: DataFrame,
    url: str,
    table: str,
    key: str,
    values: Sequence[str],
    properties: dict[str, str],
) -> None:
    """Upsert the latest row per key into a JDBC table with set-based statements.

    The rows are bulk-written to a staging table from the executors; one
    transaction on the Spark driver then updates matching rows and inserts the
    missing ones, so the target never shows a half-applied batch and a replay
    writes the same values again.
    """
    staging = f"{table}_staging"
    latest.select(key, *values).write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = latest.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        sets = ", ".join(f"{v} = (SELECT s.{v} FROM {staging} s WHERE s.{key} = {table}.{key})" for v in values)
        stmt.executeUpdate(f"UPDATE {table} SET {sets} WHERE {key} IN (SELECT {key} FROM {staging})")
        cols = ", ".join([key, *values])
        stmt.executeUpdate(
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"
        )
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _merge_into(rows: DataFrame, path: str, key: str, values: Sequence[str]) -> None:
    """Merge ``key, *values, _order`` rows into the file store at ``path``."""
    store = SnapshotTable(rows.sparkSession, path)
    if not store.versions():
        empty = rows.select(key, *values, "_order").limit(0)
        store.commit(empty)
    store.change(rows.select(key, *values, "_order"))
