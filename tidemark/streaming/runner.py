"""Running Structured Streaming jobs to completion or continuously.

Jobs read their input incrementally (file streams, or Kafka where a broker is
configured) and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off.  ``availableNow`` processes everything present and
stops, which is how scheduled runs and tests drive a stream; a processing-time
trigger keeps the job running and commits progress at every interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``availableNow`` when ``interval`` is None, else a processing-time trigger."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def finish(query: StreamingQuery, interval: str | None) -> StreamingQuery:
    """Wait for an ``availableNow`` run to end; a continuous run is returned running."""
    if interval is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Feed each micro-batch of ``stream`` to ``process(batch_df, batch_id)``.

    ``process`` should be idempotent per batch id (for example by overwriting a
    per-batch folder), because a batch that fails before its commit is replayed
    with the same id after a restart.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return finish(with_trigger(writer, interval).start(), interval)


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    interval: str | None = None,
    output_mode: str = "append",
    stop_when_caught_up: bool = False,
) -> StreamingQuery:
    """Write ``stream`` to a file table with the exactly-once file sink.

    The sink records committed files in ``path/_spark_metadata``; batch readers
    of ``path`` only see committed files, and a restart neither loses nor
    repeats rows.  With an ``interval`` the query commits progress at that
    cadence; ``stop_when_caught_up`` then stops it once everything available
    has been processed and committed.
    """
    writer = (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    query = with_trigger(writer, interval).start()
    if interval is not None and stop_when_caught_up:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query
    return finish(query, interval)
