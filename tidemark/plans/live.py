"""Jobs over live streams.

The corrected highs and lows, the click attribution and the streamed rolling
minimum keep their own state between micro-batches, and their results don't
depend on where the stream is cut.  The two others rely on the stream engine's own
clocks: they use Structured Streaming's native operators: the processing time at
which a micro-batch runs, and the engine's micro-batch watermark with append
output.  Their results depend on batch boundaries and wall-clock time, so
they complement the exact jobs rather than replace them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tidemark.functions.text import key_seconds_fields
from tidemark.plans.reports import HOUR_MS, Trend, measured
from tidemark.session import scratch_path
from tidemark.sinks.files import read_output, write_batch
from tidemark.sources import read_table, stream_table
from tidemark.sources.feeds import write_in_order
from tidemark.streaming.attribution import LastMatches
from tidemark.streaming.corrections import CorrectedHighLows
from tidemark.streaming.routes import LateRoutes
from tidemark.streaming.runner import run_batches, run_to_files
from tidemark.streaming.stateful import accumulate_stream, early_count_stream, running_min_stream, use_rocksdb_state, with_live_watermark

# Largest distance from 1970, in milliseconds, at which Spark can state a time.
MOST_MS = 9 * 10**15


def live_processing_time_window_min(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Minimum temperature per sensor in 2 s windows of the wall clock processing each reading.

    Rows are stamped with the processing time of their micro-batch; the
    windowed minimum is kept in state and emitted in update mode, and state is
    dropped once the processing-time watermark passes a window.
    """
    out = out or scratch_path(spark, "live_processing_time_window_min")
    stream = stream_table(
        spark, root, "sensor_readings", ["sensor_id", "temperature"], max_files_per_trigger
    ).withColumn("processed_at", F.current_timestamp())
    mins = (
        stream.withWatermark("processed_at", "2 seconds")
        .groupBy("sensor_id", F.window("processed_at", "2 seconds"))
        .agg(F.min("temperature").alias("min_temperature"))
        .select(
            "sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "min_temperature",
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/updates", batch_id)

    writer_checkpoint = checkpoint or f"{out}/_checkpoint"
    query = (
        mins.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", writer_checkpoint)
    )
    query = query.trigger(availableNow=True) if interval is None else query.trigger(processingTime=interval)
    started = query.start()
    if interval is None:
        started.awaitTermination()
    # Updates of one window only ever lower its minimum; the last state is the minimum of all.
    return (
        read_output(spark, f"{out}/updates", mins.schema)
        .groupBy("sensor_id", "window_start", "window_end")
        .agg(F.min("min_temperature").alias("min_temperature"))
    )


def native_stream_window_count(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Counts per key and 5 s event-time window under the engine's micro-batch watermark.

    Lines are parsed in the stream, malformed ones dropped; the watermark
    trails the largest event time seen by 5 s and advances between micro-
    batches; windows are appended once the watermark passes their end, so
    windows still open when the input ends are not reported.
    """
    out = out or scratch_path(spark, "native_stream_window_count")
    key, ts_ms = key_seconds_fields(F.col("line"))
    lines = stream_table(spark, root, "text_lines", ["line"], max_files_per_trigger)
    events = lines.select(key.alias("key"), ts_ms.alias("ts_ms")).where(F.col("ts_ms").isNotNull())
    counts = (
        events.where(F.col("ts_ms").between(-MOST_MS, MOST_MS)).withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", "5 seconds")
        .groupBy("key", F.window("event_time", "5 seconds"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "key",
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "row_count",
        )
    )
    run_to_files(counts, f"{out}/counts", checkpoint or f"{out}/_checkpoint", interval=interval)
    return read_output(spark, f"{out}/counts", counts.schema)



# The order in which readings arrive; rows equal in all of it are copies.
READING_ORDER = ["ingest_ts", "reading_id", "ts_ms", "temperature"]


def live_high_low_corrections(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A live table of each sensor's 5 s high and low, corrected as late readings arrive.

    Windows close 5 s of event time after their end and take corrections for 5 s
    more; readings later than that go to ``out/late``.  ``first_high`` and
    ``first_low`` show what was reported before any correction.  Every result that
    was published on the way is in ``out/results``.  A further run with the same
    ``out`` and ``checkpoint`` goes on where this one stopped.
    """
    out = out or scratch_path(spark, "live_high_low_corrections")
    job = CorrectedHighLows(spark, out, "sensor_id", "ts_ms", "temperature", READING_ORDER, 5000, 5000, 5000)
    job.start(stream_table(spark, root, "sensor_readings", max_files_per_trigger=max_files_per_trigger), checkpoint or f"{out}/_checkpoint")
    return job.current()


LIVE_HIGH_LOW_CORRECTIONS_SQL = """
WITH m AS (
  SELECT sensor_id, temperature, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s, max(ts_ms) OVER before AS m,
         row_number() OVER (ORDER BY ingest_ts, reading_id, ts_ms, temperature NULLS FIRST) AS n
  FROM sensor_readings
  WINDOW before AS (ORDER BY ingest_ts, reading_id, ts_ms, temperature NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
  SELECT *, coalesce(m >= s + 10000, false) AS late FROM m WHERE m IS NULL OR m < s + 15000
), f AS (
  SELECT *, NOT late OR n = min(n) OVER (PARTITION BY sensor_id, s) AS first FROM counted
)
SELECT sensor_id, s AS window_start_ms, max(temperature) FILTER (first) AS first_high, min(temperature) FILTER (first) AS first_low,
       max(temperature) AS high, min(temperature) AS low, count(*) FILTER (NOT first) AS corrections
FROM f GROUP BY ALL
"""


def live_click_attribution(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Credit each click to the page that its user browsed last in the 10 minutes before it, over live streams.

    Clicks and browses that arrive more than 5 minutes after their event time join
    nothing and go to ``out/late``.  Clicks are kept until no browse can match them
    any more, and browses until no click can.
    """
    out = out or scratch_path(spark, "live_click_attribution")
    sides = [
        stream_table(spark, root, f"{name}_events", max_files_per_trigger=max_files_per_trigger) for name in ("click", "browse")
    ]
    job = LastMatches(spark, out, *sides, "user_id", "ts_ms", "ingest_ts", 600_000, 300_000, ["browse_id", "page"])
    job.start(checkpoint or f"{out}/_checkpoint")
    return job.current().select(
        "click_id", "user_id", F.col("ts_ms").alias("click_ts_ms"), F.col("match.browse_id").alias("browse_id"),
        F.col("match.ts_ms").alias("browse_ts_ms"), F.col("match.page").alias("browse_page"),
    )


LIVE_CLICK_ATTRIBUTION_SQL = """
WITH c AS (
  SELECT *, row_number() OVER () AS n FROM click_events WHERE epoch_us(ingest_ts) <= ts_ms * 1000 + 300000000
), b AS (
  SELECT * FROM browse_events WHERE epoch_us(ingest_ts) <= ts_ms * 1000 + 300000000
), met AS (
  SELECT c.n, b.browse_id, b.ts_ms, b.page,
         row_number() OVER (PARTITION BY c.n ORDER BY b.ts_ms DESC, b.browse_id DESC, b.page DESC NULLS LAST) AS place
  FROM c JOIN b ON c.user_id = b.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
)
SELECT c.click_id, c.user_id, c.ts_ms AS click_ts_ms, met.browse_id, met.ts_ms AS browse_ts_ms, met.page AS browse_page
FROM c LEFT JOIN met ON met.n = c.n AND met.place = 1
"""


def stream_parity_rolling_min(
    spark: SparkSession, root: str, files: int = 4, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each sensor's lowest temperature so far, by a stream that remembers it from batch to batch.

    The readings are first cut into ``files`` files in the order of arrival, and
    each is a micro-batch.  The result is that of ``rolling_min_temperature``.
    """
    out = out or scratch_path(spark, "stream_parity_rolling_min")
    use_rocksdb_state(spark)
    readings = read_table(spark, root, "sensor_readings")
    feed = write_in_order(readings, READING_ORDER, f"{out}/feed", files)
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", "1").parquet(feed)
    lows = running_min_stream(stream, "sensor_id", READING_ORDER, "temperature", ["reading_id", "ts_ms"], row="reading_id").select(
        F.col("row").alias("reading_id"), "sensor_id", "first_reading_id", "first_ts_ms", F.col("min_value").alias("min_temperature")
    )
    run_to_files(lows, f"{out}/lows", checkpoint or f"{out}/_checkpoint")
    return read_output(spark, f"{out}/lows", lows.schema)


def live_late_rows(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route the lines of a live stream: late ones, behind the largest earlier time less 1 ms, and those on time.

    Both kinds lie below ``out/rows``, in folders of their own.  Times are whole
    seconds, so a line is late once an earlier one was a second ahead of it.
    """
    out = out or scratch_path(spark, "live_late_rows")
    key, ts_ms = key_seconds_fields(F.col("line"))
    lines = stream_table(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)
    lines = lines.select("line_id", "recv_ts", key.alias("key"), ts_ms.alias("ts_ms")).where("ts_ms IS NOT NULL")
    routes = LateRoutes(spark, out, "ts_ms", ["recv_ts", "line_id"], F.try_add("ts_ms", F.lit(1000)), 1000)
    routes.start(lines, checkpoint or f"{out}/_checkpoint")
    return routes.rows(lines.schema).select("line_id", "key", "ts_ms", "is_late")


def live_late_windows(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per hour, the readings of a live stream that came on time, and those whose hour had closed, 5 s after its end.

    The readings themselves lie below ``out/rows``, late ones in folders of their own.
    """
    out = out or scratch_path(spark, "live_late_windows")
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))
    readings = stream_table(spark, root, "sensor_readings", max_files_per_trigger=max_files_per_trigger)
    routes = LateRoutes(spark, out, "ts_ms", READING_ORDER, F.try_add(hour, F.lit(3_605_000)), 5000)
    routes.start(readings, checkpoint or f"{out}/_checkpoint")
    late = F.col("is_late")
    return routes.rows(readings.schema).groupBy(hour.alias("window_start_ms")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")
    )


def live_temperature_trend(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None,
    accumulator=None, result: str = "readings bigint, trend double",
) -> DataFrame:
    """How fast each sensor's temperature rises or falls in each hour so far, or any other mergeable aggregate, over a live stream.

    Every micro-batch publishes the hours it has readings of, below
    ``out/results``; the last results are those of ``hourly_temperature_trend``.
    """
    out = out or scratch_path(spark, "live_temperature_trend")
    use_rocksdb_state(spark)
    readings = stream_table(spark, root, "sensor_readings", ["sensor_id", "ts_ms", "temperature"], max_files_per_trigger)
    trends = accumulate_stream(measured(readings), ["sensor_id"], "ts_ms", HOUR_MS, accumulator or Trend(), ["ts_ms", "temperature"], result)
    run_batches(trends, lambda batch, batch_id: write_batch(batch, f"{out}/results", batch_id), checkpoint or f"{out}/_checkpoint", output_mode="update")
    group, figures = trends.columns[:2], trends.columns[2:]
    published = read_output(spark, f"{out}/results", StructType(trends.schema.fields).add("batch", IntegerType()))
    return published.groupBy(*group).agg(F.max_by(F.struct(*figures), "batch").alias("r")).select(*group, "r.*")


def live_early_counts(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counts of lines per key and 5 s window while it is open, as each second passes, and one final count when it ends.

    Seconds pass by the engine's watermark, so how many early counts there are
    depends on how the stream is cut.  Windows still open when the input ends have
    no final count yet.
    """
    out = out or scratch_path(spark, "live_early_counts")
    use_rocksdb_state(spark)
    key, ts_ms = key_seconds_fields(F.col("line"))
    lines = stream_table(spark, root, "text_lines", ["line"], max_files_per_trigger).select(key.alias("key"), ts_ms.alias("ts_ms"))
    counts = early_count_stream(lines.where(F.col("ts_ms").between(-MOST_MS, MOST_MS)), "key", "ts_ms", 5000, 1000)
    run_to_files(counts, f"{out}/counts", checkpoint or f"{out}/_checkpoint")
    return read_output(spark, f"{out}/counts", counts.schema)


def live_union_watermark(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every browse and click of two live streams with the watermark that held for both when it was processed.

    It tells how far a job over both streams had got, and which of them it waited
    for.  ``union_watermark_trace`` gives what each single row would meet; here the
    watermark moves between micro-batches.
    """
    out = out or scratch_path(spark, "live_union_watermark")
    use_rocksdb_state(spark)
    inputs = [
        stream_table(spark, root, f"{side}_events", max_files_per_trigger=max_files_per_trigger).select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("action_id"), "ts_ms"
        )
        for side in ("browse", "click")
    ]
    traced = with_live_watermark(inputs, "ts_ms", "action_id")
    run_to_files(traced, f"{out}/rows", checkpoint or f"{out}/_checkpoint")
    return read_output(spark, f"{out}/rows", traced.schema)
