"""Jobs over user browses and clicks: joins, routing, sessions and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.lateness import union_watermark
from tidemark.operators.sessions import gap_sessions
from tidemark.sources import read_table

TEN_MINUTES_MS = 600_000
HOUR_MS = 3_600_000


def browses(spark: SparkSession, root: str, columns=("browse_id", "user_id", "ts_ms")) -> DataFrame:
    """Browse events with only ``columns`` read."""
    return read_table(spark, root, "browse_events", list(columns))


def clicks(spark: SparkSession, root: str, columns=("click_id", "user_id", "ts_ms")) -> DataFrame:
    """Click events with only ``columns`` read."""
    return read_table(spark, root, "click_events", list(columns))


def click_browse_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Every click paired with each browse of the same user in the 10 minutes up to it."""
    c = clicks(spark, root).withColumnRenamed("ts_ms", "click_ts_ms")
    b = browses(spark, root).withColumnRenamed("ts_ms", "browse_ts_ms")
    pairs = interval_join(c, b, "user_id", "click_ts_ms", "browse_ts_ms", -TEN_MINUTES_MS, 0)
    return pairs.select("user_id", "click_id", "click_ts_ms", "browse_id", "browse_ts_ms")


CLICK_BROWSE_INTERVAL_JOIN_SQL = """
SELECT c.user_id, c.click_id, c.ts_ms AS click_ts_ms, b.browse_id, b.ts_ms AS browse_ts_ms
FROM click_events c JOIN browse_events b
  ON b.user_id = c.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
"""


def window_join_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Browse and click pairs of one user inside the same 5 s tumbling window."""
    b = browses(spark, root).withColumnRenamed("ts_ms", "browse_ts_ms")
    c = clicks(spark, root).withColumnRenamed("ts_ms", "click_ts_ms")
    pairs = window_join(b, c, "user_id", "browse_ts_ms", "click_ts_ms", 5000)
    return pairs.select("user_id", "window_start_ms", "browse_id", "browse_ts_ms", "click_id", "click_ts_ms")


WINDOW_JOIN_PAIRS_SQL = """
SELECT b.user_id, b.ts_ms - ((b.ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       b.browse_id, b.ts_ms AS browse_ts_ms, c.click_id, c.ts_ms AS click_ts_ms
FROM browse_events b JOIN click_events c
  ON b.user_id = c.user_id
 AND b.ts_ms - ((b.ts_ms % 5000) + 5000) % 5000 = c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000
"""


def click_through_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per user and click hour: clicks, and clicks preceded by a browse within 10 minutes."""
    c = clicks(spark, root, ("user_id", "ts_ms")).withColumn(
        "window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    )
    b = browses(spark, root, ("user_id", "ts_ms")).withColumnRenamed("ts_ms", "browse_ts_ms")
    matched = interval_join(c, b, "user_id", "ts_ms", "browse_ts_ms", -TEN_MINUTES_MS, 0, how="left_semi")
    total = c.groupBy("user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("clicks"))
    after = matched.groupBy("user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("clicks_after_browse"))
    return total.join(after, ["user_id", "window_start_ms"], "left").select(
        "user_id", "window_start_ms", "clicks", F.coalesce("clicks_after_browse", F.lit(0)).alias("clicks_after_browse")
    )


CLICK_THROUGH_HOURLY_SQL = """
SELECT c.user_id, c.ts_ms - ((c.ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms,
       count(*) AS clicks,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM browse_events b
         WHERE b.user_id = c.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms)) AS clicks_after_browse
FROM click_events c GROUP BY ALL
"""


def _actions(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "browse_events", ["browse_id", "user_id", "action", "ts_ms"])
    c = read_table(spark, root, "click_events", ["click_id", "user_id", "action", "ts_ms"])
    return b.select(
        F.lit("browse").alias("side"), F.col("browse_id").alias("action_id"), "user_id", "action", "ts_ms"
    ).unionByName(
        c.select(F.lit("click").alias("side"), F.col("click_id").alias("action_id"), "user_id", "action", "ts_ms")
    )


def flat_map_actions(spark: SparkSession, root: str) -> DataFrame:
    """Zero, one or two rows per action: 'browse' once, 'click' twice, others none."""
    copies = (
        F.when(F.col("action") == "browse", F.array(F.lit(1)))
        .when(F.col("action") == "click", F.array(F.lit(1), F.lit(2)))
        .otherwise(F.array().cast("array<int>"))
    )
    return _actions(spark, root).withColumn("_copy", F.explode(copies)).select("action_id", "user_id", "action")


FLAT_MAP_ACTIONS_SQL = """
SELECT browse_id AS action_id, user_id, action FROM browse_events
  CROSS JOIN generate_series(1, CASE action WHEN 'browse' THEN 1 WHEN 'click' THEN 2 ELSE 0 END)
UNION ALL
SELECT click_id, user_id, action FROM click_events
  CROSS JOIN generate_series(1, CASE action WHEN 'browse' THEN 1 WHEN 'click' THEN 2 ELSE 0 END)
"""


def co_map_actions(spark: SparkSession, root: str) -> DataFrame:
    """Browses and clicks in one stream, each mapped by its own function to one shape."""
    return _actions(spark, root).select("side", "action_id", "user_id", "ts_ms")


CO_MAP_ACTIONS_SQL = """
SELECT 'browse' AS side, browse_id AS action_id, user_id, ts_ms FROM browse_events
UNION ALL
SELECT 'click', click_id, user_id, ts_ms FROM click_events
"""


def union_watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """For every row of the merged browse and click streams, the combined watermark.

    Each input's watermark is its own largest earlier event time minus 1; the
    merged stream's is the smaller of the two, null until both inputs have
    produced a row.  Rows are processed by arrival, browses before clicks on
    ties, then by id.
    """
    b = read_table(spark, root, "browse_events", ["browse_id", "ts_ms", "ingest_ts"])
    c = read_table(spark, root, "click_events", ["click_id", "ts_ms", "ingest_ts"])
    merged = b.select(
        F.lit("browse").alias("side"), F.lit(0).alias("_side_order"), F.col("browse_id").alias("action_id"),
        "ingest_ts", F.col("ts_ms").alias("_browse_ts"), F.lit(None).cast("bigint").alias("_click_ts"),
    ).unionByName(
        c.select(
            F.lit("click").alias("side"), F.lit(1).alias("_side_order"), F.col("click_id").alias("action_id"),
            "ingest_ts", F.lit(None).cast("bigint").alias("_browse_ts"), F.col("ts_ms").alias("_click_ts"),
        )
    )
    traced = union_watermark(merged, ["ingest_ts", "_side_order", "action_id"], "_browse_ts", "_click_ts")
    return traced.select("side", "action_id", "watermark_ms")


UNION_WATERMARK_TRACE_SQL = """
WITH u AS (
  SELECT 'browse' AS side, 0 AS o, browse_id AS action_id, ingest_ts, ts_ms AS bt, NULL::BIGINT AS ct FROM browse_events
  UNION ALL
  SELECT 'click', 1, click_id, ingest_ts, NULL::BIGINT, ts_ms FROM click_events
), w AS (
  SELECT side, action_id,
    max(bt) OVER (ORDER BY ingest_ts, o, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
    max(ct) OVER (ORDER BY ingest_ts, o, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mc
  FROM u
)
SELECT side, action_id, CASE WHEN mb IS NOT NULL AND mc IS NOT NULL THEN least(mb, mc) - 1 END AS watermark_ms FROM w
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of each user's browses and clicks, split by gaps of 30 minutes."""
    actions = _actions(spark, root)
    sessions = gap_sessions(
        actions,
        ["user_id"],
        "ts_ms",
        1_800_000,
        sums={
            "browses": (F.col("side") == "browse").cast("long"),
            "clicks": (F.col("side") == "click").cast("long"),
        },
    )
    return sessions.select("user_id", "session_start_ms", "session_end_ms", "browses", "clicks")


USER_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, ts_ms, 1 AS b, 0 AS c FROM browse_events
  UNION ALL SELECT user_id, ts_ms, 0, 1 FROM click_events
), o AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap FROM a
), s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 1800000 AS session_end_ms,
       sum(b) AS browses, sum(c) AS clicks
FROM s GROUP BY user_id, sid
"""


def window_join_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """Browse/click pairs of one user and 5 s window as ``(user,ts) => (user,ts)`` lines."""
    from tidemark.functions.text import pair_text

    pairs = window_join_pairs(spark, root)
    return pairs.select(
        "user_id",
        "window_start_ms",
        "browse_id",
        "click_id",
        pair_text(F.col("user_id"), F.col("browse_ts_ms"), F.col("user_id"), F.col("click_ts_ms")).alias("line"),
    )


WINDOW_JOIN_PAIR_LINES_SQL = f"""
WITH p AS ({WINDOW_JOIN_PAIRS_SQL})
SELECT user_id, window_start_ms, browse_id, click_id,
       '(' || user_id || ',' || browse_ts_ms || ') => (' || user_id || ',' || click_ts_ms || ')' AS line
FROM p
"""
