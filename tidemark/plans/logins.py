"""Jobs over sign-in attempts: failure patterns and per-window address counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import count_within
from tidemark.operators.patterns import three_in_a_row
from tidemark.sources import read_table

WITHIN_MS = 5000
# Order of a user's events: time, then id; rows equal in both are expected to
# be copies, and any that differ are ordered by type and address (nulls first)
# so results never depend on task layout.
EVENT_ORDER = ["login_id", "event_type", "ip_addr"]


def logins(spark: SparkSession, root: str, columns=("login_id", "user_id", "ip_addr", "event_type", "ts_ms")):
    """Sign-in attempts with only ``columns`` read."""
    return read_table(spark, root, "login_events", list(columns))


def _failed() -> F.Column:
    # Exact text: 'FAIL', 'fail ' or a null type are not failures.
    return F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False))


def login_fail_strict(spark: SparkSession, root: str) -> DataFrame:
    """Three directly consecutive failed sign-ins of a user within 5 s, with their addresses."""
    m = three_in_a_row(
        logins(spark, root), "user_id", "ts_ms", EVENT_ORDER, _failed(), WITHIN_MS, ["login_id", "ts_ms", "ip_addr"]
    )
    ips = F.concat_ws(
        "; ", *[F.coalesce(F.col(f"{p}_ip_addr"), F.lit("null")) for p in ("first", "second", "third")]
    )
    return m.select(
        "user_id",
        F.col("first_login_id"),
        F.col("second_login_id"),
        F.col("third_login_id"),
        F.col("first_ts_ms"),
        ips.alias("ips"),
    )


LOGIN_FAIL_STRICT_SQL = """
WITH o AS (
  SELECT user_id, login_id, ip_addr, event_type, ts_ms,
         lead(login_id, 1) OVER w AS l1, lead(login_id, 2) OVER w AS l2,
         lead(event_type, 1) OVER w AS e1, lead(event_type, 2) OVER w AS e2,
         lead(ip_addr, 1) OVER w AS i1, lead(ip_addr, 2) OVER w AS i2,
         lead(ts_ms, 2) OVER w AS t2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, login_id, event_type NULLS FIRST, ip_addr NULLS FIRST)
)
SELECT user_id, login_id AS first_login_id, l1 AS second_login_id, l2 AS third_login_id, ts_ms AS first_ts_ms,
       coalesce(ip_addr, 'null') || '; ' || coalesce(i1, 'null') || '; ' || coalesce(i2, 'null') AS ips
FROM o WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail' AND t2 - ts_ms < 5000
"""


def login_fail_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """Three failed sign-ins of a user within 5 s, other events between them allowed."""
    fails = logins(spark, root).where(_failed())
    m = three_in_a_row(fails, "user_id", "ts_ms", EVENT_ORDER, F.lit(True), WITHIN_MS, ["login_id", "ts_ms", "ip_addr"])
    return m.select(
        "user_id",
        "first_ts_ms",
        F.array("first_login_id", "second_login_id", "third_login_id").alias("login_ids"),
        F.array("first_ip_addr", "second_ip_addr", "third_ip_addr").alias("ip_addrs"),
    )


LOGIN_FAIL_RELAXED_SQL = """
WITH o AS (
  SELECT user_id, login_id, ip_addr, ts_ms,
         lead(login_id, 1) OVER w AS l1, lead(login_id, 2) OVER w AS l2,
         lead(ip_addr, 1) OVER w AS i1, lead(ip_addr, 2) OVER w AS i2,
         lead(ts_ms, 2) OVER w AS t2
  FROM login_events WHERE event_type = 'fail'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, login_id, event_type NULLS FIRST, ip_addr NULLS FIRST)
)
SELECT user_id, ts_ms AS first_ts_ms, [login_id, l1, l2] AS login_ids, [ip_addr, i1, i2] AS ip_addrs
FROM o WHERE l2 IS NOT NULL AND t2 - ts_ms < 5000
"""


def failed_logins_per_address_minute(spark: SparkSession, root: str) -> DataFrame:
    """Failed sign-ins and distinct users per client address and one-minute window."""
    df = logins(spark, root, ("user_id", "ip_addr", "event_type", "ts_ms")).where(
        _failed() & F.col("ip_addr").isNotNull()
    )
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(60_000))
    return df.groupBy("ip_addr", start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("fail_count"), F.count_distinct("user_id").alias("distinct_users")
    )


FAILED_LOGINS_PER_ADDRESS_MINUTE_SQL = """
SELECT ip_addr, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start_ms,
       count(*) AS fail_count, count(DISTINCT user_id) AS distinct_users
FROM login_events WHERE event_type = 'fail' AND ip_addr IS NOT NULL GROUP BY ALL
"""


def distinct_ips_per_user_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client addresses per user and one-hour window (HyperLogLog++).

    The sketch is built per task and merged, so a hot user costs one small
    sketch per task rather than a shuffle of its rows.  A relative standard
    error of 2.5 % keeps each group's sketch near 1.5 KB while staying far
    inside a 10 % error bound; small groups are counted almost exactly.
    """
    df = logins(spark, root, ("user_id", "ip_addr", "ts_ms"))
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))
    return df.groupBy("user_id", start.alias("window_start_ms")).agg(
        F.approx_count_distinct("ip_addr", 0.025).alias("approx_distinct_ips")
    )


def login_fail_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """The three events of each strict failure match as sign-in record text, one line per event."""
    from tidemark.functions.text import login_event_text

    carry = ["login_id", "ts_ms", "ip_addr", "event_type"]
    m = three_in_a_row(logins(spark, root), "user_id", "ts_ms", EVENT_ORDER, _failed(), WITHIN_MS, carry)
    events = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), *[F.col(f"{p}_{c}").alias(c) for c in carry])
            for i, p in enumerate(("first", "second", "third"))
        ]
    )
    rows = m.select("user_id", F.col("first_login_id"), F.inline(events))
    return rows.select(
        "user_id",
        "first_login_id",
        "position",
        login_event_text(F.col("user_id"), F.col("ip_addr"), F.col("event_type"), F.col("ts_ms")).alias("line"),
    )


LOGIN_FAIL_EVENT_LINES_SQL = """
WITH o AS (
  SELECT user_id, login_id, ip_addr, event_type, ts_ms,
         lead(login_id, 1) OVER w AS l1, lead(login_id, 2) OVER w AS l2,
         lead(event_type, 1) OVER w AS e1, lead(event_type, 2) OVER w AS e2,
         lead(ip_addr, 1) OVER w AS i1, lead(ip_addr, 2) OVER w AS i2,
         lead(ts_ms, 1) OVER w AS t1, lead(ts_ms, 2) OVER w AS t2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, login_id, event_type NULLS FIRST, ip_addr NULLS FIRST)
), m AS (
  SELECT * FROM o WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail' AND t2 - ts_ms < 5000
), e AS (
  SELECT user_id, login_id AS first_login_id, 1 AS position, ip_addr AS ip, event_type AS et, ts_ms AS t FROM m
  UNION ALL SELECT user_id, login_id, 2, i1, e1, t1 FROM m
  UNION ALL SELECT user_id, login_id, 3, i2, e2, t2 FROM m
)
SELECT user_id, first_login_id, position,
       'CEPLoginEvent{userId=''' || user_id || ''', ipAddr=''' || coalesce(ip, 'null') || ''', eventType='''
       || coalesce(et, 'null') || ''', eventTime=''' || t || '''}' AS line
FROM e
"""


def account_takeover_report(spark: SparkSession, root: str) -> DataFrame:
    """Successful sign-ins in the 10 minutes after a burst of failures, with what the user did in the next 10.

    A burst is a match of ``login_fail_strict`` and counts from its third failure on.
    ``browses`` and ``clicks`` show whether the account was used afterwards.
    """
    rows = logins(spark, root)
    bursts = three_in_a_row(rows, "user_id", "ts_ms", EVENT_ORDER, _failed(), WITHIN_MS, ["ts_ms"])
    report = rows.where(F.col("event_type") == "success").select("user_id", "login_id", "ts_ms", "ip_addr")
    report = count_within(report, bursts, "user_id", "ts_ms", "third_ts_ms", -600_000, 600_000, "bursts").where("bursts > 0")
    for name in ("browse", "click"):
        actions = read_table(spark, root, f"{name}_events", ["user_id", "ts_ms"])
        report = count_within(report, actions, "user_id", "ts_ms", "ts_ms", 0, 600_000, f"{name}s")
    return report.select(
        "user_id", "login_id", "ts_ms", "ip_addr", "bursts", F.col("last_bursts").alias("last_fail_ms"),
        "browses", "clicks",
    )


ACCOUNT_TAKEOVER_REPORT_SQL = """
WITH o AS (
  SELECT user_id, event_type, ts_ms, lead(event_type, 1) OVER w AS e1, lead(event_type, 2) OVER w AS e2, lead(ts_ms, 2) OVER w AS f
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, login_id, event_type NULLS FIRST, ip_addr NULLS FIRST)
), b AS (
  SELECT user_id, f FROM o WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail' AND f - ts_ms < 5000
), s AS (
  SELECT user_id, login_id, ts_ms, ip_addr, row_number() OVER () AS n FROM login_events WHERE event_type = 'success'
), r AS (
  SELECT s.n, s.user_id, login_id, ts_ms, ip_addr, count(*) AS bursts, max(f) AS last_fail_ms
  FROM s JOIN b ON s.user_id = b.user_id AND f BETWEEN ts_ms - 600000 AND ts_ms GROUP BY ALL
)
SELECT user_id, login_id, ts_ms, ip_addr, bursts, last_fail_ms,
       (SELECT count(*) FROM browse_events e WHERE e.user_id = r.user_id AND e.ts_ms BETWEEN r.ts_ms AND r.ts_ms + 600000) AS browses,
       (SELECT count(*) FROM click_events e WHERE e.user_id = r.user_id AND e.ts_ms BETWEEN r.ts_ms AND r.ts_ms + 600000) AS clicks
FROM r
"""
