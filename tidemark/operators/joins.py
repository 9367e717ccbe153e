"""Time-bounded stream joins as equi-joins on (key, time bucket).

An interval join pairs rows of one key whose times differ by a bounded
amount.  Joining on the key alone would compare every pair of a hot key's rows;
adding a time bucket to the join key keeps each join group to the rows of one
key inside one bucket, so the pair count examined is proportional to the
pairs produced.  Rows on one side are repeated into the (at most two) buckets
their interval touches.  Spark then plans an ordinary hash or sort-merge join,
and AQE splits any partition that is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, width: int) -> Column:
    # A bucket is named by its first millisecond, so the arithmetic stays exact.
    return ts - F.pmod(ts, F.lit(width))


def _buckets_between(lo: Column, hi: Column, width: int) -> Column:
    return F.sequence(_bucket(lo, width), _bucket(hi, width), F.lit(width).cast("bigint"))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``key`` and
    ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms`` (both bounds inclusive).

    ``how`` is ``inner`` (all pairs) or ``left_semi`` / ``left_anti`` (left rows
    with / without a partner, each kept once).  Column names of the two
    inputs must differ except for ``key``.
    """
    width = max(upper_ms - lower_ms, 1)
    lt = F.col(left_ts)
    if how == "inner":
        # Repeat each left row into the buckets its interval touches.
        lb = left.withColumn("_bucket", F.explode(_buckets_between(lt + lower_ms, lt + upper_ms, width)))
        rb = right.withColumn("_bucket", _bucket(F.col(right_ts), width)).withColumnRenamed(key, "_rkey")
        cond = (
            (lb[key] == rb["_rkey"])
            & (lb["_bucket"] == rb["_bucket"])
            & (rb[right_ts] >= lb[left_ts] + lower_ms)
            & (rb[right_ts] <= lb[left_ts] + upper_ms)
        )
        out = lb.join(rb, cond, "inner")
        return out.select(*[lb[c] for c in left.columns], *[rb[c] for c in right.columns if c != key])
    # Semi and anti joins must keep each left row once, so repeat the right
    # rows instead: a right row at t matches left rows in [t - upper, t - lower].
    rt = F.col(right_ts)
    rb = right.withColumn(
        "_bucket", F.explode(_buckets_between(rt - upper_ms, rt - lower_ms, width))
    ).withColumnRenamed(key, "_rkey")
    lb = left.withColumn("_bucket", _bucket(lt, width))
    cond = (
        (lb[key] == rb["_rkey"])
        & (lb["_bucket"] == rb["_bucket"])
        & (rb[right_ts] >= lb[left_ts] + lower_ms)
        & (rb[right_ts] <= lb[left_ts] + upper_ms)
    )
    return lb.join(rb, cond, how).drop("_bucket")


def window_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int
) -> DataFrame:
    """All pairs of rows with equal ``key`` in the same tumbling event-time window.

    Adds ``window_start_ms``; an equi-join on (key, window start).
    """
    lw = left.withColumn("window_start_ms", F.col(left_ts) - F.pmod(left_ts, F.lit(size_ms)))
    rw = right.withColumn("window_start_ms", F.col(right_ts) - F.pmod(right_ts, F.lit(size_ms)))
    return lw.join(rw, [key, "window_start_ms"], "inner")


def latest_before(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, within_ms: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Each row of ``left`` with ``match``, the last row of ``right`` of the same ``key`` up to its time.

    ``match`` is a struct of ``right``'s columns other than the key: the row with the
    largest ``right_ts`` in the ``within_ms`` up to and including ``left_ts``, then
    with the largest ``order_by`` (nulls lowest).  It is null where there is none, and
    where the key is null.  Copies stay copies.

    No pairs are made.  Both sides are ordered together within a key and a bucket
    of ``within_ms``; what lies before the bucket is one row for each bucket.
    """
    first = list(dict.fromkeys([right_ts, *order_by]))
    columns = first + [c for c in right.columns if c not in (key, *first)]
    matches = right.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.struct(*columns).alias("_match"))
    matches = matches.withColumn("_bucket", _bucket(F.col(f"_match.{right_ts}"), within_ms))
    rows = left.select(F.col(key).alias("_key"), F.struct(*left.columns).alias("_row"))
    rows = rows.withColumn("_bucket", _bucket(F.col(f"_row.{left_ts}"), within_ms))
    both = matches.withColumn("_ts", F.col(f"_match.{right_ts}")).unionByName(
        rows.withColumn("_ts", F.col(f"_row.{left_ts}")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_ts").rangeBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.max("_match").over(so_far)).where("_row IS NOT NULL").drop("_match")
    before = matches.groupBy(F.col("_key").alias("_of"), (F.col("_bucket") + within_ms).alias("_next")).agg(F.max("_match").alias("_before"))
    joined = inside.join(before, (F.col("_key") == F.col("_of")) & (F.col("_bucket") == F.col("_next")), "left")
    near = F.when(F.col(f"_before.{right_ts}") >= F.col("_ts") - within_ms, F.col("_before"))
    return joined.select("_row.*", F.coalesce("_inside", near).alias("match"))


def count_within(
    points: DataFrame, events: DataFrame, key: str, point_ts: str, event_ts: str, offset_ms: int, width_ms: int, name: str
) -> DataFrame:
    """Add to each row of ``points`` how many ``events`` of its ``key`` lie in a range of time, and the last one's time.

    The range begins ``offset_ms`` after ``point_ts`` and is ``width_ms`` long, both
    ends included.  Adds ``name`` and ``last_<name>`` (null if there is none).
    Copies of points stay, and copies of events count each.

    No pairs are made.  A range ends in the bucket of ``width_ms`` after the one it
    begins in.  So it holds what follows its begin in the one, and what comes up to
    its end in the other, which running counts of a key's bucket tell.
    """
    row = F.struct(*points.columns).alias("_row")
    begin = F.col(point_ts) + offset_ms
    ends = F.array(F.struct(begin.alias("_ts"), F.lit(0).alias("_side")), F.struct((begin + width_ms).alias("_ts"), F.lit(2).alias("_side")))
    probes = points.groupBy(*points.columns).agg(F.count("*").alias("_copies")).select(F.col(key).alias("_key"), row, "_copies", F.inline(ends))
    both = probes.unionByName(
        events.select(F.col(key).alias("_key"), F.col(event_ts).alias("_ts"), F.lit(1).alias("_side")), allowMissingColumns=True
    ).withColumn("_bucket", _bucket(F.col("_ts"), width_ms))
    event = F.when(F.col("_side") == 1, F.col("_ts"))
    bucket = Window.partitionBy("_key", "_bucket")
    so_far = bucket.orderBy("_ts", "_side").rowsBetween(Window.unboundedPreceding, 0)
    at_begin = F.col("_side") == 0
    last = F.max(event).over(bucket)
    found = both.select(
        "_key", "_row", "_copies", "_side",
        F.when(at_begin, F.count(event).over(bucket) - F.count(event).over(so_far)).otherwise(F.count(event).over(so_far)).alias("_n"),
        F.when(~at_begin, F.max(event).over(so_far)).when(last >= F.col("_ts"), last).alias("_last"),
    ).where(F.col("_side") != 1)
    known = F.col("_key").isNotNull()
    summed = found.groupBy("_key", "_row", "_copies").agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"))
    return summed.select(
        "_row.*", F.when(known, F.col("_n")).otherwise(0).alias(name), F.when(known, F.col("_last")).alias(f"last_{name}"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
