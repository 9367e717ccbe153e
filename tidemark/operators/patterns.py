"""Detection of three-event sequences per key within a time bound.

A match is three rows of one key that are consecutive in (time, tie-breaker)
order, each satisfying a condition, with ``third.t - first.t < within``.  In
the strict form the three rows are consecutive among all rows of the key; in
the relaxed form other rows may lie between them, which is the strict form
applied after filtering.  Matches may overlap and every row starts at most one.

``lead`` over a window partitioned by key alone would put a hot key in one
task.  Rows are instead grouped by (key, time bucket): each group holds one
bucket of a key plus a halo, the rows of the next bucket's first ``within``
ms, which are repeated into it.  A group is a contiguous stretch of the key's
order, so ``lead`` inside it agrees with ``lead`` over the whole key for every
row whose match could complete; matches are reported only from rows of the
group's own bucket.  The halo repeats ``within / bucket`` of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def three_in_a_row(
    df: DataFrame,
    key: str,
    ts_col: str,
    tie_breaker: str | Sequence[str],
    condition: Column,
    within_ms: int,
    carry: Sequence[str],
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Three consecutive rows per ``key`` that all satisfy ``condition`` within ``within_ms``.

    Returns ``key``, then ``first_<c>``, ``second_<c>``, ``third_<c>`` for every
    column ``c`` in ``carry`` (which should include ``ts_col`` and the
    tie-breaker if they are wanted in the output).  ``tie_breaker`` is one
    column or a list of columns ordering rows of equal time (ascending, nulls
    first).
    """
    if bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    ts = F.col(ts_col)
    # Buckets are named by their first millisecond, so the arithmetic stays exact.
    home = ts - F.pmod(ts, F.lit(bucket_ms))
    in_halo = (ts - home) < F.lit(within_ms)
    buckets = F.when(in_halo, F.array(home, home - F.lit(bucket_ms))).otherwise(F.array(home))
    ties = [tie_breaker] if isinstance(tie_breaker, str) else list(tie_breaker)
    cols = list(dict.fromkeys([ts_col, *ties, *carry]))
    rows = df.select(key, *cols, condition.alias("_ok"), home.alias("_home")).withColumn(
        "_bucket", F.explode(buckets)
    )
    order = Window.partitionBy(key, "_bucket").orderBy(ts_col, *ties)
    nxt = {c: (F.lead(c, 1).over(order), F.lead(c, 2).over(order)) for c in [*cols, "_ok"]}
    matched = rows.select(
        key,
        "_home",
        "_bucket",
        "_ok",
        *[F.col(c).alias(f"first_{c}") for c in cols],
        *[nxt[c][0].alias(f"second_{c}") for c in cols],
        *[nxt[c][1].alias(f"third_{c}") for c in cols],
        nxt["_ok"][0].alias("_ok2"),
        nxt["_ok"][1].alias("_ok3"),
    ).where(
        (F.col("_home") == F.col("_bucket"))
        & F.col("_ok")
        & F.coalesce(F.col("_ok2"), F.lit(False))
        & F.coalesce(F.col("_ok3"), F.lit(False))
        & (F.col(f"third_{ts_col}") - F.col(f"first_{ts_col}") < F.lit(within_ms))
    )
    keep = [key] + [f"{p}_{c}" for c in carry for p in ("first", "second", "third")]
    return matched.select(*keep)
