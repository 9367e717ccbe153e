"""Processing-time timers driven by an arrival clock column.

A keyed process function that buffers rows and sets a timer when none is
pending fires at ``t, next t, ...`` where each timer is set by the first row
arriving at or after the previous firing.  The chain is sequential by nature,
so it runs per key over the key's distinct arrival instants (rows arriving at
the same instant are first counted by a partial aggregate, so copies and
bursts cost nothing), and only firings are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package


def buffered_count_firings(df: DataFrame, key: str, clock: str, period_ms: int) -> DataFrame:
    """Cumulative row counts per key at each firing of a self-rearming arrival timer.

    A row that arrives while its key has no pending timer sets one at its
    clock + ``period_ms``.  A timer fires before any row whose clock equals or
    exceeds it and reports how many of the key's rows arrived before the
    firing time (never reset).  After the last row the pending timer fires.
    Returns ``key, fire_ts, reading_count``.
    """
    ship_package(df.sparkSession)
    period_us = int(period_ms) * 1000
    per_instant = df.groupBy(key, F.unix_micros(clock).alias("_us")).agg(F.count(F.lit(1)).alias("_n"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_us")
        instants = pdf["_us"].to_numpy(dtype=np.int64)
        cumulative = np.cumsum(pdf["_n"].to_numpy(dtype=np.int64))
        fires, counts = [], []
        i, n = 0, len(instants)
        while i < n:
            fire = instants[i] + period_us
            j = int(np.searchsorted(instants, fire, side="left"))
            fires.append(fire)
            counts.append(int(cumulative[j - 1]))
            i = j
        return pd.DataFrame(
            {
                key: pdf[key].iloc[0] if n else None,
                "_fire_us": np.asarray(fires, dtype=np.int64),
                "reading_count": np.asarray(counts, dtype=np.int64),
            }
        )

    schema = f"{key} string, _fire_us bigint, reading_count bigint"
    fired = per_instant.groupBy(key).applyInPandas(walk, schema)
    return fired.select(key, F.timestamp_micros("_fire_us").alias("fire_ts"), "reading_count")
