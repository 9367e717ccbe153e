"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): (id, component), named by its smallest node.

    Each round a node takes the smallest name among its neighbours, and then the
    name which that one has by now; so the number of rounds grows with the
    logarithm of the longest path rather than its length.
    """
    both = stored(edges.union(edges.select("b", "a")).toDF("a", "b").distinct(), "components-edges")
    names = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(names, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        met = names.join(near, F.col("a") == F.col("id")).select("id", "component", F.least("component", "near").alias("next"))
        own = names.select(F.col("id").alias("next"), F.col("component").alias("of_next"))
        found = stored(met.join(own, "next").select("id", F.least("next", "of_next").alias("component"), F.col("component").alias("before")), "components")
        names = found.select("id", "component")
        if found.where("component <> before").isEmpty():
            return names
