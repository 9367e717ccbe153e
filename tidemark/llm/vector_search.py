"""Nearest neighbours of vectors with a vantage-point tree for each shard of the index.

A node of such a tree splits its vectors by their distance to one of them, the
vantage point.  The triangle inequality then bounds how near a query can come to
either half.  Half-spaces that can't hold anything nearer than what is found so
far are skipped.  ``relax`` skips more: it scales the bound up.  At 1 the search
is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import prepare, read, stored

SHARD = 8192
LEAF = 64
QUERY_BLOCK = 1024
RELAX = 1.3


class VantageTree:
    """A vantage-point tree over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        """A leaf is an array of rows; a node is (vantage row, two children with their nearest and farthest distance)."""
        if len(rows) <= LEAF:
            return rows
        middle = self.vectors[rows].mean(axis=0)
        vantage = rows[np.argmax(distances(middle[None], self.vectors[rows])[0])]
        away = distances(self.vectors[vantage][None], self.vectors[rows])[0]
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        parts = [(rows[part], away[part]) for part in (order[:half], order[half:])]
        return vantage, [(self._split(own), far.min(), far.max()) for own, far in parts]

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of each query's k nearest rows; missing ones have an infinite distance."""
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        far = np.full((len(queries), k), np.inf)

        def visit(node, own: np.ndarray) -> None:
            if not len(own):
                return
            if isinstance(node, np.ndarray):
                found = np.concatenate((far[own], distances(queries[own], self.vectors[node])), axis=1)
                named = np.concatenate((ids[own], np.broadcast_to(self.ids[node], (len(own), len(node)))), axis=1)
                order = np.lexsort((named, found), axis=1)[:, :k]
                far[own], ids[own] = np.take_along_axis(found, order, 1), np.take_along_axis(named, order, 1)
                return
            vantage, children = node
            away = distances(queries[own], self.vectors[vantage][None])[:, 0]
            bounds = np.stack([np.maximum(np.maximum(low - away, away - high), 0) for _, low, high in children])
            first = np.where(bounds[0] == bounds[1], away > (children[0][2] + children[1][1]) / 2, bounds[1] < bounds[0]).astype(int)
            for turn in (0, 1):
                for side in (0, 1):
                    now = (first ^ turn) == side
                    now[now] = bounds[side][now] * relax <= far[own[now], -1]
                    visit(children[side][0], own[now])

        visit(self.root, np.arange(len(queries)))
        return ids, far


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices, from the differences themselves."""
    out = np.empty((len(a), len(b)))
    step = max(1, (1 << 20) // max(1, b.size))
    for i in range(0, len(a), step):
        gap = a[i : i + step, None] - b[None]
        out[i : i + step] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
    return out


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without vectors that no distance can be stated for.

    Those are null, zero, hold a null or non-finite component, or differ in
    length from most.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    found = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & sound)
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (length.length if length else 0))


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, relax: float = RELAX) -> DataFrame:
    """The k nearest rows of ``table`` (vec_id, embedding) for each row where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance.  A
    row isn't its own neighbour.  Ties go to the smaller vec_id.

    Equal vectors count once in the index, with their smallest ids, and are
    searched for once; so a vector that very many rows share costs no more.
    """
    prepare(table.sparkSession)
    rows = stored(usable_vectors(table), "vectors")
    total = rows.count()

    def smallest(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, k + 1)

    parts = rows.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(total // 100_000 + 1)).alias("part"))
    equal = (
        parts.agg(smallest(F.collect_list("vec_id")).alias("ids"), F.max(is_query).alias("asked"))
        .groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("asked").alias("asked"))
        .withColumn("id", F.col("ids")[0])
    )
    equal = stored(equal, "vectors")
    shards, blocks = total // SHARD + 1, total // (100 * QUERY_BLOCK) + 1

    def grown(group: pa.Table) -> pa.Table:
        tree = VantageTree(_matrix(group["vector"]), group["id"].to_numpy())
        return pa.table({"shard": group["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = batch.column("queries")[i].values
                ids, far = pickle.loads(batch.column("tree")[i].as_py()).search(_matrix(asked.field("vector")), k + 1, relax)
                found = np.isfinite(far)
                of = np.repeat(asked.field("id").to_numpy(), found.sum(axis=1))
                yield pa.RecordBatch.from_pydict({"of": of, "id": ids[found], "score": far[found]})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    trees = equal.select(shard.alias("shard"), "id", "vector").groupBy("shard").applyInArrow(grown, "shard long, tree binary")
    queries = (
        equal.where("asked").groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("queries", F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, shards - 1)))).alias("shard"))
    )
    # Spark sizes the blocks of queries before they are repeated for each shard, and so would broadcast far more than it expects.
    found = stored(queries.hint("merge").join(trees, "shard").mapInArrow(searched, "of long, id long, score double"), "vectors")
    near = (
        found.join(equal.select("id", "ids"), "id").select("of", F.explode("ids").alias("vec_id"), "score")
        .groupBy("of").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1).alias("near"))
    )
    asked = rows.where(is_query).join(equal.where("asked").select("vector", F.col("id").alias("of")), "vector")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "of").join(near, "of")
        .select("query_id", F.posexplode(others).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    return nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
