"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of
``FAN_OUT`` into parents, these again, and so on to the group's subroot; the
subroots of all groups make the root in the same way.  Whoever knows the root can
check a single row with the digests of its siblings on the way up.

A level is a table of nodes with their positions.  Lag and lead columns at fixed
offsets, masked by the node's slot in its run and by the run's length, hold its
siblings, and the first node of each run hashes the parent.  The windows span
blocks of positions and not groups, so a group of any size is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import prepare, stored

FAN_OUT = 8
#: Positions in one window; a multiple of FAN_OUT, so that no run is cut.
BLOCK = FAN_OUT**5

PATH = "array<struct<before: string, after: string>>"


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts one after the other, in lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof(path: Column) -> Column:
    """All digests in ``path``, level by level and from left to right in each, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def numbered(leaves: DataFrame) -> DataFrame:
    """Add pos, the place of each row of ``leaves`` (group, key, digest) in its group, and n, the group's size.

    Rows are range-partitioned and numbered within their slice; the counts of the
    slices, one row for each group in them, give what lies before.
    """
    order = [F.col(name).asc_nulls_first() for name in ("group", "key", "digest")]
    slices = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the slice in its upper bits and the row in the lower 33.
    placed = stored(slices.withColumn("id", F.monotonically_increasing_id()), "manifest")
    own = Window.partitionBy("group")
    counts = placed.groupBy("group", F.shiftright("id", 33).alias("slice")).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    counts = stored(
        counts.select(
            F.col("group").alias("of"), "slice", F.sum("rows").over(own).alias("n"),
            (F.sum("rows").over(own.orderBy("slice")) - F.col("rows") - F.col("first")).alias("shift"),
        ),
        "manifest",
    )
    same = F.col("group").eqNullSafe(F.col("of")) & (F.shiftright("id", 33) == F.col("slice"))
    return placed.join(counts, same).withColumn("pos", F.col("id") + F.col("shift")).drop("id", "of", "slice", "shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add before and after, the joined digests of the run's other nodes, to ``nodes`` (group, pos, n, digest)."""
    block = Window.partitionBy("group", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % FAN_OUT
    run = F.least(F.lit(FAN_OUT), F.col("n") - F.col("pos") + slot)
    before = [F.when(slot >= i, F.lag("digest", i).over(block)) for i in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + i < run, F.lead("digest", i).over(block)) for i in range(1, FAN_OUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes``; a group that has come down to one node has none."""
    first = with_siblings(nodes.where("n > 1")).where(F.col("pos") % FAN_OUT == 0)
    return first.select(
        "group", F.floor(F.col("pos") / FAN_OUT).alias("pos"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
        digest("digest", "after").alias("digest"),
    )


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of each group of ``leaves`` (group, key, digest).

    Returns the leaves with path, the siblings of each level up to the top, and
    the tops (group, digest).
    """
    levels = [stored(numbered(leaves), "manifest")]
    size = levels[0].agg(F.max("n")).first()[0] or 0
    while size > 1:
        levels.append(stored(parents(levels[-1].select("group", "pos", "n", "digest")), "manifest"))
        size = -(-size // FAN_OUT)
    tops = [level.where("n = 1").select("group", "digest") for level in levels]
    above = None
    for level in reversed(levels):
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH))
        level = with_siblings(level).withColumn("path", own).drop("before", "after")
        if above is not None:
            higher = above.select(F.col("group").alias("of"), F.col("pos").alias("at"), F.col("path").alias("rest"))
            parent = F.col("group").eqNullSafe(F.col("of")) & (F.floor(F.col("pos") / FAN_OUT) == F.col("at")) & (F.col("n") > 1)
            path = F.concat("path", F.coalesce("rest", F.array().cast(PATH)))
            level = level.join(higher, parent, "left").withColumn("path", path).drop("of", "at", "rest")
        above = level
    everything = tops[0]
    for top in tops[1:]:
        everything = everything.union(top)
    return above, stored(everything, "manifest")


def build(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (group, key, digest): each with subroot, root and path.

    A group's leaves ascend by key, nulls first, and equal ones by digest; groups
    ascend too, null first.  ``key`` may be a struct, and what a row needs beyond
    its place can travel in it.  Null is a group like any other.  Repeated rows are
    leaves of their own.  Without leaves there is no root and no row.
    """
    prepare(leaves.sparkSession)
    below, subroots = grow(leaves)
    across, roots = grow(subroots.select(F.lit(0).alias("group"), F.struct(F.col("group").alias("of")).alias("key"), "digest"))
    tops = across.select(F.col("key.of").alias("of"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    root = roots.first()
    tops = stored(tops.withColumn("root", F.lit(root.digest if root else None).cast("string")), "manifest")
    return below.join(tops, F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "key", "digest", "subroot", "root", F.concat("path", "rest").alias("path")
    )


def audit(docs: DataFrame, values: Sequence[str], received: str) -> DataFrame:
    """Check the texts that a receiver holds against the manifest of ``docs``.

    ``docs`` has doc_id, lang, the ``values`` that are hashed, text last, and the
    column ``received`` with each text as it arrived.  Each language is a group,
    ordered by doc_id.  Returns doc_id, leaf, subroot, root, proof_sha256 (digest of
    the siblings' digests), folded_root (from the received text and these
    siblings) and verified, whether it equals the root.

    Null values have a mark of their own, so null and empty differ.  Of repeated
    rows each is proved for itself.  Further columns don't matter.
    """
    leaf = leaf_digest(*map(F.col, values))
    arrived = leaf_digest(*map(F.col, values[:-1]), F.col(received))
    arrived = F.when(~F.col(received).eqNullSafe(F.col(values[-1])), arrived)
    leaves = docs.select(F.col("lang").alias("group"), F.struct("doc_id", arrived.alias("arrived")).alias("key"), leaf.alias("digest"))
    folded = fold(F.coalesce("key.arrived", "digest"), F.col("path"))
    return build(stored(leaves, "manifest")).select(
        "key.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )
