"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact similarity join: two documents link when they share enough n-grams, and
a group is what links connect.  Similar sets share an n-gram in their prefixes
under any common order of all n-grams.  The order with frequent n-grams last
proposes pairs; a pair must then also meet in its prefixes under further,
unrelated orders before its whole sets are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import shingles as s
from tidemark.llm.graph import connected_components
from tidemark.llm.tables import prepare, read, stored

#: Three-word shingles, A-Z in lower case, similar from 0.9 on.
DOCUMENTS = s.Similarity(k=3, num=9, den=10, lower=True, min_words=0)

#: Orders under which prefixes must meet, besides the one that proposes pairs.
FURTHER_ORDERS = 2


def near_duplicate_groups(docs: DataFrame, how: s.Similarity = DOCUMENTS, orders: int = FURTHER_ORDERS) -> DataFrame:
    """The group of each document of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (distinct shingles) and component_id, the
    smallest doc_id that links lead to, itself included.  Documents without
    words, and null texts, have no shingles and link with nothing, each other
    included.  Equal texts always link.  Further columns don't matter.

    Pairs are settled in two steps, so that a large group of near copies costs
    about a pair for each copy and not one for any two.  First each document
    meets only the pivots of its prefix n-grams.  Then those that are still in
    another group than a pivot meet everything else their n-grams lead to.
    """
    prepare(docs.sparkSession)
    units, counts = s.describe(docs, how)
    postings = s.shared_prefixes(docs, how, units, s.most_frequent(counts))
    first = stored(s.pairs(postings, s.pivots(postings), how), "near-duplicates")
    links = _links(docs, how, first, orders)
    groups = connected_components(links)

    named = postings.join(groups, F.col("fp") == F.col("id"), "left").select(
        "hash", "fp", "n", "pos", F.coalesce("component", "fp").alias("in")
    )
    apart = named.join(
        named.groupBy("hash").agg(F.min_by("in", F.struct("pos", "fp")).alias("main"), F.min("in").alias("low"), F.max("in").alias("high"))
        .where("low < high").select("hash", "main"),
        "hash",
    )
    apart = stored(apart, "near-duplicates")
    rest = stored(
        s.pairs(apart.where(F.col("in") != F.col("main")), apart, how, F.col("x.in") != F.col("y.in"))
        .join(first, ["a", "b"], "left_anti"),
        "near-duplicates",
    )
    if not rest.isEmpty():
        groups = connected_components(links.union(_links(docs, how, rest, orders)))
    return with_groups(units, groups)


def _links(docs: DataFrame, how: s.Similarity, pairs: DataFrame, orders: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar.

    Most pairs aren't, and most of these show it in the small sketches of their sets.  So only
    the others take the n-grams of both sets along.
    """
    heads = s.whole_sets(docs, how, s.ends(pairs), orders)
    pairs = near_pairs(pairs, heads, how)
    pairs = s.meeting(pairs, heads.join(s.ends(pairs), "fp", "left_semi"), how, orders)
    return s.similar(pairs, s.whole_sets(docs, how, s.ends(pairs)), how)


def near_pairs(pairs: DataFrame, sets: DataFrame, how: s.Similarity) -> DataFrame:
    """``pairs`` (a, b) without those that the sketches of their ``sets`` (fp, n, sketch) rule out."""
    x, y = (sets.select("fp", "n", "sketch").alias(name) for name in ("x", "y"))
    found = pairs.join(x, F.col("a") == F.col("x.fp")).join(y, F.col("b") == F.col("y.fp")).where(how.near("x", "y"))
    return stored(found.select("a", "b"), "near-duplicates")


def with_groups(units: DataFrame, groups: DataFrame) -> DataFrame:
    """Name the groups of sets by their smallest doc_id, and give each document its group's name."""
    sets = (
        units.where("n > 0").groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .join(groups, F.col("fp") == F.col("id"), "left").where("copies > 1 or component is not null")
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    )
    sets = stored(sets, "near-duplicates")
    names = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    named = sets.join(names, "component").select(F.col("fp").alias("of"), "component_id")
    return units.join(named, (F.col("fp") == F.col("of")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, how: s.Similarity = DOCUMENTS) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller doc_id in their group.

    Of rows with one doc_id and one text a single one stays.  Rows without
    words, null and empty texts among them, are in no group, so they stay unless
    they repeat a row.
    """
    groups = near_duplicate_groups(docs, how).groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") != F.col("doc_id")).alias("other"), F.count("*").alias("rows")
    )
    marked = stored(groups.where("other or rows > 1").withColumnRenamed("doc_id", "of"), "near-duplicates")
    same = F.col("of").eqNullSafe(docs["doc_id"])
    kept = docs.join(marked.where("other"), same, "left_anti")
    repeated = marked.where("not coalesce(other, false)")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, root, "documents"))
