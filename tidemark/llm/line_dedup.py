"""Remove lines that repeat an earlier line, word for word or nearly.

An exact similarity join over all lines.  A line's tokens are its five-word
shingles.  Lines order their tokens by rarity, and two lines are compared only if
they share one of their rarest tokens, and if their lengths and the token's
positions allow enough overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import shingles as s
from tidemark.llm.tables import prepare, read, stored

#: Lines of at least five words, A-Z in lower case, similar from 0.8 on.
LINES = s.Similarity(k=5, num=4, den=5, by_line=True, lower=True, min_words=5)

#: Early lines of each token that unmatched lines meet before they meet all.
FIRST_MET = 32


def repeated_lines(docs: DataFrame, how: s.Similarity = LINES) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that are similar to an earlier line.

    Lines end at ``\\n`` and are in the order of doc_id and their place in the
    text.  Returns (doc_id, version, lines), version being ``xxhash64(text)`` and
    lines the places, from 0, of a document's repeated lines; documents without
    any are left out.  So texts that share a doc_id keep their own lines; equal
    lines at the same place of such texts count as one.  Lines of
    fewer than five words say too little to count as repeats.

    A token that very many near copies share would pair them all.  So each line
    first meets, for each of its tokens, one line from well before it.  Lines
    without a match so far meet some of the first lines with the token, and those
    still without one all earlier lines that their tokens lead to, if the sketches
    of both allow a match.
    """
    prepare(docs.sparkSession)
    units, counts = s.describe(docs, how)
    place = F.struct("doc_id", "line")
    lines = stored(units.groupBy("fp").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "lines")
    postings = s.shared_prefixes(docs, how, units, s.most_frequent(counts)).join(lines.select("fp", "first"), "fp")
    postings = stored(_with_level(postings, lines), "lines")
    sets = s.whole_sets(docs, how, postings.select("fp"))

    met = stored(s.pairs(postings, _earlier_pivots(postings), how, F.col("x.level") == F.col("y.level")), "lines")
    later = _later(s.similar(met, sets, how), lines)
    sketched = stored(postings.join(sets.select("fp", "sketch"), "fp"), "lines")
    earlier = (F.col("y.first") < F.col("x.first")) & how.near("x", "y")
    for others in (_first_of_many(sketched), sketched):
        unmatched = sketched.join(later, "fp", "left_anti")
        pairs = stored(s.pairs(unmatched, others, how, earlier).join(met, ["a", "b"], "left_anti"), "lines")
        later = later.union(_later(s.similar(pairs, sets, how), lines)).distinct()
        met = met.union(pairs)

    marked = (
        lines.join(later.withColumn("later", F.lit(True)), "fp", "left").where("copies > 1 or later")
        .select("fp", "first", F.coalesce("later", F.lit(False)).alias("later"))
    )
    return (
        units.join(marked, "fp").where(F.col("later") | (place != F.col("first")))
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.col("line").cast("int"))).alias("lines"))
    )


def _with_level(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Add level: each level spans as many ids as all lower ones together."""
    start = lines.agg(F.min("first.doc_id")).first()[0] or 0
    distance = F.col("first.doc_id").cast("double") - F.lit(float(start)) + 1
    return postings.withColumn("level", F.floor(F.log2(distance)).cast("int"))


def _earlier_pivots(postings: DataFrame) -> DataFrame:
    """For each token and level, the posting on lower levels with the fewest rarer tokens before it.

    Of near copies that is the most typical so far, so later ones mostly match it.
    """
    best = postings.groupBy("hash", "level").agg(F.min(F.struct("pos", "fp", "n")).alias("best"))
    lower = Window.partitionBy("hash").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    found = best.select("hash", "level", F.min("best").over(lower).alias("best")).where("best is not null")
    return found.select("hash", "level", "best.fp", "best.n", "best.pos")


def _first_of_many(postings: DataFrame) -> DataFrame:
    """For each token up to ``FIRST_MET`` postings of early lines, each the first of its share of the token's lines.

    A line with many matches has one among them, so few lines with many are left to meet all others.
    """
    share = F.pmod("fp", F.lit(FIRST_MET))
    first = postings.groupBy("hash", share.alias("share")).agg(F.min(F.struct("first", "fp", "n", "pos", "sketch")).alias("p"))
    return first.select("hash", "p.*")


def _later(similar: DataFrame, lines: DataFrame) -> DataFrame:
    """The later line (fp) of each similar pair."""
    first = lines.select("fp", "first")
    return stored(
        similar.join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b")
        .select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("fp")).distinct(),
        "lines",
    )


def remove_repeated_lines(docs: DataFrame, how: s.Similarity = LINES) -> DataFrame:
    """``docs`` with the repeated lines cut from text, and which ones, in removed_lines.

    All rows and columns stay, but for an earlier removed_lines; a text whose every line is a repeat becomes empty,
    and a null text stays null.  removed_lines holds places from 0 and is empty
    where nothing was cut.
    """
    removed = repeated_lines(docs, how).withColumnRenamed("lines", "removed_lines")
    docs = docs.drop("removed_lines")
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("removed_lines", i))
    return (
        docs.join(removed, (docs["doc_id"] == removed["doc_id"]) & (F.xxhash64(docs["text"]) == removed["version"]), "left")
        .drop(removed["doc_id"], removed["version"])
        .withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
