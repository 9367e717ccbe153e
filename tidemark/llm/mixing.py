"""Mix sources of documents so that each supplies its share of the words.

A document's hash decides whether the mix takes it: a source takes all documents
below its threshold.  Thresholds come from histograms.  The words of a source
are summed in ranges of the hash, the range in which the budget runs out is
found, and only that range is divided again.  So nothing is ever sorted, a rerun
takes the same documents, and a larger budget takes all that a smaller one did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import prepare, read, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3

#: Hashes have 60 bits; each pass over the boundary ranges settles ten of them.
HASH_BITS = 60
STEP_BITS = 10


#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SEED = 11


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: Column, seed: int) -> Column:
    """A document's place in the order in which its source is taken."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - HASH_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """The target of each source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  They
    share the words of all sources by weight, but none gets more than
    ``most_repeats`` times its size; what it can't take goes to the others by
    weight.

    If a source is full, so are those with less size for their weight.  So one
    pass in that order settles all: a source is full if its share of what the
    ones before it left is more than it can take.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    before = Window.orderBy("fill", "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(float(most_repeats))
    level = F.col("left") / F.col("weight_left")
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("fill", most / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("fill") <= level)
        .withColumn("open_level", F.min(F.when(~F.col("full"), F.struct("fill", level.alias("level")))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("full"), most).otherwise(F.col("open_level") * F.col("weight")).alias("target"))
    )


def thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's threshold, from ``docs`` (source, size, hash) and ``targets``.

    Returns the targets with copies, how often every document of the source is
    taken, and threshold: documents whose hash is below it are taken once more.
    """
    size = F.col("source_size")
    copies = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    found = stored(
        targets.withColumn("copies", copies)
        .withColumn("budget", F.col("target") - F.col("copies") * size)
        .withColumn("threshold", F.lit(0).cast("long"))
        .withColumn("open", F.col("budget") > 0),
        "mixing",
    )
    for low in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        # Documents in the boundary range of their source share its higher bits.
        edge = found.where("open").select(F.col("source").alias("s"), F.col("threshold").alias("edge"))
        inside = F.col("s").eqNullSafe(F.col("source")) & (
            F.shiftright("hash", low + STEP_BITS) == F.shiftright("edge", low + STEP_BITS)
        )
        bins = (
            docs.where("size > 0").join(edge, inside)
            .groupBy("source", F.shiftright("hash", low).alias("bin"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("texts"))
        )
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bin"))
        passed = (
            bins.select(F.col("source").alias("s"), "bin", "words", "texts")
            .join(found.where("open").select(F.col("source"), "budget"), F.col("s").eqNullSafe(F.col("source")))
            .withColumn("before", upto - F.col("words"))
            .where(F.col("before") + F.col("words") > F.col("budget"))
            .groupBy("s").agg(F.min(F.struct("bin", "before", "words", "texts")).alias("edge"))
        )
        spare = F.col("budget") - F.col("edge.before")
        single = (F.col("edge.texts") == 1) | F.lit(low == 0)
        # A last document stays if the budget covers at least half of it.
        found = stored(
            found.join(passed, F.col("s").eqNullSafe(F.col("source")), "left").select(
                "source", "source_size", "target", "copies",
                F.when(F.col("edge").isNull(), F.col("budget")).otherwise(spare).alias("budget"),
                F.when(F.col("edge").isNull(), F.col("threshold"))
                .when(single & (2 * spare >= F.col("edge.words")), F.shiftleft(F.col("edge.bin") + 1, low))
                .otherwise(F.shiftleft(F.col("edge.bin"), low)).alias("threshold"),
                (F.col("open") & F.col("edge").isNotNull() & ~F.coalesce(single, F.lit(True))).alias("open"),
            ),
            "mixing",
        )
        if found.where("open").isEmpty():
            break
    return found


def _settled(docs: DataFrame, weights: Sequence[float], most_repeats: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The size and hash of each document, and the copies and threshold of each source ``s``."""
    prepare(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(F.col("doc_id"), seed).alias("hash"))
    sized = stored(sized, "mixing")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = thresholds(sized, source_targets(totals, weights, most_repeats))
    return sized, found.withColumnRenamed("source", "s")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (see ``source_targets``),
    copies and taken (size times copies).  The mix takes whole documents, none
    more than ``most_repeats`` times, and each source's taken words differ from
    its target by at most half of one document.

    Null and empty texts have size 0 and are never taken.  A null source is a
    source of its own.  Rows with one doc_id are taken together, so a source
    that repeats ids misses its target by what they hold.
    """
    sized, found = _settled(docs, weights, most_repeats, seed)
    copies = F.when(F.col("size") > 0, F.col("copies") + (F.col("hash") < F.col("threshold")).cast("long")).otherwise(0)
    return (
        sized.join(found, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("copies", copies.cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it.

    A row's hash and its source's threshold decide, so texts stay where they
    are and only the table of sources is joined.  Rows without words, null and
    empty texts among them, are never taken; further columns stay as they are.
    """
    found = _settled(docs, weights, most_repeats, seed)[1]
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"))
    copies = F.col("copies") + (place(F.col("row.doc_id"), seed) < F.col("threshold")).cast("long")
    return (
        rows.where(F.col("row.text").rlike(WORD))
        .join(found.select("s", "copies", "threshold"), F.col("s").eqNullSafe(F.col("row.source")))
        .select("row", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select("row.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the default mix of all sources takes."""
    return mix_sources(read(spark, root, "documents"))
