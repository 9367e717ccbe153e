"""Groups of near-duplicate documents by SetSketches of their word n-grams.

A sketch has a few hundred registers.  Each holds the smallest of one random
number for every n-gram of the document, as a level on an exponential scale that
ends at both sides.  So sketches of parts merge into that of the whole by taking
the higher levels, and two documents agree in about as many registers as their
n-grams overlap.

Documents that agree in all registers of some band are candidates.  Which of two
sketches is higher, how often, and the sizes of both sets give the likeliest
overlap; only pairs near the limit or beyond it are then compared in full.

Versions of one text that are just too different agree in nearly as many
registers as those that are just similar enough.  So between groups the rare
n-grams that sets share decide which pairs are worth it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import shingles as s
from tidemark.llm.arrays import Lookup, mix
from tidemark.llm.graph import connected_components
from tidemark.llm.near_duplicates import with_groups
from tidemark.llm.tables import prepare, read, stored
from tidemark.llm.text import chunks

#: Four-word shingles, A-Z in lower case, similar from 0.8 on.
DOCUMENTS = s.Similarity(k=4, num=4, den=5, lower=True, min_words=0)

#: Registers in 64 bands of 8.  Of pairs exactly at 0.8 these miss 8 in a million, and fewer beyond.
BANDS, ROWS = 64, 8
REGISTERS = BANDS * ROWS

#: Levels are powers of BASE; RATE keeps the numbers of single n-grams below the first level.
BASE, RATE, HIGHEST = 1.001, 20.0, (1 << 16) - 1

#: Pairs are compared in full from an estimate this far below the limit on, in standard deviations.
DEVIATIONS = 6.0

_U = np.uint64
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=_U)) | _U(1)


def registers(sets: s.Sets) -> np.ndarray:
    """The sketch of each of the ``sets``, none of them empty: a row of 16-bit levels."""
    hashes = mix(sets.hashes + _U(0x9E3779B97F4A7C15))
    least, turned = np.empty((REGISTERS, len(sets.n)), _U), np.empty_like(hashes)
    for i, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=turned)
        np.minimum.reduceat(turned, sets.offsets[:-1], out=least[i])
    part = ((np.ascontiguousarray(least.T) >> _U(11)) + 0.5) / 2**53
    waits = -np.log1p(-part) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketches of the unions of two rows of sets."""
    return np.maximum(a, b)


def bands(sketches: np.ndarray) -> np.ndarray:
    """A hash of each band of each sketch; bands of different places never share one but by chance."""
    rows = sketches.reshape(-1, BANDS, ROWS).astype(_U)
    out = np.broadcast_to(np.arange(BANDS, dtype=_U), rows.shape[:2])
    for i in range(ROWS):
        out = mix(out + rows[:, :, i] + _U(0x9E3779B97F4A7C15))
    return out


def estimates(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarities of sets with these sketches and sizes.

    A register is higher in the set that alone holds the union's smallest number.
    With the sizes known, the similarity sets the chances of all three outcomes,
    and the likelihood of what was counted has one peak, found by halving.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same, u, v = REGISTERS - more - less, n / (n + m), m / (n + m)
    low, high = np.zeros(len(n)), np.minimum(u / v, v / u)
    for _ in range(30):
        mid = (low + high) / 2
        rising = same / mid > v * more / np.maximum(u - v * mid, 1e-12) + u * less / np.maximum(v - u * mid, 1e-12)
        low, high = np.where(rising, mid, low), np.where(rising, high, mid)
    return (low + high) / 2


def sketch(docs: DataFrame, how: s.Similarity) -> tuple[DataFrame, DataFrame]:
    """The sets of ``docs`` (doc_id, text): (doc_id, n, fp) for every document, and (fp, n, sketch, bits) for every different set.

    ``bits`` has the lowest bit of each register, as numbers of 64 bits.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Lookup(-1)
        for batch in chunks(batches, "text"):
            sets = s.sets_of(batch.column("text"), how)
            fp, n = sets.fingerprints(), sets.n
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(fp), pa.nulls(len(n), pa.binary()), pa.nulls(len(n), numbers)], names)
            new = np.flatnonzero(n)
            new = new[s.unseen(fp[new], seen)]
            if len(new):
                held = registers(sets.take(new))
                bits = np.packbits((held & 1).astype(np.uint8), axis=1).view(np.int64)
                packed = pa.array([row.tobytes() for row in held], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(new), pa.int64()), pa.array(n[new]), pa.array(fp[new]), packed, pa.array(list(bits), numbers)], names)

    names, numbers = ["doc_id", "n", "fp", "sketch", "bits"], pa.list_(pa.int64())
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, n long, fp long, sketch binary, bits array<long>")
    rows = stored(rows, "set-sketches")
    held = F.col("sketch").isNotNull()
    return rows.where(~held).select("doc_id", "n", "fp"), stored(rows.where(held).drop("doc_id").dropDuplicates(["fp"]), "set-sketches")


def shared_bands(sets: DataFrame) -> DataFrame:
    """Each band that several ``sets`` have: (band, fp, n), and pivot (fp, n), one of the band's sets.

    The pivot is the one that meets most others in all of its bands.  Of near copies
    of a text that is the text itself, or one that is like it.
    """

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = bands(_unpacked(batch.column("sketch"))).view(np.int64)
            fp, n = (pa.array(np.repeat(batch.column(name).to_numpy(), BANDS)) for name in ("fp", "n"))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), fp, n], ["band", "fp", "n"])

    rows = sets.select("fp", "n", "sketch").mapInArrow(banded, "band long, fp long, n long")
    several = stored(rows.groupBy("band").agg(F.count("*").alias("met")).where("met > 1"), "set-sketches")
    shared = stored(rows.join(several, "band"), "set-sketches")
    central = shared.groupBy("fp").agg(F.sum("met").alias("met"))
    pivots = shared.drop("met").join(central, "fp").groupBy("band").agg(F.max(F.struct("met", "fp", "n")).alias("pivot"))
    return stored(shared.drop("met").join(pivots, "band"), "set-sketches")


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def likely(pairs: DataFrame, sets: DataFrame, how: s.Similarity) -> DataFrame:
    """Those of the ``pairs`` (a, b) that can be similar by the likelihood of their sketches."""
    limit = how.num / how.den
    least = limit - DEVIATIONS * (limit * (1 - limit) / REGISTERS) ** 0.5

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_unpacked(batch.column(name)) for name in ("sketch_a", "sketch_b"))
            found = estimates(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(found >= least))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("fp").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return stored(pairs.mapInArrow(tested, "a long, b long"), "set-sketches")


def sketched_groups(docs: DataFrame, how: s.Similarity = DOCUMENTS) -> DataFrame:
    """The group of near duplicates of each document of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (distinct shingles), component_id, the smallest
    doc_id that links lead to, itself included, and kept, whether it is that one.
    Texts with fewer words than a shingle are one shingle.  Documents without
    words, and null texts, have none and link with nothing, each other included.
    Equal sets always link, and rows with one doc_id stay or go together.
    Further columns don't matter.

    First each set meets only the pivot of each of its bands, so a large
    group of near copies costs a pair for each copy.  Where a band still has
    sets of several groups, these then meet by the rare shingles they share.
    """
    prepare(docs.sparkSession)
    units, sets = sketch(docs, how)
    shared = shared_bands(sets)
    sizes = how.den * F.least("n", "pivot.n") >= how.num * F.greatest("n", "pivot.n")
    first = shared.where((F.col("fp") != F.col("pivot.fp")) & sizes).select(F.least("fp", "pivot.fp").alias("a"), F.greatest("fp", "pivot.fp").alias("b"))
    first = stored(first.distinct(), "set-sketches")
    links = _confirmed(docs, first, sets, how)
    groups = connected_components(links)

    named = shared.join(groups, F.col("fp") == F.col("id"), "left").select("band", "fp", F.coalesce("component", "fp").alias("in"))
    split = named.groupBy("band").agg(F.min("in").alias("low"), F.max("in").alias("high")).where("low < high")
    apart = stored(named.join(split, "band").select("fp", "in").distinct(), "set-sketches")
    whole = s.whole_sets(docs, how, apart.select("fp"))
    rest = stored(_meeting(apart, sets, whole, how).join(first, ["a", "b"], "left_anti"), "set-sketches")
    if not rest.isEmpty():
        groups = connected_components(links.union(s.similar(likely(rest, sets, how), whole, how)))
    return with_groups(units, groups).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _meeting(apart: DataFrame, sets: DataFrame, whole: DataFrame, how: s.Similarity) -> DataFrame:
    """Pairs (a, b) of sets ``apart`` (fp, in) of different groups that can be similar by the hashes they share.

    The common hashes of two sets are at most those from the rarest one they share
    on.  A version of a text has few of its own that others have too, so if it is
    too far from the text itself, nearly all other versions are ruled out at once.

    Pairs must also agree in enough lowest bits of their registers, of which half
    differ where the registers do, and of the bits that their hashes flip.
    """
    postings = _shared_hashes(whole, how).join(apart, "fp")
    main = postings.groupBy("hash").agg(F.min("in").alias("low"), F.max("in").alias("high"), F.min_by("in", F.struct("pos", "fp")).alias("main"))
    held = postings.join(main.where("low < high").select("hash", "main"), "hash")
    held = stored(held.join(sets.select("fp", "bits"), "fp").join(whole.select("fp", "sketch"), "fp"), "set-sketches")
    differ = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(REGISTERS // 64))
    chance = (1 - how.num / how.den) / 2
    most = REGISTERS * chance + DEVIATIONS * (REGISTERS * chance * (1 - chance)) ** 0.5
    # Sets first look for sizes that a similar one can have, and then meet only sets of these.
    x, sizes = held.where(F.col("in") != F.col("main")).alias("x"), held.groupBy("hash", "n").agg(F.min("pos").alias("pos")).alias("y")
    x = x.join(sizes, (F.col("x.hash") == F.col("y.hash")) & how.possible("x", "y")).select("x.*", F.col("y.n").alias("size")).alias("x")
    same = (F.col("x.hash") == F.col("y.hash")) & (F.col("x.size") == F.col("y.n"))
    met = x.join(held.alias("y"), same & (F.col("x.in") != F.col("y.in")) & how.possible("x", "y") & how.near("x", "y") & (differ <= most))
    return met.select(F.least("x.fp", "y.fp").alias("a"), F.greatest("x.fp", "y.fp").alias("b")).distinct()


def _shared_hashes(whole: DataFrame, how: s.Similarity) -> DataFrame:
    """The hashes that several of the ``whole`` sets have, as far as a similar set can have none before: (hash, fp, n, pos).

    ``pos`` is the hash's position in its set, rare ones first.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64)
            n = batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(hashes), *(pa.array(np.repeat(batch.column(x).to_numpy(), n)) for x in ("fp", "n"))], ["hash", "fp", "n"])

    rows = whole.select("fp", "n", "hashes").mapInArrow(unpacked, "hash long, fp long, n long")
    several = rows.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    # Counted from the most frequent one, so that hashes of one set only needn't be there.
    after = F.row_number().over(Window.partitionBy("fp").orderBy(F.desc("sets"), F.desc("hash")))
    found = rows.join(several, "hash").select("hash", "fp", "n", (F.col("n") - after).alias("pos"))
    return found.where(how.den * (F.col("n") - F.col("pos")) >= how.num * F.col("n"))


def _confirmed(docs: DataFrame, pairs: DataFrame, sets: DataFrame, how: s.Similarity) -> DataFrame:
    pairs = likely(pairs, sets, how)
    return s.similar(pairs, s.whole_sets(docs, how, s.ends(pairs)), how)


def document_sketch_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each to keep."""
    return sketched_groups(read(spark, root, "documents"))
