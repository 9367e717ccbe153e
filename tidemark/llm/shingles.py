"""Shingle sets of texts or lines, and the pairs of sets that are similar enough.

The set of a unit (a whole text, or one line) holds the hashes of its runs of k
words.  Pairs of sets with a Jaccard similarity of at least ``num / den`` are
found exactly, without comparing all pairs:

* Every set orders its hashes alike, frequent ones last.  Similar sets must
  share a hash among the first few in this order, so only those prefixes are
  compared (``shared_prefixes``).
* Hashes of one prefix only, nearly all, drop out in the first shuffle.  Its
  rows are packed arrays, so it costs little per hash.
* Sizes and positions bound the overlap of two sets that share a hash
  (``Similarity.possible``), and prefixes under further orders can rule out more
  (``meeting``), before ``similar`` compares whole sets.
* A hash that very many sets share doesn't pair them all: first each set meets
  only the ``pivots`` of its hashes, which settles most.

Equal sets are one: a set is known by its fingerprint and size.  Copies, however
many, so cost one row for each task that meets them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import Lookup, mix, ranges
from tidemark.llm.tables import stored
from tidemark.llm.text import Texts, chunks, window_hashes

#: Frequent hashes known to every task, at most; 16 bytes each.
MOST_FREQUENT = 300_000
#: Hashes in which frequent ones are counted at once, and postings in one bucket on average.
COUNTED = 4_000_000
BUCKET = 400_000
#: Bits of the filter that tells tasks which sets to return.
FILTER_BITS = 1 << 24

_U = np.uint64
_HASH_BITS = 48
_HASH = _U((1 << _HASH_BITS) - 1)


@dataclass(frozen=True)
class Similarity:
    """Sets of ``k``-word shingles, similar from ``num / den`` on."""

    k: int
    num: int
    den: int
    by_line: bool = False
    lower: bool = False
    min_words: int = 1

    def prefix(self, n):
        """Hashes of a set of size ``n`` of which a similar set must have one."""
        return n - (self.num * n + self.den - 1) // self.den + 1

    def possible(self, a: str, b: str) -> Column:
        """Whether sets that share a hash can be similar, from n and pos of both sides.

        If it is the first hash they share, no more can be common than it and
        what follows it in the shorter rest.
        """
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        rest = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
        return (
            (self.den * F.least(n, m) >= self.num * F.greatest(n, m))
            & ((self.num + self.den) * rest >= self.num * (n + m))
        )


    def near(self, a: str, b: str) -> Column:
        """Whether sets can be similar, from their sketches: each bit that differs is a hash only one of them has."""
        differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(8))
        return (self.den + self.num) * differ <= (self.den - self.num) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


@dataclass
class Sets:
    """The sets of a chunk's units: set i is ``hashes[offsets[i]:offsets[i + 1]]``, in order."""

    row: np.ndarray
    line: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """A hash of each whole set."""
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(self.hashes), dtype=_U)))
        return mix(sums[self.offsets[1:]] - sums[self.offsets[:-1]] + self.n.astype(_U)).view(np.int64)

    def sketches(self) -> np.ndarray:
        """512 bits for each set, as eight numbers: every hash of the set flips one of them."""
        out = []
        for low in range(0, len(self.n), 1024):
            ends = self.offsets[low : low + 1025]
            owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            flips = np.bincount(owner << 9 | (self.hashes[ends[0] : ends[-1]] & _U(511)).astype(np.int64), minlength=(len(ends) - 1) << 9)
            out.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
        return np.concatenate([*out, np.zeros(0, np.int64)])

    def take(self, keep: np.ndarray) -> Sets:
        n = self.n[keep]
        return Sets(self.row[keep], self.line[keep], self.hashes[ranges(self.offsets[:-1][keep], n)], np.concatenate(([0], np.cumsum(n))))


def sets_of(column: pa.Array, how: Similarity) -> Sets:
    """The shingle sets of a text column; units of fewer than ``min_words`` words are left out.

    A unit of fewer than k words has its whole word sequence as its one shingle,
    and one without words an empty set.
    """
    texts = Texts.of(column, how.lower)
    words = texts.hashes(*texts.words)
    if how.by_line:
        starts, ends, row = texts.lines
        first, last = np.searchsorted(texts.words[0], starts), np.searchsorted(texts.words[0], ends)
        line = np.arange(len(row)) - np.searchsorted(row, row)
    else:
        first, last, row = texts.word_offsets[:-1], texts.word_offsets[1:], np.arange(len(texts))
        line = np.zeros(len(row), np.int64)
    held = last - first >= how.min_words
    first, count, row, line = first[held], (last - first)[held], row[held], line[held]
    owners, found = [], []
    for k in range(max(1, how.min_words), how.k + 1):
        own = np.flatnonzero(count == k if k < how.k else count >= k)
        if not len(own):
            continue
        at = ranges(first[own], count[own] - k + 1)
        owners.append(np.repeat(own, count[own] - k + 1))
        found.append(window_hashes(words, k)[at])
    owner = np.concatenate([*owners, np.zeros(0, np.int64)])
    hashes = np.concatenate([*found, np.zeros(0, _U)]) >> _U(64 - _HASH_BITS)
    parts = []
    for low in range(0, max(1, len(row)), 1 << 16):  # unit and hash share 64 bits, so that one sort orders both
        own = slice(None) if len(row) <= 1 << 16 else (owner >= low) & (owner < low + (1 << 16))
        both = np.sort((owner[own] - low).astype(_U) << _U(_HASH_BITS) | hashes[own])
        both = both[np.concatenate((np.ones(min(1, len(both)), bool), both[1:] != both[:-1]))]
        parts.append(((both >> _U(_HASH_BITS)).astype(np.int64) + low, both & _HASH))
    owner, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Sets(row, line, hashes, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(row))))))


def describe(docs: DataFrame, how: Similarity) -> tuple[DataFrame, DataFrame]:
    """The units of ``docs`` (doc_id, text) and the hashes that many of their sets hold.

    Returns (doc_id, version, line, n, fp) for each unit with a set, version being
    a hash of its whole text and fp the set's fingerprint, and (hash, sets) for hashes in at least three of the sets that
    one task counted together.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, held = Lookup(-1), [], 0

        def frequent() -> pa.RecordBatch:
            hashes, sets = np.unique(np.concatenate(waiting), return_counts=True)
            often = sets >= 3
            return _record(described_columns, hash=hashes[often].view(np.int64), sets=sets[often])

        for batch in chunks(batches, "text"):
            sets = sets_of(batch.column("text"), how)
            fp = sets.fingerprints()
            yield _record(described_columns, **{name: batch.column(name).take(pa.array(sets.row)) for name in ("doc_id", "version")}, line=sets.line, n=sets.n, fp=fp)
            waiting.append(sets.take(unseen(fp, seen)).hashes)
            held += len(waiting[-1])
            if held > COUNTED:
                yield frequent()
                waiting, held = [], 0
        if waiting:
            yield frequent()

    schema = ", ".join(f"{name} long" for name in described_columns)
    found = stored(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")).mapInArrow(described, schema), "shingle-sets")
    units = found.where(F.col("hash").isNull()).select("doc_id", "version", "line", "n", "fp")
    return units, found.where(F.col("hash").isNotNull()).groupBy("hash").agg(F.sum("sets").alias("sets"))


described_columns = ("doc_id", "version", "line", "n", "fp", "hash", "sets")


def _record(names: tuple[str, ...], **columns) -> pa.RecordBatch:
    """A batch with these columns as 64-bit integers and the other names as nulls."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[x], pa.int64()) if x in columns else pa.nulls(rows, pa.int64()) for x in names], list(names)
    )


def unseen(fp: np.ndarray, seen: Lookup) -> np.ndarray:
    """The numbers of the first unit of each fingerprint that ``seen`` lacks; adds them to it."""
    keys = fp.view(_U) | _U(1)
    new = np.flatnonzero(seen.get(keys) < 0)
    _, first = np.unique(keys[new], return_index=True)
    new = np.sort(new[first])
    seen.add(keys[new], np.zeros(len(new), np.int32))
    return new


def most_frequent(counts: DataFrame, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The hashes with the highest counts, at most ``most``, and the counts.

    Ties at the limit all stay out, so the number is bounded whatever the data.
    """
    levels = counts.groupBy(F.least("sets", F.lit(100_000)).alias("level")).count()
    total = F.sum("count").over(Window.orderBy(F.desc("level")))
    least = levels.select("level", total.alias("total")).where(F.col("total") <= most).agg(F.min("level")).first()[0]
    found = counts.where(F.col("sets") >= (least if least is not None else 1 << 62)).toArrow()
    return found["hash"].to_numpy().view(_U), found["sets"].to_numpy()


def shared_prefixes(docs: DataFrame, how: Similarity, units: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Postings (hash, fp, n, pos) of the prefix hashes that several sets have in their prefix.

    ``pos`` is the hash's position in its set's order.
    """
    spark = docs.sparkSession
    size = units.agg(F.count("*").alias("sets"), F.sum("n").alias("hashes")).first()
    postings = 2 * size.sets + (size.hashes or 0) * (1 - how.num / how.den)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(postings / BUCKET) + 1)
    known = spark.sparkContext.broadcast(frequent)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, waiting, held = Lookup(0), Lookup(-1), [], 0
        counts.add(known.value[0] + _U(1), np.minimum(known.value[1], 2**31 - 1).astype(np.int32))

        def by_bucket() -> pa.RecordBatch:
            often, *columns = (np.concatenate(x) for x in zip(*waiting, strict=True))
            # A frequent hash is known to be shared, so its postings needn't meet.
            spread = np.where(often, mix(columns[0] ^ columns[1].view(_U)), mix(columns[0])) % _U(buckets)
            bucket = spread.astype(np.int64) + np.where(often, buckets, 0)
            order = np.argsort(bucket, kind="stable")
            numbers, first = np.unique(bucket[order], return_index=True)
            ends = np.append(first[1:], len(order))
            data = [pa.array([c[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()) for c in (x[order] for x in columns)]
            return pa.RecordBatch.from_arrays([pa.array(numbers), *data], ["bucket", "hash", "fp", "n", "pos"])

        for batch in chunks(batches, "text"):
            sets = sets_of(batch.column("text"), how)
            fp = sets.fingerprints()
            new = unseen(fp, seen)
            sets, fp = sets.take(new), fp[new]
            n = sets.n
            owner, sets_with = np.repeat(np.arange(len(n)), n), counts.get(sets.hashes + _U(1))
            order = np.argsort(owner << 32 | sets_with, kind="stable")
            pos = np.arange(len(order)) - np.repeat(sets.offsets[:-1], n)
            inside = pos < how.prefix(n)[owner]
            at = order[inside]
            waiting.append((sets_with[at] > 0, sets.hashes[at], fp[owner[inside]], n[owner[inside]].astype(np.int32), pos[inside].astype(np.int32)))
            held += len(at)
            if held > COUNTED // 2:
                yield by_bucket()
                waiting, held = [], 0
        if held:
            yield by_bucket()

    def met(table: pa.Table) -> pa.Table:
        kinds = {"hash": _U, "fp": np.int64, "n": np.int32, "pos": np.int32}
        columns = [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()]
        order = np.lexsort((columns[1], columns[0]))
        columns = [c[order] for c in columns]
        hashes, fp = columns[:2]
        once = np.ones(len(hashes), bool)
        once[1:] = (hashes[1:] != hashes[:-1]) | (fp[1:] != fp[:-1])
        columns = [c[once] for c in columns]
        if table["bucket"][0].as_py() < buckets:
            same = columns[0][1:] == columns[0][:-1]
            several = np.append(same, False) | np.concatenate(([False], same))[: len(columns[0])]
            columns = [c[several] for c in columns]
        return pa.table([columns[0].view(np.int64), *columns[1:]], ["hash", "fp", "n", "pos"])

    rows = docs.select("text").mapInArrow(packed, "bucket long, hash binary, fp binary, n binary, pos binary")
    return stored(rows.groupBy("bucket").applyInArrow(met, "hash long, fp long, n int, pos int"), "shingle-postings")


def pivots(postings: DataFrame) -> DataFrame:
    """For each hash the posting (fp, n, pos) of the set with the fewest rarer hashes.

    Near copies of a text are the text itself and versions with rare hashes of
    their own, so the pivot is most like all others.
    """
    return postings.groupBy("hash").agg(F.min(F.struct("pos", "fp", "n")).alias("p")).select("hash", "p.fp", "p.n", "p.pos")


def pairs(left: DataFrame, right: DataFrame, how: Similarity, where: Column | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of fingerprints that share a hash and can be similar."""
    a, b = left.alias("x"), right.alias("y")
    found = a.join(b, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.fp") != F.col("y.fp")) & how.possible("x", "y"))
    found = found if where is None else found.where(where)
    return found.select(F.least("x.fp", "y.fp").alias("a"), F.greatest("x.fp", "y.fp").alias("b")).distinct()


def whole_sets(docs: DataFrame, how: Similarity, wanted: DataFrame, orders: int = 0) -> DataFrame:
    """The sets with the fingerprints ``wanted`` (fp): fp, n, sketch and the packed hashes.

    With ``orders`` not the whole sets but their heads: for each further order of
    all hashes, the prefix of the set, packed one after the other.

    Tasks know the wanted sets from a filter of fixed size, which may let others
    through; nothing misses.
    """
    spark = docs.sparkSession
    bit = F.col("fp").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        wanted.select(F.floor(bit / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(fp & 63 as int))").alias("bits"))
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    known = spark.sparkContext.broadcast(bits)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Lookup(-1)
        for batch in chunks(batches, "text"):
            sets = sets_of(batch.column("text"), how)
            fp = sets.fingerprints()
            at = fp & (FILTER_BITS - 1)
            keep = np.flatnonzero(known.value[at >> 6] >> (at & 63) & 1)
            keep = keep[unseen(fp[keep], seen)]
            sets, fp = sets.take(keep), fp[keep]
            held = [sets.hashes[a:b] for a, b in zip(sets.offsets[:-1], sets.offsets[1:], strict=True)]
            if orders:
                held = [np.concatenate([_head(own, i, how.prefix(len(own))) for i in range(orders)]) for own in held]
            data = pa.array([own.tobytes() for own in held], pa.binary())
            sketches = pa.ListArray.from_arrays(pa.array(np.arange(0, 8 * len(fp) + 1, 8), pa.int32()), pa.array(sets.sketches()))
            yield pa.RecordBatch.from_arrays([pa.array(fp), pa.array(sets.n), sketches, data], ["fp", "n", "sketch", "hashes"])

    found = docs.select("text").mapInArrow(chosen, "fp long, n long, sketch array<long>, hashes binary")
    return stored(found.dropDuplicates(["fp"]), "shingle-whole-sets")


def _head(hashes: np.ndarray, order: int, size: int) -> np.ndarray:
    """The ``size`` lowest places that the hashes have in an order of all hashes."""
    places = mix(hashes + _U((order + 1) << _HASH_BITS))
    return np.partition(places, size - 1)[:size] if size < len(places) else places


def similar(candidates: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """Those of the pairs ``candidates`` (a, b) whose whole ``sets`` are similar."""

    def enough(a: np.ndarray, b: np.ndarray, n: int, m: int) -> bool:
        return (how.num + how.den) * _common(a, b) >= how.num * (n + m)

    return _pairs_with(candidates, sets, enough)


def meeting(candidates: DataFrame, heads: DataFrame, how: Similarity, orders: int) -> DataFrame:
    """Those of the pairs ``candidates`` (a, b) that can be similar as far as their ``heads`` show.

    Up to the place where the first of two heads ends, both sets are known in
    full.  Of similar sets, either lacks no more hashes of the other there than
    their sizes allow in all.
    """

    def allowed(a: np.ndarray, b: np.ndarray, n: int, m: int) -> bool:
        least = -(-how.num * (n + m) // (how.num + how.den))
        for x, y in zip(np.split(a, orders), np.split(b, orders), strict=True):
            upto = min(x.max() if len(x) < n else _U(2**64 - 1), y.max() if len(y) < m else _U(2**64 - 1))
            x, y = x[x <= upto], y[y <= upto]
            common = _common(x, y)
            if not common or len(x) - common > n - least or len(y) - common > m - least:
                return False
        return True

    return _pairs_with(candidates, heads, allowed)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate((a, b)))
    return np.count_nonzero(both[1:] == both[:-1])


def _pairs_with(candidates: DataFrame, sets: DataFrame, test: Callable[[np.ndarray, np.ndarray, int, int], bool]) -> DataFrame:
    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("set_a", "set_b", "n_a", "n_b"))
            passed = [test(np.frombuffer(a, _U), np.frombuffer(b, _U), n, m) for a, b, n, m in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    for side in ("a", "b"):
        own = sets.select(F.col("fp").alias(side), F.col("n").alias(f"n_{side}"), F.col("hashes").alias(f"set_{side}"))
        candidates = candidates.join(own, side)
    return stored(candidates.mapInArrow(tested, "a long, b long"), "similar-sets")


def ends(pairs: DataFrame) -> DataFrame:
    """The fingerprints (fp) that stand in the pairs (a, b)."""
    return pairs.select(F.col("a").alias("fp")).union(pairs.select("b"))
