"""Ranked search for words, with an index of bit-sliced Bloom signatures.

A document's signature has a few bits for each of its terms and how often the
term occurs, by classes of frequency.  Signatures of equal width are stored
together, turned over: a slice holds one bit of all of them.  The slices of a
term, combined, tell which documents may hold it; those that do always pass, and
a few others.  Summed by the terms' weights this bounds each document's score from
above, for thousands of documents at a time and without their texts.

A search first scores the documents with the highest bounds.  The score that the
last of them needs to stay among the best then excludes nearly all others by
their bounds, and every document that is left is scored from its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import Lookup, mix
from tidemark.llm.tables import prepare, read, stored
from tidemark.llm.text import Texts, chunks

#: Results for each item.
BEST = 10
#: Documents scored first, for each result.  Some bounds are far too high, as their documents
#: seem to hold a rare term; so it takes several times the results to find a good threshold.
TRIED = 10
#: Items that one pass over the index answers; more take further passes.
ITEMS_AT_ONCE = 500

#: The classes of frequency begin at these numbers of occurrences.
CLASSES = np.array([1, 2, 3, 4, 6, 9, 15, 31])
#: Bits that a term sets, and bits of a signature for each of its terms, at least.  One
#: rare term too many lifts a bound above most scores, so few may pass by chance: about
#: 1 in 7,000 where a signature is fullest.
BITS_SET = 8
BITS_FOR_TERM = 20
#: Documents in one group of slices, and bytes of these, at most (but eight documents always fit).
DOCS_TOGETHER = 1024
BYTES_TOGETHER = 1 << 21

#: Bounds are summed with 24-bit fractions; this covers what rounding may take away.
ROUNDING = 1.00001

_U = np.uint64


class Terms(Texts):
    """Texts whose words are runs of ASCII letters, digits and all characters beyond ASCII."""

    @cached_property
    def is_space(self) -> np.ndarray:
        letter = (self.data | np.uint8(32)) - np.uint8(97) < 26
        return ~(letter | (self.data - np.uint8(48) < 10) | (self.data > 127))

    @cached_property
    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every term, and the number of its text."""
        return self.hashes(*self.words), np.repeat(np.arange(len(self)), np.diff(self.word_offsets))


def places(terms: np.ndarray, classes: np.ndarray, width: int) -> np.ndarray:
    """The bits that terms of these classes set in signatures of ``width`` bits, a power of two."""
    spread = mix(terms + (classes.astype(_U) + _U(1)) * _U(0x9E3779B97F4A7C15))
    first, step = spread >> _U(32), spread & _U(0xFFFFFFFF) | _U(1)
    return ((first[:, None] + np.arange(BITS_SET, dtype=_U) * step[:, None]) & _U(width - 1)).astype(np.int64)


@dataclass
class Items:
    """What is searched for: item i looks for the terms ``held[i]``, numbers into ``terms``."""

    ids: pa.Array
    terms: np.ndarray
    held: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        """Read rows (item_id, text); rows with one id are one item."""
        hashes, row = Terms.of(table["text"].combine_chunks(), lower=True).found
        terms, number = np.unique(hashes, return_inverse=True)
        ids = table["item_id"].combine_chunks().dictionary_encode("encode")
        item = ids.indices.to_numpy()[row] if len(row) else row
        return cls(ids.dictionary, terms, [np.unique(number[item == i]) for i in range(len(ids.dictionary))])

    @cached_property
    def numbers(self) -> Lookup:
        found = Lookup(-1)
        found.add(self.terms, np.arange(len(self.terms), dtype=np.int32))
        return found


@dataclass
class Scale:
    """What scores depend on besides a document: documents and terms in all, and the weight of each term searched for."""

    docs: int
    terms: int
    weights: np.ndarray

    def length(self, n: np.ndarray) -> np.ndarray:
        """How long documents of n terms are, in hundredths of the mean, nine tenths of it counted."""
        return 10 + (90 * n * self.docs) // self.terms

    def scores(self, times: np.ndarray, n: int, held: list[np.ndarray]) -> list[int]:
        """Exact scores of a document in which the terms occur so many times, for items with these terms."""
        parts = self.weights * ((1_000_000_000 * times) // (1000 * times + 8 * self.length(n)))
        return [int(parts[terms].sum()) for terms in held]


def index(docs: DataFrame, items: Items) -> DataFrame:
    """The signatures of ``docs`` (doc_id, text), and how many documents hold each of the items' terms.

    Rows have either width, doc_ids, sizes (numbers of terms) and slices, or term
    and docs.  Texts without terms are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        docs_with = np.zeros(len(asked.terms), np.int64)
        waiting: dict[int, list[tuple]] = {}

        def sliced(width: int) -> pa.RecordBatch:
            ids, sizes, terms, classes, owner = zip(*waiting.pop(width), strict=True)
            owner = np.repeat(np.arange(len(ids)), [len(x) for x in terms])
            bits = np.zeros((width, -(-len(ids) // 8) * 8), bool)
            bits[places(np.concatenate(terms), np.concatenate(classes), width), owner[:, None]] = True
            row = {"width": width, "doc_ids": np.array(ids).tobytes(), "sizes": np.array(sizes).tobytes(), "slices": np.packbits(bits, axis=1).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in chunks(batches, "text"):
            texts = Terms.of(batch.column("text"), lower=True)
            hashes, owner = texts.found
            _, first, times = np.unique(mix(hashes ^ mix(owner.astype(_U))), return_index=True, return_counts=True)
            order = np.argsort(owner[first], kind="stable")
            first, times = first[order], times[order]
            hashes, owner = hashes[first], owner[first]
            number = asked.numbers.get(hashes)
            docs_with += np.bincount(number[number >= 0], minlength=len(docs_with))
            classes = np.searchsorted(CLASSES, times, "right") - 1
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            sizes, ids = np.diff(texts.word_offsets), batch.column("doc_id").to_numpy()
            for i in np.flatnonzero(sizes).tolist():
                own = slice(ends[i], ends[i + 1])
                width = max(64, 1 << int(BITS_FOR_TERM * (ends[i + 1] - ends[i]) - 1).bit_length())
                together = waiting.setdefault(width, [])
                together.append((ids[i], sizes[i], hashes[own], classes[own], i))
                if len(together) >= max(8, min(DOCS_TOGETHER, 8 * BYTES_TOGETHER // width)):
                    yield sliced(width)
        for width in list(waiting):
            yield sliced(width)
        held = np.flatnonzero(docs_with)
        yield pa.RecordBatch.from_pylist([{"term": t, "docs": n} for t, n in zip(held.tolist(), docs_with[held].tolist(), strict=True)], schema)

    schema = pa.schema({"width": pa.int64(), "doc_ids": pa.binary(), "sizes": pa.binary(), "slices": pa.binary(), "term": pa.int64(), "docs": pa.int64()})
    rows = docs.mapInArrow(indexed, "width long, doc_ids binary, sizes binary, slices binary, term long, docs long")
    return stored(rows, "search-index")


def measure(signatures: DataFrame, items: Items) -> Scale:
    """Sum what the tasks counted."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.frombuffer(x, np.int64) for x in batch.column("sizes").to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [len(x) for x in sizes], "terms": [int(x.sum()) for x in sizes]})

    total = signatures.where("width is not null").select("sizes").mapInArrow(summed, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    docs, terms = total[0] or 0, total[1] or 0
    weights = np.zeros(len(items.terms), np.int64)
    for term, held in signatures.where("term is not null").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * held + 1)))
    return Scale(docs, terms, weights)


class Bounds:
    """Upper bounds for the scores of whole groups of signatures."""

    def __init__(self, items: Items, scale: Scale):
        self.scale, self.terms, self.held = scale, items.terms, items.held
        self.weights = (scale.weights * ROUNDING).astype(np.float32)

    def of(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """The doc_ids of an index row, and a bound for each item (down) and document (across)."""
        ids, sizes = (np.frombuffer(row[name], np.int64) for name in ("doc_ids", "sizes"))
        slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
        length = self.scale.length(sizes)
        parts = np.zeros((len(self.terms), len(ids)), np.float32)
        for i, most in enumerate([*(CLASSES[1:] - 1), math.inf]):
            at = places(self.terms, np.full(len(self.terms), i), row["width"])
            held = reduce(np.bitwise_and, (slices[at[:, j]] for j in range(BITS_SET)))
            some = np.flatnonzero(held.any(axis=1))
            part = 1_000_000_000 / (1000 + 8 * length / most)
            parts[some] += np.unpackbits(held[some], axis=1, count=len(ids)) * part.astype(np.float32)
        bounds = np.zeros((len(self.held), len(ids)), np.float32)
        for i, terms in enumerate(self.held):
            np.matmul(self.weights[terms], parts[terms], out=bounds[i])
        return ids, bounds


def candidates(signatures: DataFrame, items: Items, scale: Scale, least: np.ndarray | None = None, most: int = 0) -> DataFrame:
    """Pairs (item, doc_id) worth scoring: all with bounds from ``least`` on, or without it the ``most`` highest of each task.

    Also returns the bound.  No document with a score of 0 is needed, so bounds below 1 don't count.
    """
    shared = signatures.sparkSession.sparkContext.broadcast((items, scale))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(*shared.value)
        top = [np.zeros((len(bounds.held), 0), kind) for kind in (np.int64, np.float32)]
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, found = bounds.of(row)
            if least is not None:
                item, at = np.nonzero(found >= np.maximum(least, 1)[:, None])
                yield _pairs(item, ids[at], found[item, at])
                continue
            top = [np.concatenate(x, axis=1) for x in zip(top, (np.broadcast_to(ids, found.shape), found), strict=True)]
            if top[1].shape[1] > most:
                keep = np.argpartition(top[1], -most, axis=1)[:, -most:]
                top = [np.take_along_axis(x, keep, 1) for x in top]
        if least is None:
            item, at = np.nonzero(top[1] >= 1)
            yield _pairs(item, top[0][item, at], top[1][item, at])

    rows = signatures.where("width is not null").select("width", "doc_ids", "sizes", "slices")
    return rows.mapInArrow(chosen, "item int, doc_id long, bound double")


def _pairs(item: np.ndarray, ids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids), pa.array(bound, pa.float64())], ["item", "doc_id", "bound"])


def scored(docs: DataFrame, pairs: DataFrame, items: Items, scale: Scale) -> DataFrame:
    """The exact score (item, doc_id, score) of each of the ``pairs`` (item, doc_id), from the texts."""
    shared = docs.sparkSession.sparkContext.broadcast((items, scale))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = shared.value
        for batch in chunks(batches, "text"):
            texts = Terms.of(batch.column("text"), lower=True)
            number, ends = asked.numbers.get(texts.found[0]), texts.word_offsets
            rows = []
            for i, wanted in enumerate(batch.column("items").to_pylist()):
                own = number[ends[i] : ends[i + 1]]
                times = np.bincount(own[own >= 0], minlength=len(asked.terms))
                rows.append(known.scores(times, ends[i + 1] - ends[i], [asked.held[j] for j in wanted]))
            wanted = batch.column("items")
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows])))
            yield pa.RecordBatch.from_arrays([wanted.flatten(), ids, pa.array([s for r in rows for s in r], pa.int64())], ["item", "doc_id", "score"])

    wanted = stored(pairs.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("item").alias("items")), "search-candidates")
    rows = docs.join(wanted, F.col("doc_id") == F.col("of")).select("doc_id", "text", "items")
    return rows.mapInArrow(exact, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, the highest first and equal
    scores by doc_id.  Scores of 0 don't count, so an item can have fewer results
    or none.  A term adds the more, the fewer documents hold it, the more often it
    occurs and the shorter the document.  A-Z equal a-z.

    Null texts have no terms.  Items with one id are one item with the terms of
    all.  Repeated documents are ranked each for itself; documents without a
    doc_id take no part.  Further columns don't matter.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.select("item_id").distinct().count() // ITEMS_AT_ONCE))
    own = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, Items.of(items.where(own == i).toArrow()), best) for i in range(passes)]
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, items: Items, best: int) -> DataFrame:
    signatures = index(docs, items)
    scale = measure(signatures, items)
    first = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    likely = candidates(signatures, items, scale, most=TRIED * best)
    likely = likely.withColumn("place", F.row_number().over(first)).where(F.col("place") <= TRIED * best)
    least = np.zeros(len(items.held), np.float32)
    tried = scored(docs, likely, items, scale).groupBy("item").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    for item, scores in tried.collect():
        least[item] = scores[best - 1] if len(scores) >= best else 0
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (
        scored(docs, candidates(signatures, items, scale, least), items, scale)
        .where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    )
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids.to_pylist())), "number int, item_id long")
    return ranked.join(names, F.col("item") == F.col("number")).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, which shows where its text has leaked."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
