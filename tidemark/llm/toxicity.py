"""Score texts for toxicity by their nearest labelled examples.

Texts are TF-IDF vectors over short byte strings that tell the labels apart in
the examples, so insults count whatever their endings or language.  The examples
lie in an inverted index cut into blocks.  The highest weight of each term in a
block bounds the cosine of all examples there, so most blocks are never opened
and the nearest examples found are still exact.  They vote by distance, and the
score comes with them as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Lookup, mix, ranges
from tidemark.llm.labels import held_out, training_labels
from tidemark.llm.tables import prepare, read, stored
from tidemark.llm.text import Texts, chunks

#: Labelled documents to learn from, and terms chosen from them, at most.
EXAMPLES = 12_000
TERMS = 1500
#: Terms are byte strings of this length, with A-Z in lower case.
LENGTH = 5
NEIGHBOURS = 15
BLOCK = 64
TOXIC = 0.3
#: Combinations of terms a task remembers the neighbours of.
REMEMBERED = 20_000

_U = np.uint64


def terms_at(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The byte strings that start in each text, as numbers, and the text of each."""
    n = len(texts.data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    codes = np.zeros(n, _U)
    for i in range(LENGTH):
        codes = codes << _U(8) | texts.data[i : i + n]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    inside = owner[:n] == owner[LENGTH - 1 :]
    return codes[inside], owner[:n][inside]


def choose_terms(examples: DataFrame, most: int = TERMS) -> np.ndarray:
    """The terms that are most significantly more frequent under one label than under the other.

    Terms of a single example don't count.  Only the sums over all tasks tell
    which these are, so the choice doesn't depend on how the examples are split.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {0: [], 1: []}
        for batch in chunks(batches, "text"):
            codes, owner = terms_at(Texts.of(batch.column("text"), lower=True))
            labels = batch.column("label").to_numpy()
            keys = np.unique(mix(codes + owner.astype(_U) * _U(0x9E3779B97F4A7C15)), return_index=True)[1]
            for label in held:
                own = codes[keys][labels[owner[keys]] == label]
                held[label].append(own)
        for label, parts in held.items():
            if parts:
                codes, texts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"term": codes.view(np.int64), "label": np.full(len(codes), label), "texts": texts})

    total = {r.label: r["count"] for r in examples.groupBy(F.col("label").cast("int").alias("label")).count().collect()}
    if len(total) < 2:
        return np.zeros(0, _U)
    share = {x: F.coalesce(F.sum(F.when(F.col("label") == x, F.col("texts"))), F.lit(0)) / total[x] for x in total}
    spread = 1 / total[0] + 1 / total[1]
    found = (
        examples.select("text", "label").mapInArrow(counted, "term long, label long, texts long")
        .groupBy("term").agg(share[0].alias("without"), share[1].alias("with"), (F.sum("texts") / sum(total.values())).alias("p"), F.sum("texts").alias("texts"))
        .where("texts > 1")
        .withColumn("z", F.abs(F.col("with") - F.col("without")) / F.sqrt(F.col("p") * (1.0001 - F.col("p")) * spread))
        .where("z > 5").orderBy(F.desc("z"), "term").limit(most).select("term").toArrow()
    )
    return np.sort(found["term"].to_numpy().view(_U))


class Terms:
    """Finds chosen terms in texts."""

    def __init__(self, codes: np.ndarray):
        self.numbers = Lookup(-1)
        self.numbers.add(codes + _U(1), np.arange(len(codes), dtype=np.int32))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _U(0x9E3779B97F4A7C15)) >> _U(44)

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and frequency of every term that occurs, by text."""
        codes, owner = terms_at(texts)
        near = np.flatnonzero(self.maybe[self._slot(codes)])
        number = self.numbers.get(codes[near] + _U(1)).astype(np.int64)
        keys, times = np.unique(owner[near][number >= 0] << 32 | number[number >= 0], return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times


def text_frequencies(docs: DataFrame, codes: np.ndarray) -> np.ndarray:
    """In how many of all texts each term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, total = Terms(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in chunks(batches, "text"):
            total += np.bincount(terms.counts(Texts.of(batch.column("text"), lower=True))[1], minlength=len(total))
        yield pa.RecordBatch.from_pydict({"number": np.arange(len(total)), "texts": total})

    found = docs.select("text").mapInArrow(counted, "number long, texts long").groupBy("number").agg(F.sum("texts").alias("texts")).toArrow()
    out = np.zeros(len(codes), np.int64)
    out[found["number"].to_numpy()] = found["texts"].to_numpy()
    return out


def weigh(owner: np.ndarray, term: np.ndarray, times: np.ndarray, idf: np.ndarray, texts: int) -> np.ndarray:
    """TF-IDF weights of the terms of each text, scaled to length one."""
    weights = (1 + np.log(times)) * idf[term]
    return weights / np.sqrt(np.bincount(owner, weights**2, texts))[owner]


@dataclass
class BlockIndex:
    """Labelled examples by term: postings in blocks of examples, with each block's highest weight."""

    codes: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray  # of the postings of a term in a block, by term and block
    example: np.ndarray
    weight: np.ndarray
    highest: np.ndarray
    prior: float

    @classmethod
    def build(cls, codes, idf, ids, labels, owner, term, times) -> BlockIndex:
        """Index examples from their term counts; those without terms only make the prior."""
        weights = weigh(owner, term, times, idf, len(ids))
        bare = np.bincount(owner, minlength=len(ids)) == 0
        prior = (labels[bare].sum() + 0.5) / (bare.sum() + 1) if bare.any() or not len(ids) else labels.mean()
        # Examples with the same leading term lie together, so that blocks differ in their terms.
        leading = np.zeros(len(ids), np.int64)
        order = np.argsort(weights, kind="stable")
        leading[owner[order]] = term[order]
        place = np.empty(len(ids), np.int64)
        place[np.lexsort((ids, leading, bare))] = np.arange(len(ids))
        blocks = max(1, -(-int((~bare).sum()) // BLOCK))
        key = term * blocks + place[owner] // BLOCK
        order = np.lexsort((place[owner], key))
        starts = np.searchsorted(key[order], np.arange(len(codes) * blocks + 1))
        highest = np.zeros(len(codes) * blocks)
        np.maximum.at(highest, key, weights)
        by_place = np.argsort(place)
        return cls(codes, idf, ids[by_place], labels[by_place], starts, place[owner][order], weights[order], highest.reshape(len(codes), blocks), float(prior))

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosines above 0, and these; of equal ones any.

        A block can't improve on what is found if no cosine in it can exceed the
        lowest of that.
        """
        bounds = weight @ self.highest[term]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] <= cosines[-1] + 1e-12:
                break
            cell = term * self.highest.shape[1] + block
            count = self.starts[cell + 1] - self.starts[cell]
            at = ranges(self.starts[cell], count)
            scores = np.bincount(self.example[at] - block * BLOCK, self.weight[at] * np.repeat(weight, count), BLOCK)
            met = np.flatnonzero(scores)
            best, cosines = np.concatenate((best, met + block * BLOCK)), np.concatenate((cosines, scores[met]))
            order = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[order], cosines[order]
        return best, np.minimum(cosines, 1)

    def score(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """The share of label 1 among the examples, each weighing one over its distance."""
        votes = 1 / (1.05 - cosines)
        return float((votes @ self.labels[best] + self.prior) / (votes.sum() + 1))


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> BlockIndex:
    """Index up to about ``examples`` labelled documents; term statistics cover all of ``docs``."""
    chosen = docs.select("doc_id", "text").join(training_labels(labels, "toxic", examples), "doc_id")
    chosen = stored(chosen.select(F.col("doc_id").cast("long"), "text", "label").coalesce(8), "toxicity-examples")
    codes = choose_terms(chosen)
    texts = docs.count()
    idf = np.log((1 + texts) / (1 + text_frequencies(docs, codes))) + 1
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(shared.value)
        for batch in chunks(batches, "text"):
            owner, term, times = terms.counts(Texts.of(batch.column("text"), lower=True))
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], ["doc_id", "label", "term", "times"])

    found = chosen.mapInArrow(counted, "doc_id long, label double, term array<long>, times array<long>").orderBy("doc_id").toArrow()
    owner = np.repeat(np.arange(len(found)), pc.list_value_length(found["term"]).to_numpy())
    term, times = (pc.list_flatten(found[name]).to_numpy() for name in ("term", "times"))
    return BlockIndex.build(codes, idf, found["doc_id"].to_numpy(), found["label"].to_numpy(), owner, term, times)


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by labelled examples from ``labels`` (doc_id, toxic).

    Returns doc_id; held_out, true where labels are never learnt from; score, from
    0 to 1 and higher for likelier toxic texts; predicted, 1 from a score of 0.3
    on; and evidence, the nearest examples (doc_id, cosine, toxic).

    A text without any chosen term, be it null, empty or clean, has no evidence
    and scores the share of toxic examples among those without terms.  Without
    labels of both kinds all texts do.  Repeated rows score alike.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, examples))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        terms, known = Terms(index.codes), {}
        for batch in chunks(batches, "text"):
            if len(known) > REMEMBERED:
                known.clear()
            owner, term, times = terms.counts(Texts.of(batch.column("text"), lower=True))
            weight = weigh(owner, term, times, index.idf, batch.num_rows)
            scores, evidence = np.full(batch.num_rows, index.prior), [[] for _ in range(batch.num_rows)]
            rows, first = np.unique(owner, return_index=True)
            for row, a, b in zip(rows.tolist(), first.tolist(), np.append(first, len(owner))[1:].tolist(), strict=True):
                # Many texts have the same few terms, and then the same neighbours.
                key = term[a:b].tobytes() + times[a:b].tobytes()
                if key not in known:
                    best, cosines = index.nearest(term[a:b], weight[a:b])
                    columns = (index.ids[best], cosines, index.labels[best].astype(int))
                    found = [dict(zip(("doc_id", "cosine", "toxic"), x, strict=True)) for x in zip(*(c.tolist() for c in columns), strict=True)]
                    known[key] = index.score(best, cosines), found
                scores[row], evidence[row] = known[key]
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(evidence, kind)], ["doc_id", "score", "evidence"])

    schema = "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
