"""Quality rules applied as a cascade: a text meets the rules one by one until one rejects it.

Which texts pass doesn't depend on the order of the rules, but the work does.
So every rule first runs on a sample of the texts, which shows how long it takes
and how many texts it rejects, and the rules with the most rejections for their
time go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import measures as m
from tidemark.llm.tables import prepare, read
from tidemark.llm.text import Texts, chunks

#: Texts on which the rules' cost and selectivity are estimated.
SAMPLE_TEXTS = 4000


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` is at most ``most`` times ``of``, another measure."""

    name: str
    measure: Callable[[Texts], np.ndarray]
    most: float
    of: Callable[[Texts], np.ndarray]

    def passes(self, texts: Texts) -> np.ndarray:
        return self.measure(texts) <= self.most * self.of(texts)


#: Limits that prose of any length keeps and that symbol runs, shouting, lists
#: of data and boilerplate break.
RULES = (
    Rule("symbols", m.n_symbols, 0.1, m.n_words),
    Rule("capitals", m.n_capitals, 0.3, m.word_chars),
    Rule("exclamations", m.n_exclamations, 0.2, m.n_words),
    Rule("digits", m.n_digits, 0.3, m.word_chars),
    Rule("long words", m.word_chars, 12, m.n_words),
    Rule("repeated lines", m.n_dup_lines, 0.5, m.n_lines),
    Rule("few different words", lambda t: m.n_words(t) ** 0.5, 3, m.n_distinct_words),
)

BASE = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
MIN_WORDS = 50
MOST_REPEATED = 0.5


def estimate_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE_TEXTS) -> list[Rule]:
    """Order ``rules`` by rejected texts per second, measured on about ``sample`` texts.

    Rules that reject nothing in the sample go last, the quick ones first.  An
    empty table leaves the order as it is.
    """
    rows = docs.count()
    if not rows:
        return list(rules)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for i, rule in enumerate(rules):
                texts = Texts.of(batch.column("text"))
                began = time.perf_counter()
                rejected = int((~rule.passes(texts)).sum())
                spent = time.perf_counter() - began
                yield pa.RecordBatch.from_pydict({"rule": [i], "seconds": [spent], "rejected": [rejected]})

    found = (
        docs.select("text").sample(min(1.0, sample / rows), seed=7)
        .mapInArrow(measured, "rule long, seconds double, rejected long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {r.rule: (r.rejected / max(r.seconds, 1e-9), -r.seconds) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: gain.get(i, (0, 0)), reverse=True)]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text): its base measures and whether it is kept.

    Returns doc_id; n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (see ``measures``); base_failed, true for texts of fewer than
    50 words or with over half of their words in repeated three-word windows;
    kept, true if the base holds and every rule passes; and failed_rule, the
    first rule in the cascade that rejected the text, else null.

    The rules stop once all texts that a task holds at a time are rejected, and
    those rejected are set aside whenever they are half of what the next rule
    would read.  Null and empty texts
    have no words, so they fail the base.  Each row is judged for itself:
    repeated rows and null ids stay as they are, and further columns don't
    matter.
    """
    prepare(docs.sparkSession)
    ordered = estimate_order(docs, rules, sample)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts.of(batch.column("text"))
            base = {f.__name__: f(texts).astype(np.int64) for f in BASE}
            failed = (base["n_words"] < MIN_WORDS) | (base["n_repeat_words"] > MOST_REPEATED * base["n_words"])
            left, verdict = np.flatnonzero(~failed), np.full(batch.num_rows, -1)
            read = np.arange(len(texts))
            for i, rule in enumerate(ordered):
                if not len(left):
                    break
                if 2 * len(left) <= len(read):  # reading words again costs more than judging a few texts in vain
                    texts, read = Texts.of(batch.column("text").take(pa.array(left))), left
                ok = rule.passes(texts)[np.searchsorted(read, left)]
                verdict[left[~ok]] = i
                left = left[ok]
            kept = np.zeros(batch.num_rows, bool)
            kept[left] = True
            names = pa.array([rule.name for rule in ordered], pa.string())
            reason = names.take(pa.array(verdict, mask=verdict < 0))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), **base, "base_failed": failed, "kept": kept, "failed_rule": reason}
            )

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, failed_rule string"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, schema)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return apply_rules(read(spark, root, "documents"))
