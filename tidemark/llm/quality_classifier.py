"""Tell good text from junk with a small set of weighted rules over text statistics.

Decision trees propose the rules: each path from a root to a node is a
conjunction of limits on statistics.  A logistic regression with an L1 penalty
then weighs the rules and drops most.  What is left compiles into one column
expression, so scoring needs no model at run time and can be read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.labels import held_out, training_labels
from tidemark.llm.measures import MEASURES
from tidemark.llm.tables import prepare, read, stored
from tidemark.llm.text import Texts, chunks

#: Labelled documents the rules are learnt from, at most.
TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.0005
GOOD = 0.7


#: What the rules look at: a measure of the text, or the share of one in another.
STATISTICS: dict[str, tuple[str, ...]] = {
    "words": ("n_words",),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "different_words": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "closed_lines": ("n_closed_lines", "n_lines"),
}


def statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> tuple[DataFrame, dict[str, Column]]:
    """Measure the column text of ``docs``.

    Returns the columns ``keep`` with the measures beside them, and the
    STATISTICS as expressions over these.  Of a text without words all are 0.
    """
    prepare(docs.sparkSession)
    prefix = "measure_"
    while any(name.lower().startswith(prefix) for name in docs.columns):
        prefix += "_"

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts.of(batch.column("text"))
            found = {prefix + name: pa.array(measure(texts), pa.int64()) for name, measure in MEASURES.items()}
            yield pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in keep}, **found})

    schema = StructType([docs.schema[name] for name in keep] + [StructField(prefix + name, LongType()) for name in MEASURES])
    share = {
        name: F.coalesce(F.try_divide(*(F.col(prefix + x).cast("double") for x in parts)), F.lit(0.0))
        if len(parts) == 2 else F.col(prefix + parts[0]).cast("double")
        for name, parts in STATISTICS.items()
    }
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measured, schema), share


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules, each a tuple of limits like ``("words", "<=", 12.5)``, with weights in log odds."""

    base: float
    rules: tuple[tuple[float, tuple[tuple[str, str, float], ...]], ...] = ()

    def score(self, of: dict[str, Column]) -> Column:
        """The probability of label 1 as an expression over the statistics ``of`` a text."""
        odds = reduce(lambda sum_, rule: sum_ + F.when(holds(rule[1], of), rule[0]).otherwise(0.0), self.rules, F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def holds(rule: Sequence[tuple[str, str, float]], of: dict[str, Column]) -> Column:
    """Whether all limits of a rule hold for the statistics ``of`` a text."""
    return reduce(Column.__and__, [of[name] <= at if sign == "<=" else of[name] > at for name, sign, at in rule])


def tree_paths(description: str, names: Sequence[str]) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path from a root to a node, from the description that Spark gives of its trees."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    found = {}
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif limit := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(limit[1])
            path = [x for x in path if x[0] < indent] + [(indent, (names[int(limit[2])], limit[3], float(limit[4])))]
            found[tuple(sorted({x for _, x in path}))] = None
    return list(found)


def learn_rules(examples: DataFrame) -> RuleEnsemble:
    """Learn the ensemble from ``examples`` (the statistics and label, 0 or 1).

    With one label only, or no examples, there are no rules and the score is the
    share of label 1 (one half without examples).
    """
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
        return RuleEnsemble(math.log(share / (1 - share)))
    names = list(STATISTICS)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples).select("features", "label")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=5).fit(vectors)
    rules = tree_paths(forest.toDebugString, names)
    if not rules:
        share = counts[1.0] / sum(counts.values())
        return RuleEnsemble(math.log(share / (1 - share)))
    of = {name: F.col(name) for name in names}
    fired = examples.select("label", *(holds(rule, of).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    inputs = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(inputs.select("features", "label"))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(float(lasso.intercept), tuple((w, r) for w, r in zip(weights, rules, strict=True) if w))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by rules learnt from ``labels`` (doc_id, quality).

    Returns doc_id, held_out (true where labels are never learnt from), score
    (the probability that the text is good) and predicted, 1 if that is at least
    0.7.  A text's score depends on nothing but the text: null and empty texts get
    what the rules say of a text without words, repeated rows score alike, and
    further columns don't matter.  Labels that are null are ignored.
    """
    measured, of = statistics(docs)
    measured = stored(measured, "quality-statistics")
    score = _learn(measured, of, labels, training_rows).score(of)
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text ``score_quality`` predicts to be good, with all their columns."""
    rules = _learn(*statistics(docs), labels, training_rows)
    measured, of = statistics(docs, docs.columns)
    return measured.where(rules.score(of) >= GOOD).select(*docs.columns)


def _learn(measured: DataFrame, of: dict[str, Column], labels: DataFrame, rows: int) -> RuleEnsemble:
    chosen = measured.join(training_labels(labels, "quality", rows), "doc_id")
    examples = chosen.select("label", *(column.alias(name) for name, column in of.items()))
    return learn_rules(stored(examples.coalesce(4), "quality-examples"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
