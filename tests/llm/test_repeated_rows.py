"""Rows that repeat a doc_id, and the plan of the source mix."""

from __future__ import annotations

import collections

import pyarrow as pa

from tidemark.llm import line_dedup, mixing, near_duplicates, quality_rules
from tidemark.llm.text import Texts

SCHEMA = "doc_id long, text string, source string, copies int, version string"
LINE = "one line of {} that stands nowhere else in these texts"


def test_texts_with_one_id_keep_their_own_lines(spark):
    repeated, own = LINE.format("prose"), LINE.format("verse and much besides it")
    rows = [(1, repeated), (2, f"short\n{repeated}"), (2, f"short\n{own}"), (None, repeated + " indeed")]
    docs = spark.createDataFrame([(i, t, "s", 1, "v") for i, t in rows], SCHEMA)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert sorted(r.text for r in got.where("doc_id = 2").collect()) == ["short", f"short\n{own}"]


def test_one_of_equal_rows_stays(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"x{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text), (3, other), (3, other), (4, None), (4, None), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, "s", 1, "v") for i, t in rows], SCHEMA)
    got = near_duplicates.keep_one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 5, 6]


def test_mix_takes_rows_as_often_as_it_says_without_moving_texts(spark):
    rows = [(i, "word " * (i % 9), f"s{i % 3}" if i % 4 else None, 7, "v") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.copies for r in mixing.mix_sources(docs).where("copies > 0").collect()}
    assert collections.Counter(r.doc_id for r in mixed.collect()) == want
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_cascade_keeps_what_passes_every_rule(spark):
    """Invented texts of which most break one rule or another."""
    prose = " ".join(a + b + "o" for a in "bdfgklmn" for b in "aeiouyrt")
    texts = [prose + tail * (i % 5 * 20) for i in range(60) for tail in (" #", " !", " 12345678", " AAAAAAAA", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        one = Texts.of(pa.array([text]))
        assert got[i].kept == (not got[i].base_failed and all(rule.passes(one)[0] for rule in quality_rules.RULES))
    assert {True, False} == {r.kept for r in got.values()}
