"""Regular texts that simple hashes confuse stay apart in every operator that hashes text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, line_dedup, near_duplicates, quality_rules
from tidemark.llm.text import Texts


@pytest.fixture(scope="module")
def swapped() -> tuple[str, str]:
    """A text that keeps appending its own swap of a and b, and the swapped text."""
    one, other = "a", "b"
    while len(one) < 1024:
        one, other = one + other, other + one
    return one, other


def test_hash_depends_on_bytes_only(swapped):
    one, other = swapped
    texts = Texts.of(pa.array([one, other, "x" + one, "", None, "ab\0", "ab"]))
    starts = texts.offsets[:-1].copy()
    starts[2] += 1
    a, b, again, empty, null, zero, short = texts.hashes(starts, texts.offsets[1:]).tolist()
    assert a == again and empty == null
    assert len({a, b, empty, zero, short}) == 5


def test_operators_keep_swapped_texts_apart(spark, swapped):
    docs = spark.createDataFrame([(0, swapped[0]), (1, swapped[1]), (2, "\n".join(swapped))], "doc_id long, text string")
    ids = byte_bpe.encode(docs, byte_bpe.default_ranks_path())
    texts = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(ids, byte_bpe.default_ranks_path()).collect()}
    assert texts == {r.doc_id: r.text for r in docs.collect()}
    lines = docs.where("doc_id < 2").withColumn("text", F.concat(F.lit("one line with "), "text", F.lit(" inside")))
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id < 2"))
    assert {r.component_id for r in groups.collect()} == {0, 1}
    kept = line_dedup.remove_repeated_lines(lines).collect()
    assert all(r.text for r in kept)
    assert {r.doc_id: r.n_dup_lines for r in quality_rules.apply_rules(docs).collect()} == {0: 0, 1: 0, 2: 0}
