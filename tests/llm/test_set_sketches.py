"""SetSketches: mergeable, close to the true similarity, and groups equal to those of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import set_sketches as k
from tidemark.llm.shingles import sets_of


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    out: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "one two three four", "word " * 40_000]
    passage = words(1, 60)
    for i in range(60):
        base = words(i % 12, 80 + 40 * (i % 3))
        for j in range(i % 7):
            base[(13 * j + i) % len(base)] = f"new{i}x{j}"
        out.append(" ".join(base))
        out.append(" ".join(passage + words(100 + i, 25)))  # much in common, yet not enough
    return out + [out[10], out[11].upper()]


def test_sketches_merge_and_estimate():
    a, b = words(5, 900), words(6, 900)
    parts = [" ".join(a[:600]), " ".join(a[597:]), " ".join(a), " ".join(a[:800] + b[:100])]
    sets = sets_of(pa.array(parts), k.DOCUMENTS)
    found = k.registers(sets)
    assert (k.merged(found[:1], found[1:2]) == found[2:3]).all()
    x, y = shingles(parts[2]), shingles(parts[3])
    estimate = k.estimates(found[2:3], found[3:4], np.array([len(x)]), np.array([len(y)]))[0]
    assert abs(estimate - len(x & y) / len(x | y)) < 0.08


def test_groups_equal_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[20:22], "doc_id long, text string, fp string").repartition(5)
    found = k.sketched_groups(docs).collect()
    assert len(found) == len(rows) + 2
    assert {tuple(r) for r in found} == {(i, len(sets[i]), g, g == i) for i, g in enumerate(group)}
    assert len(set(group)) < len(group) - 20


def test_versions_just_too_different_do_not_all_meet(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]  # made up for this test, as are its versions

    def version(text: list[str], edits: int) -> list[str]:
        out = list(text)
        for at in rng.sample(range(len(text)), edits):
            out[at] = f"new{rng.random()}"
        return out

    texts = [base] + [version(base, 2) for _ in range(100)]
    apart = [version(base, 6) for _ in range(100)]
    bridge = apart[0][:75] + base[75:]  # similar to the text and to a version that is not
    texts += apart + [bridge, version(apart[1], 1), base[:-25], version(base[:-25], 1), base[:-45]]
    sets = [shingles(" ".join(t)) for t in texts]
    links = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 80 * len(a | b)]
    group, before = list(range(len(sets))), None
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])

    compared, likely = [], k.likely
    monkeypatch.setattr(k, "likely", lambda pairs, *more: compared.append(pairs.count()) or likely(pairs, *more))
    found = k.sketched_groups(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert group[101] == 0 and len(set(group)) > 50
    assert sum(compared) < 10 * len(texts), compared


def test_empty_table(spark):
    assert k.sketched_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
