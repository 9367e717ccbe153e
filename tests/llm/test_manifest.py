"""The Merkle manifest against a plain recomputation, with single rows, several levels, nulls and repeats."""

from __future__ import annotations

import hashlib

import pytest

from tidemark.llm.manifest import FAN_OUT, audit

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, digest string, pos int"
VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of digests, and for each the digests before and after it on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + FAN_OUT, len(nodes))) for i in range(0, len(nodes), FAN_OUT)]
        for run in runs:
            for i in run:
                for own in owners[i]:
                    paths[own].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        owners = [[own for i in run for own in owners[i]] for run in runs]
        nodes = [h(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    out = []
    for i in range(700):
        lang = {0: None, 1: "de"}.get(i % 40, "en") if i else "zh"  # one row in zh, and groups of several depths
        text = None if i % 50 == 3 else "" if i % 50 == 4 else f"Tëxt {i} " * (i % 7 + 1)
        received = text if i % 3 or text is None else text.lower()
        out.append((i * 7919 % 1009, f"s{i % 3}" if i % 5 else None, lang, i if i % 11 else None, text, received, "clash", i))
    return out + [out[5], out[5], (None, None, "en", None, "no id", "other", "clash", 0)]


def test_audit_equals_plain_tree(spark, rows):
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), leaf(*row[:4], row[5])))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    tops = {g: tree([x[2] for x in sorted(groups[g])]) for g in order}
    root, across = tree([tops[g][0] for g in order])
    expected = []
    for g, rest in zip(order, across, strict=True):
        for (held, doc_id, own, arrived), path in zip(sorted(groups[g]), tops[g][1], strict=True):
            node = arrived
            for before, after in path + rest:
                node = h(before, node, after)
            proof = h(*(x for level in path + rest for x in level))
            expected.append((doc_id if held else None, own, tops[g][0], root, proof, node, node == root))
    found = audit(spark.createDataFrame(rows, SCHEMA).repartition(7), VALUES, "received")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert {own == arrived for x in groups.values() for *_, own, arrived in x} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_rows(spark, rows, count):
    found = audit(spark.createDataFrame(rows[1 : 1 + count], SCHEMA), VALUES, "received").collect()
    assert len(found) == count and all(r.verified for r in found)
    if count == 1:
        assert found[0].root == found[0].leaf and found[0].proof_sha256 == h("")
