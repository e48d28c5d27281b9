"""Membership proofs against a tree that is hashed level by level. All rows are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest

from moodflow.llm import merkle_log as ml


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and for each the siblings passed on the way up."""
    passed, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // 8 * 8
            passed[i] += [nodes[j] for j in range(run, min(run + 8, len(nodes))) if j != k]
        nodes, at = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], passed


def plain(rows):
    """id -> (leaf, subroot, root, siblings) for rows of (id, lang, text)."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*r) for r in sorted(groups[g])]) for g in names}
    root, upper = climb([trees[g][0] for g in names])
    return {r[0]: (leaf(*r), trees[g][0], root, "".join([*low, *high])) for g, high in zip(names, upper)
            for r, low in zip(sorted(groups[g]), trees[g][1])}


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 73, 513, 700])
def test_places_follow_the_log(leaves):
    levels = ml.levels_above([f"{i:064}" for i in range(leaves)], ml.height(leaves))
    order = [(level, number) for level, number, _ in ml.in_log_order(levels)]
    assert len(order) == sum(map(len, levels)) and len(levels[-1]) == 1
    assert [ml.place(level, number, leaves) for level, number in order] == list(range(len(order)))


@pytest.mark.parametrize("tall", [4, 1, 2])
def test_equal_to_a_plain_tree(spark, monkeypatch, tall):
    # Low builders make several of them stand above each other on few rows.
    monkeypatch.setattr(ml, "TALL", tall)
    monkeypatch.setattr(ml, "BLOCK", 8 ** tall)
    sizes = {None: 1, "": 2, "de": 8, "en": 9, "fr": 137, "é": 64, "z": 65, "ü": 3, "x": 1, "y": 7}
    rows = [(f"{lang}{i:03}", lang, None if i % 9 == 4 else f"Zoë {i}" * (i % 4)) for lang, n in sizes.items() for i in range(n)]
    rows.append(("long", "de", "word " * 50_000))
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id string, lang string, text string, tree int, number string")
    want = plain(rows)
    found = ml.merkle_proofs(docs.repartition(5), ["doc_id", "lang", "text"], keep=["number"])
    got = found.select("id", "leaf", "subroot", "root", ml.proof_text("path"), ml.fold("leaf", "path").alias("again"),
                       ml.fold(ml.F.sha2(ml.F.lit("other"), 256), "path").alias("other"), "number").collect()
    assert {r["id"]: tuple(r)[1:5] for r in got} == want and len(got) == len(rows)
    assert all(r["again"] == r["root"] != r["other"] and r["number"] == "n" for r in got)


def test_repeated_rows_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, None)], "doc_id long, lang string, text string")
    rows = ml.merkle_proofs(docs, ["text"]).withColumn("again", ml.fold("leaf", "path")).collect()
    nodes = sorted([leaf("a"), leaf("a"), leaf(None)])
    assert sorted(r["leaf"] for r in rows) == nodes and {r["root"] for r in rows} == {h(*nodes)} == {r["again"] for r in rows}
    lone = ml.merkle_proofs(docs.limit(1), ["text"]).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["path"] == []
    assert ml.merkle_proofs(docs.limit(0), ["text"]).count() == 0
