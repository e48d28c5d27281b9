"""Proofs that a row belongs to a dataset: hash trees kept as append logs in postorder.

A tree hashes runs of ``ARITY`` neighbouring nodes to the nodes of the next level until one
is left. Its log lists the nodes in the order in which they are complete: children before
their parent. The size of a subtree follows from its number of leaves alone, so the place of
any node in the log is a formula, and proofs look up siblings by their places.

Builders are aligned: each completes the subtrees over ``BLOCK`` leaves and writes their part
of the log in one piece. The roots of these subtrees are the leaves of the next builders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.llm.tables import Tables
from moodflow.operators.ordering import rank_by_order
from moodflow.session import ship_package

ARITY = 8
#: Levels that one builder completes, and the leaves below them.
TALL = 4
BLOCK = ARITY ** TALL
HEX = 64


def height(leaves: int) -> int:
    """Levels above the leaves."""
    levels = 0
    while leaves > ARITY ** levels:
        levels += 1
    return levels


def place(level: int, index: int, leaves: int) -> int:
    """The place in the log, from 0, of a node given by its level and its number there.

    Before it stand all nodes that end left of its subtree, and the rest of its subtree.
    """
    end = min((index + 1) * ARITY ** level, leaves)
    below = sum(-(-end // ARITY ** k) for k in range(level + 1))
    above = sum(index // ARITY ** k for k in range(1, height(leaves) - level + 1))
    return below + above - 1


def siblings(level: int, index: int, leaves: int) -> list[int]:
    """The numbers of the other nodes in a node's run, from left to right."""
    first = index - index % ARITY
    return [i for i in range(first, min(first + ARITY, -(-leaves // ARITY ** level))) if i != index]


def field_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_above(nodes: list[str], levels: int) -> list[list[str]]:
    """The given nodes and those of each level above them."""
    found = [nodes]
    for _ in range(levels):
        below = "".join(found[-1])
        step = ARITY * HEX
        found.append([sha256(below[i:i + step].encode()).hexdigest() for i in range(0, len(below), step)])
    return found


def in_log_order(levels: list[list[str]]) -> Iterator[tuple[int, int, str]]:
    """(level, number, digest) of all nodes, each as soon as it is complete."""
    done = [0] * len(levels)
    for _ in levels[0]:
        for level, nodes in enumerate(levels):
            yield level, done[level], nodes[done[level]]
            done[level] += 1
            if done[level] % ARITY and done[level] < len(nodes):
                break


def build_log(leaves: DataFrame, tables: Tables) -> DataFrame:
    """The logs of the trees over ``leaves`` (tree, number, leaves, digest).

    ``number`` counts a tree's leaves from 0 and ``leaves`` says how many there are. The log
    is (tree, leaves, level, number, place, nodes, top): ``nodes`` holds the digests of
    consecutive places, the first of them ``place``. Level and number are those of the last
    of them, and ``top`` tells whether it is the tree's root. A task holds ``BLOCK`` leaves.
    """
    ship_package(leaves.sparkSession)

    def builder(base: int) -> Callable[[pa.Table], pa.Table]:
        def complete(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("number")
            tree, total, first = rows["tree"][0], rows["leaves"][0].as_py(), rows["number"][0].as_py()
            levels = levels_above(rows["digest"].to_pylist(), min(TALL, height(total) - base))
            nodes = [(base + k, first // ARITY ** k + i, digest) for k, i, digest in in_log_order(levels)]
            if base:
                # Nodes far apart in the log; those of the lowest level are in it already.
                runs = [(level, number, digest) for level, number, digest in nodes if level > base]
            else:
                runs = [(*nodes[-1][:2], "".join([digest for _, _, digest in nodes]))]
            level, number, texts = zip(*runs)
            places = [place(k, i, total) + 1 - len(text) // HEX for k, i, text in runs]
            return pa.table({"tree": pa.repeat(tree, len(runs)), "leaves": pa.repeat(rows["leaves"][0], len(runs)),
                             "level": pa.array(level, pa.int32()), "number": pa.array(number, pa.int64()),
                             "place": pa.array(places, pa.int64()), "nodes": pa.array(texts, pa.string()),
                             "top": pa.array([k == height(total) for k in level])})
        return complete

    schema = "tree long, leaves long, level int, number long, place long, nodes string, top boolean"
    nodes, log, base = leaves.select("tree", "number", "leaves", "digest"), None, 0
    while log is None or not nodes.isEmpty():
        blocks = nodes.groupBy("tree", F.expr(f"number div {BLOCK}").alias("block"))
        built = tables.write(blocks.applyInArrow(builder(base), schema))
        log = built if log is None else log.union(built)
        base += TALL
        nodes = built.filter((F.col("level") == base) & ~F.col("top")).withColumn("digest", F.substring("nodes", -HEX, HEX))
    return log


def roots(log: DataFrame) -> DataFrame:
    """(tree, root)"""
    return log.filter("top").select("tree", F.substring("nodes", -HEX, HEX).alias("root"))


def paths(log: DataFrame, members: DataFrame, level: int) -> DataFrame:
    """(tree, number, path) of the ``members`` (tree, number, leaves) of a level, which end runs of the log.

    ``path`` has a step (before, after) for each level from there to the root: the digests
    on both sides of the own node in its run.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, number, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                for k in range(level, height(leaves)):
                    own = number // ARITY ** (k - level)
                    # The own node has no place to look up, but the step counts without siblings too.
                    rows.append((tree, number, k, None, None))
                    rows += [(tree, number, k, i < own, place(k, i, leaves)) for i in siblings(k, own, leaves)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    names, kinds = ["tree", "number", "level", "left", "place"], [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
    wanted = members.select("tree", "number", "leaves").mapInArrow(
        look_up, "tree long, number long, level int, left boolean, place long")
    ends = log.select("tree", (F.col("place") + F.length("nodes") / HEX - 1).cast("long").alias("place"),
                      F.substring("nodes", -HEX, HEX).alias("digest"))
    side = lambda of: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(of, F.struct("place", "digest")))),
                                               lambda x: x["digest"]), "")
    steps = wanted.join(ends, ["tree", "place"], "left").groupBy("tree", "number", "level").agg(
        side(F.col("left")).alias("before"), side(~F.col("left")).alias("after"))
    ordered = F.array_sort(F.collect_list(F.struct("level", "before", "after")))
    path = F.transform(ordered, lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after")))
    return steps.groupBy("tree", "number").agg(path.alias("path"))


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its path lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(path: Column | str) -> Column:
    """All siblings of a path in one string, level by level from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def merkle_proofs(rows: DataFrame, fields: Sequence[str], *, id_col: str = "doc_id", group_col: str = "lang",
                  keep: Sequence[str] = ()) -> DataFrame:
    """(id, leaf, subroot, root, path, keep...): for each row the proof that it belongs to ``rows``.

    A leaf is the digest of the ``fields``. Each value of ``group_col`` has a tree over its
    leaves by id, and the trees' roots, null first, are the leaves of one more tree. A null
    id comes first; repeated rows and ids stand side by side, ordered by leaf. ``path``
    leads through both trees, see :func:`fold`. Columns named in ``keep`` are passed on.
    Without rows the result is empty.
    """
    spark = rows.sparkSession
    tables = Tables(spark, "merkle-log")
    named = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), field_digest(*fields).alias("digest"),
                        F.struct(F.lit(0), *keep).alias("kept"))
    ranked = tables.write(rank_by_order(named, [F.col("group"), F.col("id"), F.col("digest")], "rank"))
    groups = ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("leaves"))
    trees = tables.write(rank_by_order(groups, [F.col("group")], "tree"))
    count = trees.count()
    leaves = tables.write(ranked.join(trees.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))).select(
        "tree", "id", (F.col("rank") - F.col("first")).alias("number"), "leaves", "digest", "kept"))

    log = build_log(leaves, tables)
    subroots = tables.write(roots(log))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"),
                           F.lit(count).cast("long").alias("leaves"), F.col("root").alias("digest"))
    top_log = build_log(tops, tables)
    root = roots(top_log).first()

    segments = log.filter((F.col("level") == TALL) | (F.col("level") < TALL) & F.col("top"))
    above = paths(log, segments.filter(~F.col("top")), TALL)
    # Only the last places of runs can be looked up, so the upper tree's log is taken apart.
    single = top_log.select("tree", F.posexplode(F.expr(f"transform(sequence(1, length(nodes), {HEX}), "
                                                        f"i -> substring(nodes, i, {HEX}))")).alias("k", "nodes"),
                            F.col("place").alias("start")).withColumn("place", F.col("start") + F.col("k"))
    over = paths(single, tops, 0).select(F.col("number").alias("tree"), F.col("path").alias("over"))
    none = F.array().cast("array<struct<before: string, after: string>>")
    blocks = segments.join(above, ["tree", "number"], "left").join(over, "tree", "left").join(subroots, "tree").select(
        F.col("tree").alias("in_tree"), F.col("number").alias("in_block"), "place", "nodes", F.col("root").alias("subroot"),
        F.concat(F.coalesce("path", none), F.coalesce("over", none)).alias("path"))

    def prove(left: pa.Table, right: pa.Table) -> pa.Table:
        total, block = left["leaves"][0].as_py(), right["in_block"][0].as_py()
        start, nodes = right["place"][0].as_py(), right["nodes"][0].as_py()
        tall = min(TALL, height(total))
        runs = []
        for level in range(tall):
            first = block * ARITY ** (TALL - level)
            end = min(first + ARITY ** (TALL - level), -(-total // ARITY ** level))
            at = [(place(level, i, total) - start) * HEX for i in range(first, end)]
            runs.append("".join([nodes[i:i + HEX] for i in at]))
        upper = [(s["before"], s["after"]) for s in right["path"][0].as_py()]
        steps = []
        for number in left["number"].to_pylist():
            number -= block * BLOCK
            for run in runs:
                at, first = number * HEX, number // ARITY * ARITY * HEX
                steps.append((run[first:at], run[at + HEX:first + ARITY * HEX]))
                number //= ARITY
            steps += upper
        size = tall + len(upper)
        before, after = (pa.array([s[k] for s in steps], pa.string()) for k in (0, 1))
        path = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, size) if size else [0] * (left.num_rows + 1), pa.int32()),
                                        pa.StructArray.from_arrays([before, after], ["before", "after"]))
        return pa.table([left["id"], left["digest"], pa.repeat(right["subroot"][0], left.num_rows), path, left["kept"]],
                        ["id", "leaf", "subroot", "path", "kept"])

    schema = T.StructType([leaves.schema["id"], T.StructField("leaf", T.StringType()), T.StructField("subroot", T.StringType()),
                           T.StructField("path", blocks.schema["path"].dataType), leaves.schema["kept"]])
    proofs = leaves.groupBy("tree", F.expr(f"number div {BLOCK}")).cogroup(blocks.groupBy("in_tree", "in_block")).applyInArrow(
        prove, schema)
    return proofs.select("id", "leaf", "subroot", F.lit(root and root["root"]).alias("root"), "path",
                         *(F.col(f"kept.{name}") for name in keep))
