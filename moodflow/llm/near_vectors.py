"""Near-duplicate vectors: an exact cosine join by a pigeonhole over subspaces.

Unit vectors with a cosine of ``c`` or more are within a squared distance of ``2 - 2c``.
A rotation spreads that distance over all dimensions, and the vectors are cut into blocks
of a few dimensions. In at least one block the squared distance is at most the block's
proportional part, so each block is joined by range under that budget, and the union of
the blocks' candidates is verified on the whole vectors. No pair is lost.

The range join of a block puts vectors into a grid over its first dimensions; a vector
also visits the neighbouring cells that its radius reaches. Full cells are dealt to
several tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.tables import Tables
from moodflow.session import ship_package

BLOCK_DIMS = 8
GRID_DIMS = 4
#: Width of a grid cell in block radii.
CELL_RADII = 3.0
CELL_ROWS = 2048
SLACK = 1e-6


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix for every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def block_rows(vectors: DataFrame, least: float) -> DataFrame:
    """(grp, block, cell, role, id, part): each block of each vector in its own cell (role 0)
    and in the cells that its radius reaches, its own included (role 1)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = np.diff(np.asarray(column.offsets))
            flat = np.asarray(column.flatten(), np.float64)
            begins = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = flat[begins[rows][:, None] + np.arange(size)]
                x = x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(size)
                for number, at in enumerate(range(0, size, BLOCK_DIMS)):
                    part = x[:, at:at + BLOCK_DIMS]
                    radius = np.sqrt((2 - 2 * least) * part.shape[1] / size) + SLACK
                    grid = part[:, :GRID_DIMS] / (CELL_RADII * radius)
                    own, reach = np.floor(grid), 1 / CELL_RADII
                    low, high = np.floor(grid - reach) - own, np.floor(grid + reach) - own
                    packed = pa.FixedSizeListArray.from_arrays(pa.array(part.astype(np.float32).ravel()), part.shape[1])
                    packed = packed.cast(pa.list_(pa.float32()))
                    moves = [(0, np.zeros(grid.shape[1]))]
                    moves += [(1, np.array(m)) for m in itertools.product((-1, 0, 1), repeat=grid.shape[1])]
                    for role, move in moves:
                        some = np.flatnonzero(((move >= low) & (move <= high)).all(1))
                        if len(some):
                            cell = [",".join(map(str, c)) for c in (own[some] + move).astype(int).tolist()]
                            yield pa.RecordBatch.from_arrays(
                                [batch.column(1).take(pa.array(rows[some])), pa.array(np.full(len(some), size * 1000 + number, np.int64)),
                                 pa.array(cell), pa.array(np.full(len(some), role, np.int32)),
                                 batch.column(0).take(pa.array(rows[some])), packed.take(pa.array(some))],
                                ["grp", "block", "cell", "role", "id", "part"])

    kinds = dict(vectors.dtypes)
    return vectors.select("id", "grp", "vector").mapInArrow(
        split, f"grp {kinds['grp']}, block long, cell string, role int, id long, part array<float>")


def candidates(rows: DataFrame, least: float) -> DataFrame:
    """(a, b) with a < b: vectors within the budget of a block. ``rows`` as by :func:`block_rows`."""
    key = ["grp", "block", "cell"]
    tiles = (rows.groupBy(key).agg(F.sum(1 - F.col("role")).alias("hosts"), F.sum("role").alias("guests"))
             .filter("hosts > 0 and guests > 1")
             .select(*key, F.ceil(F.col("hosts") / CELL_ROWS).alias("h"), F.ceil(F.col("guests") / CELL_ROWS).alias("g")))
    own = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    host = F.col("role") == 0
    dealt = (rows.join(tiles, key)
             .withColumn("h", F.explode(F.when(host, F.array(own(F.col("h")))).otherwise(every(F.col("h")))))
             .withColumn("g", F.explode(F.when(host, every(F.col("g"))).otherwise(F.array(own(F.col("g"))))))
             .select(F.xxhash64(*key, "h", "g").alias("tile"), "role", "id", "part", "block")
             .repartition("tile").sortWithinPartitions("tile", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            tile, role, ids, block = (np.asarray(batch.column(i)) for i in (0, 1, 2, 4))
            values, offsets = np.asarray(batch.column(3).flatten(), np.float64), np.asarray(batch.column(3).offsets)
            offsets = offsets - offsets[0]
            cuts = np.flatnonzero((tile[1:] != tile[:-1]) | (role[1:] != role[:-1])) + 1
            left, right = [], []
            for a, b in itertools.pairwise([0, *cuts.tolist(), len(tile)]):
                part = values[offsets[a]:offsets[b]].reshape(b - a, -1) if b > a else None
                if part is None:
                    continue
                if role[a] == 0:
                    same = kept is not None and kept[0] == tile[a]
                    kept = (tile[a], np.concatenate([kept[1], ids[a:b]]) if same else ids[a:b],
                            np.concatenate([kept[2], part]) if same else part)
                elif kept is not None and kept[0] == tile[a]:
                    budget = (np.sqrt((2 - 2 * least) * part.shape[1] / (block[a] // 1000)) + SLACK) ** 2
                    far = (part ** 2).sum(1)[:, None] + (kept[2] ** 2).sum(1) - 2 * part @ kept[2].T
                    i, j = np.nonzero(far <= budget + SLACK)
                    x, y = ids[a:b][i], kept[1][j]
                    left.append(x[x < y])
                    right.append(y[x < y])
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(none + left)), pa.array(np.concatenate(none + right))],
                                             ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs whose cosine in double precision is ``least`` or more."""
    side = lambda c: vectors.select(F.col("id").alias(c), F.col("vector").alias(f"{c}_vector"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                x, y = (np.asarray(batch.column(c)[i].values, np.float64) for c in (2, 3))
                keep.append(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y)) >= least)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_vector", "b_vector")
            .mapInArrow(exact, "a long, b long"))


def near_vector_groups(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       group_col: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector, linked within equal ``group_col`` only.

    Null vectors, zero vectors, those with null or non-finite parts and those of a null
    group link with nothing. Equal vectors of a group are one node with a weight, so many
    copies make no pairs. Ids must be unique.
    """
    spark = table.sparkSession
    ship_package(spark)
    tables = Tables(spark, "near-vectors")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"), F.col(vector_col).alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("grp").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(sound).select("id", "grp", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    same = usable.groupBy("grp", "vector").agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    nodes = tables.write(same.select(F.col("node").alias("id"), "grp", "vector", "weight"))
    pairs = candidates(tables.write(block_rows(nodes, least)), least)
    links = tables.write(verified(pairs, nodes, least))
    both = links.union(links.select("b", "a"))
    linked = (both.join(nodes.select(F.col("id").alias("b"), "weight"), "b").groupBy(F.col("a").alias("node"))
              .agg(F.sum("weight").alias("others")))
    found = components(links, tables).withColumnRenamed("id", "node")
    per_node = (nodes.select(F.col("id").alias("node"), "grp", "vector", "weight").join(linked, "node", "left")
                .join(found, "node", "left")
                .select("grp", "vector", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    placed = usable.join(per_node, ["grp", "vector"]).select("id", "n_links", "component_id")
    return (rows.select("id").join(placed, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
