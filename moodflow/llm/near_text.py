"""Near-duplicate texts: an exact set-similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. The join is exact; it finds candidates by token combinations:

* Each set keeps the part of its shingles that falls in a fixed share of the hash space
  (short sets keep all). If texts are linked, at most ``t`` of a text's shingles (a
  quarter of them at 0.75) are missing from the other, so of its ``t + K`` rarest kept
  shingles the other text has at least ``K``.
* Prefixes are thus extended by ``K - 1`` shingles. A candidate must share one shingle
  of the rare class or a combination of ``K`` of the frequent class. Combinations are
  matched by counting, not written out. Sets so short that a link can take fewer than
  ``K`` shared shingles give each of theirs more weight.
* How many shingles may be missing depends on both sizes. The place of a shingle in a
  text's order thus bounds the size of the texts that can still be linked through it
  (``reach``), and a shared shingle counts only if each text is within the other's reach.
  Texts that share a long passage but too little for a link mostly never meet.
* Candidates are verified on the whole sets.

Equal sets are one node, however many texts have them. Groups of near copies are joined
in three steps, so that their pairs are never written out: every text is compared with
one pivot of each shingle, then with the whole of the largest group found so far, then
with whatever other groups are left. In the last step, texts that have their most frequent
shingle in common form a family and are visited together, so texts that are alike but not
linked cost no row per pair. A step's rows are visits of a text to a group or family, whose
sets travel once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.tables import Tables
from moodflow.llm.words import NON_SPACE, find_words, shingle_sets
from moodflow.session import ship_package

COMBINATION = 4
RARE = 4
SHORT = 128
KEPT_SHARE = 0.33
BLOCK = 256
VISITS = 4096
FILTER_BITS = 1 << 22
TOKEN_MASK = np.uint64((1 << 48) - 1)


def text_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """(ids, node, n, keys, ranges) of consecutive texts; ``node`` is a hash of the whole set."""
    for batch in batches:
        for words in find_words(batch.column(1), NON_SPACE):
            keys, ranges = shingle_sets(words, size)
            total = np.concatenate([[np.uint64(0)], np.cumsum(keys * (keys >> np.uint64(7) | np.uint64(1)))])
            node = (total[ranges[1:]] - total[ranges[:-1]]).view(np.int64)
            yield batch.column(0).slice(words.first_row, len(node)), node, np.diff(ranges), keys, ranges


def packed(keys: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """Rows of 64-bit numbers as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(ranges) - 1, [
        None, pa.py_buffer((ranges * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(keys))])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column made by :func:`packed`, and the rows' ranges."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(np.uint64), (offsets - offsets[0]) // 8


def postings(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, node, n, level, info, keys): what each set gives to the index.

    Sets of up to 4/3 of SHORT shingles keep them all (level 0), those of over SHORT keep
    a share (level 1); any two that can be linked meet in a level. A set with too few in
    the kept share gives its smallest hashes and has them all in the index. ``info`` holds
    the set's size, how many shingles were kept and whether all belong in the index.
    Sets of under three shingles link with equal sets only and keep none.
    """
    limit = np.uint64(int(KEPT_SHARE * (1 << 64)))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, node, n, keys, ranges in text_sets(batches, size):
            rank = np.arange(len(keys)) - np.repeat(ranges[:-1], n)
            need = n * (100 - percent) // 100 + COMBINATION
            low = np.diff(np.concatenate([[0], np.cumsum(keys < limit)])[ranges])
            for level in (0, 1):
                rows = (n * 3 <= SHORT * 4) if level == 0 else (n > SHORT)
                whole = (low < need) & (level == 1)
                if level == 0:
                    take = np.repeat(rows & (n > 2), n)
                else:
                    take = np.repeat(rows, n) & np.where(np.repeat(whole, n), rank < np.repeat(need, n), keys < limit)
                count = np.diff(np.concatenate([[0], np.cumsum(take)])[ranges])
                pick = np.flatnonzero(rows)
                spans = np.concatenate([[0], np.cumsum(count[pick])])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(pick)), pa.array(node[pick]), pa.array(n[pick]),
                    pa.array(np.full(len(pick), level, np.int32)),
                    pa.array((n[pick] << 32) | (count[pick] << 1) | whole[pick]),
                    packed(keys[take] >> np.uint64(16), spans)], ["id", "node", "n", "level", "info", "keys"])

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(kept, f"id {kind}, node long, n long, level int, info long, keys binary")


def index_rows(sets: DataFrame, percent: int) -> DataFrame:
    """(key, node, weight, n, reach): each set's rarest kept shingles, those without a partner left out.

    If a set of ``n`` shingles is linked with one of ``m``, the first ``COMBINATION`` shared
    shingles have at most ``n - percent * (n + m) / (100 + percent)`` others before them.
    Solved for ``m``, that is ``reach``: the largest set that can be linked through the key.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranges = unpacked(batch.column(2))
            node, level = (np.repeat(np.asarray(batch.column(i)), np.diff(ranges)) for i in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64) * 2 + level), pa.array(node)], ["key", "node"])

    rows = sets.select("node", "level", "keys").mapInArrow(spread, "key long, node long")
    shared = (rows.groupBy("key").agg(F.count("*").alias("df"), F.min("node").alias("low"), F.max("node").alias("high"))
              .filter("low <> high").select("key", "df"))
    found = rows.join(shared, "key").dropDuplicates(["node", "key"]).withColumn("level", (F.col("key") % 2).cast("int"))
    # Most shingles have no partner, so only what is left is given its set's figures. Equal sets have equal ones.
    found = found.join(sets.groupBy("node", "level").agg(F.min("info").alias("info")), ["node", "level"])
    # Shingles without a partner come first in the order; what they leave of the prefix goes to the others.
    one = Window.partitionBy("node", "level")
    found = (found.withColumn("rank", F.row_number().over(one.orderBy("df", "key")))
             .withColumn("found", F.count("*").over(one)))
    alone = F.shiftright(F.col("info").bitwiseAND((1 << 32) - 1), 1) - F.col("found")
    n = F.shiftright("info", 32)
    before = F.when(F.col("info") % 2 == 1, 0).otherwise(F.greatest(F.col("rank") + alone - COMBINATION, F.lit(0)))
    reach = F.floor((100 * n - (100 + percent) * before) / percent)
    # A linked set shares at least ``percent`` of its shingles; these must reach the weight of a combination.
    common = F.ceil(COMBINATION / F.ceil(n * percent / 100)).cast("int")
    return found.filter(before <= F.floor(n * (100 - percent) / 100)).select(
        "key", "node", F.when(F.col("df") <= RARE, COMBINATION).otherwise(common).alias("weight"),
        n.cast("int").alias("n"), reach.cast("int").alias("reach"))


def whole_sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(node, keys) with the whole shingle set of every node in ``wanted``, once each.

    A filter of fixed size (one bit per hash value) spares most other texts the way
    through the join; with more nodes it lets more pass and stays right.
    """
    bit = F.pmod(F.col("node"), F.lit(FILTER_BITS)) + 1
    maps = (wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in maps:
        table[row["bucket"] - 1] = np.frombuffer(bytes(row["bits"]), np.uint8)
    table = table.ravel()
    known = docs.sparkSession.sparkContext.broadcast(table)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, node, n, keys, ranges in text_sets(batches, size):
            at = node % FILTER_BITS
            bits = (known.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            pick = np.flatnonzero(bits)
            take = np.repeat(bits.astype(bool), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[pick]), packed(keys[take] >> np.uint64(16), np.concatenate([[0], np.cumsum(n[pick])]))],
                ["node", "keys"])

    found = docs.mapInArrow(sets, "node long, keys binary")
    return found.join(wanted, "node", "left_semi").dropDuplicates(["node"])


def linked(visits: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links of every visiting node with members of other groups, one for each group.

    ``visits`` and ``members`` (host, node, grp) meet by ``host`` in blocks of a bounded
    number of members and visitors; ``grp`` is the group that a node is known to be in.
    """
    sizes = (members.groupBy("host").agg(F.count("*").alias("m"))
             .join(visits.groupBy("host").agg(F.count("*").alias("v")), "host")
             .select("host", F.ceil(F.col("m") / BLOCK).alias("blocks"), F.ceil(F.col("v") / VISITS).alias("parts")))
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    at = lambda n: F.pmod(F.xxhash64("node"), n)
    columns = ["host", "block", "part", "role", "node", "grp"]
    hosts = (members.join(sizes, "host").withColumn("block", at(F.col("blocks"))).withColumn("part", spread(F.col("parts")))
             .withColumn("role", F.lit(0)).select(columns))
    guests = (visits.join(sizes, "host").withColumn("part", at(F.col("parts"))).withColumn("block", spread(F.col("blocks")))
              .withColumn("role", F.lit(1)).select(columns))
    rows = (hosts.union(guests).join(sets, "node").select(*columns, "keys")
            .repartition("host", "block", "part").sortWithinPartitions("host", "block", "part", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                table = pa.Table.from_batches([batch.slice(start, 1024)])
                if hosts is not None:
                    table = pa.concat_tables([hosts, table]).combine_chunks()
                links, hosts = compare_rows(table, percent)
                yield links

    return rows.mapInArrow(compare, "a long, b long")


def compare_rows(table: pa.Table, percent: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Links of the guests with hosts of the same block, and the hosts of the last block."""
    to, block, part, role, node, grp = (np.asarray(table.column(i)) for i in range(6))
    grp = np.unique(grp, return_inverse=True)[1]
    new = np.ones(len(to), bool)
    new[1:] = (to[1:] != to[:-1]) | (block[1:] != block[:-1]) | (part[1:] != part[:-1])
    run = np.cumsum(new)
    keys, ranges = unpacked(table.column(6).combine_chunks())
    n = np.diff(ranges)
    owner = np.repeat(np.arange(len(n)), n)
    marked = (keys & TOKEN_MASK) | (run[owner].astype(np.uint64) << np.uint64(48))
    host = (role == 0)[owner]
    order = np.argsort(marked[host], kind="stable")
    host_keys, host_rows = marked[host][order], owner[host][order]
    best: list[np.ndarray] = []
    guests = np.flatnonzero(role == 1)
    for some in np.array_split(guests, max(1, len(guests) // 64)):
        if not len(some):
            continue
        span = slice(ranges[some[0]], ranges[some[-1] + 1])
        mine = ~host[span]
        tokens, rows = marked[span][mine], owner[span][mine]
        left, right = np.searchsorted(host_keys, tokens, "left"), np.searchsorted(host_keys, tokens, "right")
        hits = right - left
        first = np.repeat(left - np.concatenate([[0], np.cumsum(hits)[:-1]]), hits)
        pairs = np.repeat(np.searchsorted(some, rows), hits) * len(n) + host_rows[first + np.arange(hits.sum())]
        counts = np.bincount(pairs, minlength=1)
        pairs = np.flatnonzero(counts)
        common, a, b = counts[pairs], some[pairs // len(n)], pairs % len(n)
        ok = (100 * common >= percent * (n[a] + n[b] - common)) & (grp[a] != grp[b])
        a, b = a[ok], b[ok]
        one = np.unique(a * len(n) + grp[b], return_index=True)[1]
        best.append(np.stack([node[a[one]], node[b[one]]]))
    out = np.concatenate(best, axis=1) if best else np.zeros((2, 0), np.int64)
    last = table.filter(pa.array((run == run[-1]) & (role == 0))) if len(run) else table
    return pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], ["a", "b"]), last


def near_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     size: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id): the group of near copies that each text belongs to.

    ``component_id`` is the smallest id that links reach, the text's own included. A null
    or blank text has no shingles and stays alone; one of fewer than ``size`` words counts
    as a single shingle. Every row of ``docs`` gives a row; ids are expected to be unique
    and not null. Other columns are ignored. Equal texts are always in one group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = Tables(spark, "near-text")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = tables.write(postings(docs, size, percent))
    index = tables.write(index_rows(sets, percent))
    nodes = index.select("node").distinct()
    keys = tables.write(whole_sets(docs.select("id", "text"), size, nodes))

    first = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("host"), F.col("n").alias("low"), F.col("reach").alias("high"))
    frequent = index.groupBy("key").agg(F.min(first).alias("p"), F.count("*").alias("df")).select("key", "p.*", "df")
    frequent = tables.write(frequent.drop("h"))
    enough = F.sum("weight") >= COMBINATION
    within = "low <= reach and n <= high"
    visits = (index.join(frequent, "key").filter("node <> host").filter(within).groupBy("node", "host")
              .agg(enough.alias("ok")).filter("ok").select("host", "node", F.col("node").alias("grp")))
    alone = nodes.select(F.col("node").alias("host"), "node", F.col("node").alias("grp"))
    visits = tables.write(visits)
    links = tables.write(linked(visits, alone, keys, percent))
    tables.drop(visits)
    family = (index.join(frequent, "key").groupBy("node")
              .agg(F.max(F.struct("df", "key"))["key"].alias("family")))
    for last in (False, True):
        found = components(links, tables).select(F.col("id").alias("node"), F.col("component").alias("to"))
        groups = nodes.join(found, "node", "left").select("node", F.coalesce("to", "node").alias("grp"))
        groups = groups.join(groups.groupBy("grp").agg(F.count("*").alias("size")), "grp")
        host = F.col("grp")
        if last:
            # Groups of other sizes are other families: a large group's texts need not visit each other.
            groups = groups.join(family, "node")
            host = F.xxhash64("family", F.floor(F.log2("size")))
        groups = tables.write(groups.select("node", "grp", F.struct("size", "grp").alias("own"), host.alias("host")))
        placed = index.join(groups, "node")
        # A host is within reach if a text of its smallest size and largest reach would be.
        targets = placed.groupBy("key", "host").agg(F.max("own").alias("other"), F.min("n").alias("low"), F.max("reach").alias("high"))
        if not last:
            largest = F.max(F.struct("other", "host", "low", "high")).alias("t")
            targets = targets.groupBy("key").agg(largest).select("key", "t.*")
        visits = (placed.drop("host").join(targets, "key").filter("own < other").filter(within).groupBy("node", "grp", "host")
                  .agg(enough.alias("ok")).filter("ok").select("host", "node", "grp"))
        visits = tables.write(visits)
        links = tables.write(links.union(linked(visits, groups.select("host", "node", "grp"), keys, percent)))
        tables.drop(visits)
    tables.drop(keys)
    tables.drop(index)

    found = components(links, tables).select(F.col("id").alias("node"), F.col("component").alias("to"))
    per_text = sets.filter("level = 0 or n * 3 > %d" % (SHORT * 4)).select("id", "n", "node")
    placed = per_text.join(found, "node", "left").select("id", "n", F.coalesce("to", "node").alias("grp"))
    smallest = placed.filter("n > 0").groupBy("grp").agg(F.min("id").alias("least"))
    return (placed.withColumn("grp", F.when(F.col("n") > 0, F.col("grp"))).join(smallest, "grp", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")))
