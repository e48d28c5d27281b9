"""Numeric work on rows that hold lists of words or ids, with the vectors they need beside them.

Rows are dealt into blocks by a hash of their keys. The vectors of a bounded number of common
words are sent to every worker once. Any other vector travels once to each block that uses it,
not once per occurrence of its word, and no task holds more than a block, the common vectors
and those of its words. So common words do not pile up, and the table of vectors may be of
any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.session import ship_package

BLOCK_ROWS = 32_768
COMMON_ITEMS = 8_192


def numbers(column: pa.ChunkedArray) -> pa.Array:
    """The column as one array."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def list_array(rows: np.ndarray, valid: np.ndarray) -> pa.Array:
    """One list per element of ``valid``: the next row where true, else null."""
    ends = np.concatenate([[0], np.cumsum(valid * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()), mask=pa.array(~valid))


def common_vectors(dealt: DataFrame, table: DataFrame) -> pa.Table:
    """(item, vector) of the items that are most frequent in the first block, which is like any other."""
    counts = dealt.filter("block = 0").select(F.explode("items").alias("item")).groupBy("item").count()
    top = counts.orderBy(F.col("count").desc(), "item").limit(COMMON_ITEMS)
    return table.select("item", "vector").join(F.broadcast(top), "item", "left_semi").toArrow()


def map_with_vectors(rows: DataFrame, keys: Sequence[str], items: str, table: DataFrame, dim: int,
                     work: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                     result: T.StructField, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(keys..., result): ``work(places, sizes, vectors)`` of the lists in column ``items``.

    ``table`` holds (item, vector), each item once. ``places`` are the rows of ``vectors``
    for all items of a block's lists, one list after the other; the last row of
    ``vectors`` is zero and stands for items that the table lacks. ``sizes`` are the
    lengths of the lists. A null list gives a null result. ``rows`` should be a written
    table, as it is read several times.
    """
    spark = rows.sparkSession
    ship_package(spark)
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / block_rows))
    dealt = rows.select(F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("block"), *keys, F.col(items).alias("items"))
    used = dealt.select("block", F.explode("items").alias("item"))
    shared = None
    # With few blocks, few vectors travel more than once.
    if blocks > spark.sparkContext.defaultParallelism:
        common = common_vectors(dealt, table)
        used = used.join(F.broadcast(spark.createDataFrame(common.select(["item"]))), "item", "left_anti")
        shared = spark.sparkContext.broadcast(
            (numbers(common["item"]), np.asarray(numbers(common["vector"]).flatten()).reshape(-1, dim)))
    used = used.select("block", "item").distinct()
    vectors = used.join(table.select("item", "vector"), "item").select(
        F.col("block").alias("to_block"), "item", "vector")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        lists = numbers(left["items"])
        valid = np.asarray(lists.is_valid())
        items, vectors = numbers(right["item"]), np.asarray(numbers(right["vector"]).flatten()).reshape(-1, dim)
        if shared:
            items = pa.concat_arrays([items, shared.value[0].cast(items.type)])
            vectors = np.concatenate([vectors, shared.value[1]])
        known = np.concatenate([vectors, np.zeros((1, dim))])
        at = pc.index_in(lists.flatten(), value_set=items)
        places = np.asarray(pc.fill_null(at, len(items)), dtype=np.int64)
        sizes = np.asarray(pc.list_value_length(lists.filter(pa.array(valid))), dtype=np.int64)
        out = work(places, sizes, known)
        if out.ndim == 2:
            column = list_array(out, valid)
        else:
            full = np.zeros(len(valid), out.dtype)
            full[valid] = out
            column = pa.array(full, mask=~valid)
        return pa.table([*[left[k] for k in keys], column], names=[*keys, result.name])

    schema = T.StructType([*[rows.schema[k] for k in keys], result])
    return dealt.groupBy("block").cogroup(vectors.groupBy("to_block")).applyInArrow(run, schema)
