"""Reproducible ordering and numbering without a single-partition window.

A global ``row_number()`` pulls every row into one task. Here rows are ordered
by a hash key (lower-case hex MD5 of a seeded string, which is uniform and the
same on every engine), bucketed by a prefix of that key, numbered inside each
bucket, and shifted by the running total of the bucket sizes. Only the small
bucket-count table (at most 16**prefix_len rows per group) passes through an
unpartitioned window; it is joined back by broadcast.

When only the first ``limit`` places are wanted (a validation/training cut),
buckets that start at or after ``limit`` are dropped before the per-bucket
sort, so the sort touches only the rows that can be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.session import fresh_path

DEFAULT_PREFIX_LEN = 4


def seeded_hash(*parts: Column | str | int) -> Column:
    """Lower-case hex MD5 of the parts joined by ':' (e.g. '42:17')."""
    cols = [F.lit(str(p)) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p)
            for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def rank_by_key(df: DataFrame, key: str, tiebreak: str, out_col: str = "pos",
                group_cols: Sequence[str] = (), limit: int | None = None,
                prefix_len: int = DEFAULT_PREFIX_LEN) -> DataFrame:
    """Add ``out_col``: 0-based place of each row when ordered by (key, tiebreak)
    within ``group_cols``. With ``limit``, only rows with place < limit are kept.

    ``key`` should be a uniform hash string so buckets are balanced.
    """
    groups = list(group_cols)
    bucketed = df.withColumn("_bucket", F.substring(F.col(key), 1, prefix_len))
    counts = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.filter(F.col("_offset") < limit)
    ranked = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    inner = Window.partitionBy(*groups, "_bucket").orderBy(F.col(key), F.col(tiebreak))
    ranked = ranked.withColumn(out_col, F.col("_offset") + F.row_number().over(inner) - 1)
    if limit is not None:
        ranked = ranked.filter(F.col(out_col) < limit)
    return ranked.drop("_bucket", "_offset")


def rank_by_order(df: DataFrame, order: Sequence[Column], out_col: str = "rank") -> DataFrame:
    """0-based place of each row under ``order``, which should leave few ties.

    The sorted rows are written, each with its partition and its place there. Only the
    partitions' sizes are summed in one task.
    """
    path = fresh_path(df.sparkSession, "sorted")
    # The low 33 bits of the id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_place": place}).write.parquet(path)
    ranked = df.sparkSession.read.parquet(path)
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = ranked.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out_col, F.col("_offset") + F.col("_place")).drop("_part", "_place", "_offset")


def number_rows_in_storage_order(df: DataFrame, file_col: str, out_col: str) -> DataFrame:
    """Number rows 0.. in file order, then row order inside each file split.

    Uses the scan's split metadata (file path and split start) and each row's
    position inside its split; the per-split counts form a small table whose
    running totals give each split's first number.
    """
    meta = (df.withColumn("_split_start", F.col("_metadata.file_block_start"))
            .withColumn("_mid", F.monotonically_increasing_id()))
    splits = meta.groupBy(file_col, "_split_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy(file_col, "_split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = meta.join(F.broadcast(splits.drop("_n")), [file_col, "_split_start"])
    out = out.withColumn(out_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
    return out.drop("_split_start", "_mid", "_first", "_offset", file_col)
