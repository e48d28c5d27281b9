"""Records of large CSV files, read by many tasks although quoted fields may hold line ends.

Files are read as lines, in splits. A line end belongs to a field if an odd number of quotes
stands before it, as quotes inside a field are doubled. So each split first tells how many
quotes it has and how many records begin in it, for both states that it can be entered in.
The states of all splits follow from these few numbers, and then each split finds its
records on its own. Only records that go on into the next split are put together later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.session import fresh_path

#: Stands for a quoted empty field while a record is parsed; no one-byte encoding has this character.
EMPTY = "￿"


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """The batches cut where column ``split`` changes, and whether a new split begins there."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        split = batch["split"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(split)) + 1).tolist(), len(split)]
        for start, end in zip(cuts, cuts[1:]):
            yield split[start] != last, batch.slice(start, end - start)
            last = split[start]


def begins(batch: pa.RecordBatch, odd: int) -> tuple[np.ndarray, int]:
    """Which lines begin a record, and the state after them; empty lines between records do not count."""
    ends = np.cumsum(batch["quotes"].to_numpy()) + odd
    before = np.concatenate([[odd], ends[:-1]])
    return (before % 2 == 0) & ~np.asarray(batch["blank"]), int(ends[-1] % 2)


def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: its quotes' parity and its records when entered outside and inside a field."""
    found: list[list[int]] = []
    for new, batch in by_split(batches):
        if new:
            found.append([batch["split"][0].as_py(), 0, 0, 0])
        row = found[-1]
        outside, after = begins(batch, row[1])
        inside, _ = begins(batch, 1 - row[1])
        found[-1] = [row[0], after, row[2] + int(outside.sum()), row[3] + int(inside.sum())]
    columns = np.array(found, np.int64).reshape(-1, 4).T
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["split", "odd", "outside", "inside"])


def read_records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(record_no, record): the records of all files under ``path``, numbered from 0 by file name and place.

    Only newlines end lines. Empty lines between records are passed over. A quote that is
    never closed makes the rest of its file one record. The encoding must keep ASCII.
    """
    text = F.decode(F.col("value").cast("binary"), encoding)
    quotes = F.octet_length("value") - F.octet_length(F.replace(F.col("value"), F.lit('"')))
    start = F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), start.alias("start"), F.xxhash64("_metadata.file_path", start).alias("split"),
        quotes.alias("quotes"), F.col("value").isin("", "\r").alias("blank"), text.alias("text"))
    counts = lines.select("split", "quotes", "blank").mapInArrow(
        count_records, "split long, odd long, outside long, inside long")
    # One row per split from here on, of which a file has one for each 128 MB or so.
    places = lines.select("split", "file", "start").distinct()
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    entered = counts.join(places, "split").withColumn("state", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    own = F.when(F.col("state") == 1, F.col("inside")).otherwise(F.col("outside"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum(own).over(earlier), F.lit(0))
    states = {r["split"]: (r["state"], r["first"], r["start"])
              for r in entered.select("split", "state", first.alias("first"), "start").toLocalIterator()}
    shared = spark.sparkContext.broadcast(states)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records, and with ``part`` those pieces that a neighbouring split continues."""
        def piece(number: int, lines: list[str], part: int | None) -> pa.RecordBatch:
            return rows([number], ["\n".join(lines)], part)

        def rows(numbers: list[int], records: list[str], part: int | None = None) -> pa.RecordBatch:
            parts = pa.nulls(len(records), pa.int64()) if part is None else pa.array([part] * len(records), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(records, pa.string()), parts],
                                              ["record_no", "record", "part"])

        held: list[str] = []
        number = odd = begin = 0
        entered_inside = False
        for new, batch in by_split(batches):
            if new:
                if held:
                    yield piece(number, held, begin if odd or entered_inside else None)
                odd, number, begin = shared.value[batch["split"][0].as_py()]
                # The record before the split's first one goes on here.
                held, number, entered_inside = [], number - 1, bool(odd)
            starts, odd = begins(batch, odd)
            at = np.flatnonzero(starts).tolist()
            lines = batch["text"].to_pylist()
            if not at:
                held += lines if held or entered_inside else []
                continue
            if held or entered_inside:
                yield piece(number, held + lines[:at[0]], begin if entered_inside else None)
            entered_inside = False
            whole = ["\n".join(lines[a:b]) for a, b in zip(at, at[1:])]
            yield rows(list(range(number + 1, number + 1 + len(whole))), whole)
            number += len(at)
            held = lines[at[-1]:]
        if held:
            yield piece(number, held, begin if odd or entered_inside else None)

    out = fresh_path(spark, "csv-records")
    lines.select("split", "quotes", "blank", "text").mapInArrow(cut, "record_no long, record string, part long").write.parquet(out)
    found = spark.read.parquet(out)
    pieces = F.array_sort(F.collect_list(F.struct("part", "record")))
    joined = found.filter("part is not null").groupBy("record_no").agg(
        F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record"))
    return found.filter("part is null").select("record_no", "record").union(joined)


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """(record_no, fields...) of CSV records; a field that does not fit its type is null.

    A carriage return after the last field is taken for a part of the line end.
    A field without quotes is null if empty, one with quotes is an empty text.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "emptyValue": EMPTY, "mode": "PERMISSIVE"}
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    parsed = records.select("record_no", F.from_csv(F.regexp_replace("record", r"\r\z", ""), fields, options).alias("r"))
    texts = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    field = lambda name: F.when(F.col(f"r.{name}") == EMPTY, "").otherwise(F.col(f"r.{name}")) if name in texts else F.col(f"r.{name}")
    return parsed.select("record_no", *(field(f.name).alias(f.name) for f in schema))
