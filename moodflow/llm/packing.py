"""Packing tokenised documents into sequences of a fixed length: best-two-fit.

A sequence is filled greedily with the longest piece that still fits. Then its smallest
piece gives way to two unpacked pieces if those fill the widened gap more tightly.
Lengths are whole numbers up to the sequence length, so a task needs only the pieces by
length: bit sets answer both questions at once for all lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables
from moodflow.llm.token_ids import worker_tokenizer
from moodflow.session import ship_package

PIECES_PER_TASK = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, *,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]): each document's ids and ``end_id``, cut to ``length``.

    Only a document's first piece can be shorter than ``length``. A null text counts as
    empty and gives the end id alone. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_tokenizer(tokenizer)
        for batch in batches:
            for row, ids, ranges in coder.encode(batch.column(1)):
                total = np.diff(ranges) + 1
                pieces = -(-total // length)
                owner = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (total - (pieces - 1) * length)[owner]
                start = np.where(piece == 0, 0, first + (piece - 1) * length)
                size = np.where(piece == 0, first, length)
                ids = np.insert(ids.astype("<u4"), ranges[1:], end_id)
                begin = (ranges[:-1] + np.arange(len(total)))[owner] + start
                raw = [memoryview(ids[a:a + n]).cast("B") for a, n in zip(begin.tolist(), size.tolist())]
                columns = [batch.column(0).slice(row, len(total)).take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(size), pa.array([zlib.crc32(x) for x in raw], pa.int64())]
                if with_ids:
                    columns.append(pa.array([bytes(x) for x in raw], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; lengths are from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 1), "right").tolist()
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    have = sum(1 << n for n in range(1, capacity + 1) if left[n])
    mirror = sum(1 << (capacity - n) for n in range(1, capacity + 1) if left[n])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def change(n: int, by: int) -> None:
        nonlocal have, mirror
        if left[n] == 0 or left[n] + by == 0:
            have ^= 1 << n
            mirror ^= 1 << (capacity - n)
        left[n] += by

    number = 0
    while have:
        gap, taken = capacity, []
        while fits := have & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            taken.append(n)
            change(n, -1)
            gap -= n
        smallest = taken[-1]
        for wanted in range(gap + smallest, smallest, -1) if gap else ():
            # Lengths n for which wanted - n is there too; a length with itself needs two pieces.
            pairs = have & (mirror >> (capacity - wanted))
            if wanted % 2 == 0 and left[wanted // 2] == 1:
                pairs &= ~(1 << wanted // 2)
            if pairs:
                n = pairs.bit_length() - 1
                change(n, -1)
                change(wanted - n, -1)
                change(smallest, 1)
                taken[-1:] = [n, wanted - n]
                break
        at = 0
        for n in taken:
            # A length's pieces are given out from its last to its first, whatever was put back.
            ends[n] -= 1
            row = order[ends[n]]
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` (with id, piece and length) with their sequence_id and offset in it.

    Pieces are dealt to tasks of bounded size by a hash of id and piece, so one very long
    document is spread too. Each task leaves at most a few unfilled sequences. An empty
    table gives an empty result.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("id", "piece"), F.lit(tasks)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (rows.pop("task").to_numpy() << 32) + sequence
        rows["offset"] = offset
        return rows

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("task").applyInPandas(fill, schema)


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a sequence; see the two steps above."""
    tables = Tables(docs.sparkSession, "packing")
    return pack(tables.write(token_pieces(docs, tokenizer, length)), length)
