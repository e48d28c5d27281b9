"""Token sequences written in training order, ready for sequential, resumable reads.

Documents are tokenised and cut into sequences of one length. A keyed permutation gives
every sequence its global slot: a Feistel network over the next power of four, walked
again while it leaves the range. Any slot can thus be computed from the key alone. Shards
hold consecutive slots as records of one size, so that slot ``s`` lies in shard
``s // per_shard`` at byte ``s % per_shard * stride``, and a reader resumes by number.
"""

from __future__ import annotations

import lzma
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables
from moodflow.llm.token_ids import worker_tokenizer
from moodflow.llm.words import mix
from moodflow.session import fresh_path, ship_package

ROUNDS = 6
#: Sequences are compressed one by one, as each goes its own way; the settings suit numbers of two bytes.
PAIRS_OF_BYTES = [{"id": lzma.FILTER_LZMA1, "preset": 1, "lc": 0, "lp": 1, "pb": 1, "dict_size": 1 << 16}]


def slots(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The places of ``index`` (numbers below ``count``) under the permutation that ``key`` names."""
    half = np.uint64(max(1, -(-max(1, int(count - 1).bit_length()) // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)) * np.uint64(ROUNDS + 1))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """(part, n, doc_ids, ids): the texts of each input partition, joined and cut to ``length``.

    ``end_id`` follows every document and fills up the partition's last sequence. ``ids``
    are unsigned 16-bit numbers, compressed, as they travel through a shuffle.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, n = worker_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        ids, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

        def out(rows: int) -> pa.RecordBatch:
            zipped = [lzma.compress(ids[i * length:(i + 1) * length].tobytes(), lzma.FORMAT_RAW, filters=PAIRS_OF_BYTES) for i in range(rows)]
            names = [owners[i * length:(i + 1) * length] for i in range(rows)]
            names = [x[np.concatenate([[True], x[1:] != x[:-1]])] for x in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, part, np.int32)), pa.array(np.arange(n, n + rows)),
                 pa.array(names, pa.list_(pa.int64())), pa.array(zipped, pa.binary())], ["part", "n", "doc_ids", "ids"])

        for batch in batches:
            for row, found, ranges in coder.encode(batch.column(1)):
                counts = np.diff(ranges) + 1
                doc_ids = np.asarray(batch.column(0).slice(row, len(counts)))
                ids = np.concatenate([ids, np.insert(found, ranges[1:], end_id).astype(np.uint16)])
                owners = np.concatenate([owners, np.repeat(doc_ids, counts)])
                if rows := len(ids) // length:
                    yield out(rows)
                    ids, owners, n = ids[rows * length:], owners[rows * length:], n + rows
        if len(ids):
            fill = length - len(ids)
            ids = np.concatenate([ids, np.full(fill, end_id, np.uint16)])
            owners = np.concatenate([owners, np.full(fill, owners[-1])])
            yield out(1)

    return docs.mapInArrow(cut, "part int, n long, doc_ids array<long>, ids binary")


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, *, key: int, length: int = 2048,
                         per_shard: int = 8192, end_id: int = 50256, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Write the shards to ``folder``; (slot, shard, at, ids_crc32, doc_ids) of every sequence.

    ``at`` is the record's first byte in its shard. Shards are written under a name of the
    attempt's own and then renamed, so a repeated task does no harm. Null texts count as
    empty; an empty table writes nothing. The vocabulary must fit 16 bits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = Tables(spark, "training-order")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = tables.write(token_sequences(docs, tokenizer, length, end_id))
    # One number for each task of the step before.
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    count, first = 0, {}
    for part in sorted(sizes):
        first[part], count = count, count + sizes[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.array([first[p] for p in batch.column(0).to_pylist()], np.int64) + np.asarray(batch.column(1))
            slot = slots(at, count, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), pa.array(slot // per_shard), batch.column(2), batch.column(3)],
                ["slot", "shard", "doc_ids", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root)
        shard, sink, own, stride = None, None, "", 2 * length

        def finish() -> None:
            if sink is not None:
                sink.close()
                files.move(own, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            sums = []
            for number, zipped in zip(batch.column(1).to_pylist(), batch.column(3)):
                if number != shard:
                    finish()
                    shard, own = number, f"{root}/_{number:06d}-{uuid.uuid4().hex}"
                    sink = files.open_output_stream(own)
                raw = lzma.decompress(zipped.as_py(), lzma.FORMAT_RAW, filters=PAIRS_OF_BYTES)
                sink.write(raw)
                sums.append(zlib.crc32(raw))
            slot = np.asarray(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slot % per_shard * stride), pa.array(sums, pa.int64()),
                 batch.column(2)], ["slot", "shard", "at", "ids_crc32", "doc_ids"])
        finish()

    placed = rows.mapInArrow(place, "slot long, shard long, doc_ids array<long>, ids binary")
    shards = max(1, -(-count // per_shard))
    written = (placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot")
               .mapInArrow(write, "slot long, shard long, at long, ids_crc32 long, doc_ids array<long>"))
    return tables.write(written)


def read_slots(folder: str, start: int, stop: int, length: int = 2048, per_shard: int = 8192) -> Iterator[np.ndarray]:
    """The sequences of slots ``start`` to ``stop``, each shard read in one go from where it begins."""
    files, root = file_system(folder)
    while start < stop:
        shard, skip = divmod(start, per_shard)
        some = min(stop - start, per_shard - skip)
        with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as source:
            data = source.read_at(some * 2 * length, skip * 2 * length)
        yield from np.frombuffer(data, np.uint16).reshape(-1, length)
        start += some


def new_shard_folder(docs: DataFrame) -> str:
    """An unused folder for shards in the shared work folder."""
    return fresh_path(docs.sparkSession, "shards")
