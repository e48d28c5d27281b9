"""Short fingerprints of texts that tell how alike two texts are: one-permutation MinHash.

Each word shingle is hashed once. The top bits of the hash choose one of ``BINS`` bins, and a
bin keeps its smallest hash. An empty bin takes the value of the first filled bin in a fixed
random order of its own (optimal densification), so that texts with few shingles can be
compared too. Of each value only the lowest ``BITS`` bits are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.llm.words import NON_SPACE, find_words, mix, shingle_sets
from moodflow.session import ship_package

SHINGLE = 5
BINS = 512
BITS = 2
LONGS = BINS * BITS // 64


@cache
def donor_order() -> np.ndarray:
    """Row k holds the k-th bin that each empty bin asks for a value."""
    random = np.random.default_rng(2017).random((BINS, BINS))
    return np.argsort(random, axis=1).T


def densify(values: np.ndarray, filled: np.ndarray) -> None:
    """Fill the empty bins of all rows that have a filled one."""
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for donors in donor_order():
        if not len(rows):
            return
        found = filled[rows, donors[bins]]
        values[rows[found], bins[found]] = values[rows[found], donors[bins[found]]]
        rows, bins = rows[~found], bins[~found]


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """``LONGS`` numbers for each text, none for a text without words (or null)."""
    found = []
    for words in find_words(texts, NON_SPACE):
        keys, ranges = shingle_sets(words, SHINGLE)
        rows = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
        bins = (keys >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        # A row's hashes ascend, so a bin's first one is its smallest.
        first = np.ones(len(keys), bool)
        first[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
        values = np.zeros((len(ranges) - 1, BINS), np.uint64)
        filled = np.zeros(values.shape, bool)
        values[rows[first], bins[first]] = keys[first]
        filled[rows[first], bins[first]] = True
        densify(values, filled)
        kept = mix(values + np.arange(BINS, dtype=np.uint64)).astype(np.uint8)
        bits = (kept[:, :, None] >> np.arange(BITS, dtype=np.uint8)) & 1
        packed = np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little").view("<i8")
        has_words = np.diff(ranges) > 0
        ends = np.concatenate([[0], np.cumsum(has_words * LONGS)])
        found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(packed[has_words].ravel())))
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))


def fingerprints(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """``docs`` with the texts in ``columns`` replaced by their fingerprints.

    Words end at ASCII white space, and A-Z count as a-z. A text of fewer than five words is
    one shingle. A text without words, and null, has an empty fingerprint. Other columns
    stay as they are, and equal texts have equal fingerprints.
    """
    ship_package(docs.sparkSession)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprints(x) if name in columns else x for name, x in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(found, batch.schema.names)

    kind = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField(f.name, kind) if f.name in columns else f for f in docs.schema])
    return docs.mapInArrow(replace, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated share of shingles that two texts have in common, from their fingerprints.

    Unequal values agree in their kept bits by chance; the share that does is taken out. Two
    texts without words are alike, one without words is unlike any other.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    # A value differs if any of its two bits does; each such value leaves one bit.
    lower = sum(1 << i for i in range(0, 64, BITS))
    differs = F.zip_with(a, b, lambda x, y: (x.bitwiseXOR(y)).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1)))
    unequal = F.aggregate(differs, F.lit(0), lambda n, x: n + F.bit_count(x.bitwiseAND(F.lit(lower))))
    chance = 0.5 ** BITS
    share = F.greatest(F.lit(0.0), (1 - unequal / BINS - chance) / (1 - chance))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(share)


def as_text(fingerprint: Column | str) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
