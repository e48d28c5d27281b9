"""Words and word shingles of whole Arrow text columns, without a loop over words.

A batch is handled as one byte buffer. UTF-8 keeps every non-ASCII character in bytes
of 0x80 and above, so word rules that treat all non-ASCII characters alike can be
decided byte by byte. Work is cut into chunks of a few megabytes, which bounds the
temporary arrays; one longer document makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that consist of ASCII letters, digits and non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x41:0x5B] = ALNUM[0x80:] = True

#: Bytes of words that are separated by ASCII white space only.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """The words of some consecutive rows: byte ranges in ``data`` and the rows' word ranges."""

    first_row: int
    data: np.ndarray
    row_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_words: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_words)

    def rows(self) -> np.ndarray:
        """The row (from 0 in this chunk) of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; a null text is an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(column: pa.Array, word_bytes: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words (longest runs of ``word_bytes``) of every text, with A-Z in lower case."""
    for row, data, offsets in text_chunks(column, chunk_bytes):
        data = LOWER[data]
        inside = word_bytes[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        before = np.concatenate([[False], inside])[:-1] & ~breaks[:-1]
        after = np.concatenate([inside, [False]])[1:] & ~breaks[1:]
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes, from one running polynomial over the chunk."""
    n = len(words.data)
    if len(_powers[0]) < n + 1:
        size = max(n + 1, min(2 * n, CHUNK_BYTES))
        _powers[0] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
        _powers[1] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE_INVERSE)]))
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * _powers[0][:n], out=running[1:])
    return mix((running[words.ends] - running[words.starts]) * _powers[1][words.starts])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``size``-word shingles as sorted 64-bit hashes, and the rows' ranges.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes, rows, counts = word_hashes(words), words.rows(), words.counts
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total += hashes[k:len(total) + k] * np.uint64(2 * k + 3) ** np.uint64(5)
    whole = rows[:len(total)] == rows[size - 1:] if len(total) else np.zeros(0, bool)
    keys, owner = mix(total[whole]), rows[:len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        lone = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            lone[has] += hashes[words.row_words[short[has]] + k] * np.uint64(2 * k + 5) ** np.uint64(7)
        keys = np.concatenate([keys, mix(lone + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    return keys, np.searchsorted(owner, np.arange(len(counts) + 1))
