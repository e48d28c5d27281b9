"""Token ids of whole text columns under a byte-level BPE tokenizer file.

Byte-level BPE first splits a text into pieces (words with their space, numbers,
punctuation, white space) and then encodes each piece on its own. The split is done on
arrays of characters here, and each distinct piece is encoded once and remembered, so the
tokenizer itself only sees new words. The ids are those of the ``tokenizers`` library.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from moodflow.llm.words import mix, text_chunks

OTHER, LETTER, NUMBER, SPACE = range(4)
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay with a leading apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
MOST_PIECES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def char_classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[SPACES] = SPACE
    return table


def piece_starts(chars: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of the rows begin; ``row_starts`` are the non-empty rows' first characters."""
    kind = char_classes()[chars]
    begins = np.zeros(len(chars) + 1, bool)
    begins[row_starts] = begins[-1] = True
    run = np.ones(len(chars), bool)
    run[1:] = kind[1:] != kind[:-1]
    run |= begins[:-1]
    start = run.copy()
    # The last white-space character before a word: a plain space joins the word, others stand alone.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:-1])
    start[last] = True
    joined = last[chars[last] == 32]
    start[joined + 1] = False
    quote = np.flatnonzero((chars == 39) & start)
    for ending in ENDINGS:
        size = len(ending)
        at = quote[quote + size < len(chars)]
        for k, letter in enumerate(ending, 1):
            at = at[(chars[at + k] == ord(letter)) & ~begins[at + k]]
        start[at + 1] = False
        after = at[at + size + 1 < len(chars)] + size + 1
        plain = after[(kind[after] != SPACE) | run[after]]
        start[plain[~((kind[plain - 1] == SPACE) & (chars[plain - 1] == 32))]] = True
    return np.flatnonzero(start)


class TokenIds:
    """Encodes columns with the tokenizer file at ``path``; one per worker process."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.spans = np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        coded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(pieces))
        ends = np.cumsum(counts) + len(self.ids)
        self.ids = np.concatenate([self.ids, np.array(coded.ids, np.uint32)])
        self.keys = np.concatenate([self.keys, keys])
        self.spans = np.concatenate([self.spans, np.stack([ends - counts, counts], axis=1)])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.spans = self.keys[order], self.spans[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, row ranges) of consecutive rows; a null text has no ids."""
        for row, data, offsets in text_chunks(column, 1 << 20):
            text = data.tobytes().decode()
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            if not len(chars):
                yield row, np.zeros(0, np.uint32), lead
                continue
            starts = piece_starts(chars, lead[:-1][lead[:-1] < lead[1:]])
            ends = np.append(starts[1:], len(chars))
            power = np.cumprod(np.full(int((ends - starts).max()), _BASE))
            place = np.arange(len(chars)) - np.repeat(starts, ends - starts)
            hashes = mix(np.add.reduceat((chars.astype(np.uint64) + np.uint64(1)) * power[place], starts))
            keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.keys) > MOST_PIECES:
                self.forget()
            at = np.searchsorted(self.keys, keys)
            new = np.ones(len(keys), bool)
            inside = at < len(self.keys)
            new[inside] = self.keys[at[inside]] != keys[inside]
            if new.any():
                self.learn(keys[new], [text[a:b] for a, b in zip(starts[first[new]], ends[first[new]])])
                at = np.searchsorted(self.keys, keys)
            begin, count = self.spans[at[inverse]].T
            ranges = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(begin - ranges[:-1], count) + np.arange(ranges[-1])]
            yield row, ids, ranges[np.searchsorted(starts, lead)]


@cache
def worker_tokenizer(path: str) -> TokenIds:
    return TokenIds(path)
