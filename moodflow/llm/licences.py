"""Short licence notices in texts, exact phrases and notices with a few typing errors.

A notice with at most ``k`` edits leaves one of ``k + 1`` pieces of it untouched. The
pieces are looked up exactly in the text's words; only around a hit does the ``regex``
library search for the whole notice with bounded errors. The words that name the licence
must be right, or one short name would pass for another.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import ALNUM, Words, find_words
from moodflow.session import ship_package

#: Phrases whose words must stand side by side, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may hold errors: their label, and the words that name the licence, which may not.
NOTICES = {
    "licensed under the apache license version 2 0": ("apache", "apache"),
    "released under the mit license": ("mit", "mit"),
    "licensed under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person": ("mit", "free of charge"),
    "licensed under the gnu general public license": ("gpl", "general public"),
    "licensed under the gnu lesser general public license": ("lgpl", "lesser general public"),
    "licensed under the gnu affero general public license": ("agpl", "affero general public"),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "released under the mpl license": ("mpl", "mpl"),
    "licensed under the eclipse public license": ("epl", "eclipse"),
    "distributed under the boost software license": ("boost", "boost"),
    "redistribution and use in source and binary forms": ("bsd", "source and binary"),
    "released under the bsd license": ("bsd", "bsd"),
    "permission to use copy modify and or distribute this software": ("isc", "copy modify"),
    "licensed under a creative commons attribution": ("cc-by", "creative commons attribution"),
    "released into the public domain": ("public-domain", "public domain"),
}
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12


def joined_words(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space before each and one at the end, and where each word begins."""
    sizes = words.ends - words.starts
    begins = np.cumsum(sizes + 1) - sizes
    out = np.full(int(sizes.sum()) + len(sizes) + 1, 32, np.uint8)
    inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(begins, sizes) + inner] = words.data[np.repeat(words.starts, sizes) + inner]
    return out.tobytes(), begins


def places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def compiled(notice: str) -> tuple[regex.Pattern, int, list[tuple[bytes, int]]]:
    """The notice's pattern with bounded errors, the bound, and its exact pieces with their offsets."""
    edits = len(notice) // CHARS_PER_EDIT
    cuts = np.linspace(0, len(notice), edits + 2).astype(int).tolist()
    pieces = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
    return regex.compile(b"(?b)(?:" + notice.encode() + b"){e<=%d}" % edits), edits, pieces


def notice_places(text: bytes, edges: list[int]) -> Iterator[tuple[int, int, str, float]]:
    """(start, stop, label, similarity) of the notices in ``text``.

    ``edges`` are where its documents begin, and its length; no notice crosses them.
    """
    for notice, (label, name) in NOTICES.items():
        pattern, edits, pieces = compiled(notice)
        # Where the notice would begin, and the last piece that says so.
        hits: dict[int, int] = {}
        for piece, offset in pieces:
            hits |= {at - offset: at for at in places(text, piece)}
        reached = 0
        for begin, at in sorted(hits.items()):
            if at < reached:
                continue
            doc = max(bisect_right(edges, at), 1)
            match = pattern.search(text, max(edges[doc - 1], reached, begin - edits),
                                   min(edges[doc] - 1, begin + len(notice) + 2 * edits))
            if match and b" %s " % name.encode() in b" %s " % match[0]:
                yield match.start(), match.end(), label, 1 - sum(match.fuzzy_counts) / len(notice)
                reached = match.end()


def scan(words: Words) -> dict[int, tuple[list[int], set[str], list[tuple[int, int, str]], float]]:
    """By row: starts of exact phrases, their labels, notices as (first word, last word, label), best score."""
    text, begins = joined_words(words)
    edges = np.unique(np.append(begins, len(text))[words.row_words]).tolist()
    rows = words.rows()
    found: dict[int, tuple] = {}

    def row_of(first: int, last: int) -> tuple | None:
        if rows[first] != rows[last]:
            return None
        return found.setdefault(int(rows[first]), ([], set(), [], [0.0]))

    for phrase, label in PHRASES.items():
        for at in places(text, b" %s " % phrase.encode()):
            first = int(np.searchsorted(begins, at + 1))
            row = row_of(first, first + phrase.count(" "))
            if row:
                row[0].append(first)
                row[1].add(label)
                row[3][0] = 1.0
    for start, stop, label, score in notice_places(text, edges):
        first, last = (int(np.searchsorted(begins, x, "right")) - 1 for x in (start + (text[start] == 32), stop - 1))
        row = row_of(max(first, 0), last)
        if row:
            row[2].append((first, last, label))
            row[3][0] = max(row[3][0], score)
    return found


def licence_notices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score, notices) of every text.

    Words are numbered from 0. ``n_base`` counts the exact phrases, ``first_word`` and
    ``last_word`` are where the first and the last of them begin. ``notices`` are spans of
    words with their label. A null text counts as empty; rows without a find have no
    labels and a score of 0.
    """
    ship_package(docs.sparkSession)
    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column(1), ALNUM):
                n = len(words.counts)
                rows = [(0, None, None, "", "", 0.0, [])] * n
                for i, (starts, base, notices, best) in scan(words).items():
                    zero = int(words.row_words[i])
                    rows[i] = (len(starts), min(starts) - zero if starts else None, max(starts) - zero if starts else None,
                               ",".join(sorted(base)), ",".join(sorted(base | {x[2] for x in notices})), best[0],
                               [{"first": a - zero, "last": b - zero, "label": x} for a, b, x in sorted(notices)])
                kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64(), span]
                columns = [pa.array(list(x), k) for x, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, n), pa.array(words.counts, pa.int64()), *columns], names)

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                "labels string, score double, notices array<struct<first: long, last: long, label: string>>")
