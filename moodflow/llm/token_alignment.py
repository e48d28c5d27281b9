"""Which tokens of one tokenizer stand where another one has its own, over a whole table.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a ``sentencepiece``
model. Both cut the same bytes: a space and the text. Byte offsets where tokens of both end
cut a text into groups, and two tokens are linked where their byte ranges overlap.

Most groups hold one token of each side with the same bytes. An array from A's ids to B's
ids with the same bytes, made once, tells them apart: their documents are counted in a
vector as long as A's vocabulary. Only the other links are pairs that Spark shuffles, and
each once for a block of documents.

Texts are cut at single spaces between two visible characters, where tokens of both sides
end. Each distinct part is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables
from moodflow.operators.blocks import numbers
from moodflow.session import ship_package

PART_END = re.compile(r"(?<=\S) (?=\S)")
BLOCK_PARTS = 500_000
MOST_PARTS = 500_000
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns parts of texts and remembers them; one per worker process."""

    def __init__(self, a_file: str, b_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_file)
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        # Where two pieces have the same bytes, the written one counts before the single byte.
        of_bytes = {raw: i for i, raw in enumerate(self.b_bytes) if self.b.is_byte(i)}
        of_bytes |= {raw: i for i, raw in enumerate(self.b_bytes) if not self.b.is_byte(i)}
        self.same = np.array([of_bytes.get(raw, -1) for raw in self.a_bytes])
        # A piece that goes on after a space could cross a part's end.
        self.whole = any("▁" in p.lstrip("▁") for p in pieces)
        self.sizes = [np.array([len(raw) for raw in side], np.int64) for side in (self.a_bytes, self.b_bytes)]
        self.most_ids = max(map(len, self.sizes))
        # Every id as text with each mark that can follow it.
        self.marked = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most_ids)], object)
        self.widths = np.array([len(text) for text in self.marked])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.written: list[str] = []
        self.figures = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)
        self.broken: list[int] = []

    def parts(self, text: str) -> list[str]:
        return [text] if self.whole else PART_END.split(text)

    def learn(self, parts: list[str]) -> None:
        """Align each part with the space before it, all parts at once along one line of bytes."""
        raw = [(" " + p).encode() for p in parts]
        coded = self.a.encode_batch([" " + p for p in parts], add_special_tokens=False)
        ids = [[e.ids for e in coded], self.b.encode(parts, num_threads=1)]
        joined = [[b"".join([side[i] for i in x]) for x in lists] for side, lists in zip((self.a_bytes, self.b_bytes), ids)]
        for k, (want, a, b) in enumerate(zip(raw, *joined)):
            if not want == a == b:
                self.broken.append(len(self.written) + k)
                raw[k], ids[0][k], ids[1][k] = b"", [], []
        part_ends = np.cumsum([len(x) for x in raw])
        flat = [np.fromiter(chain.from_iterable(x), np.int64) for x in ids]
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, flat)]
        # Between two neighbouring token ends of any side lie the shared bytes of one pair.
        cuts, group_ends = np.union1d(*ends), np.intersect1d(*ends)
        a, b = (x[np.searchsorted(end, cuts)] for x, end in zip(flat, ends))
        counts = [np.searchsorted(x, part_ends, "right") for x in (*ends, group_ends, cuts)]
        self.figures = np.concatenate([self.figures, np.diff(np.stack(counts, axis=1), axis=0, prepend=0)])
        self.links = np.concatenate([self.links, a * len(self.b_bytes) + b])

        group = [np.searchsorted(group_ends, end) for end in ends]
        last = [np.diff(g, append=-1) != 0 for g in group]
        texts = np.concatenate([x + self.most_ids * mark * end for x, end, mark in zip(flat, last, (1, 2))])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        line = "".join(self.marked[texts[order]].tolist())
        at = np.concatenate([[0], np.cumsum(self.widths[texts[order]])])[[0, *(counts[0] + counts[1])]].tolist()
        self.numbers |= {p: len(self.written) + k for k, p in enumerate(parts)}
        self.written += [line[i:j] for i, j in zip(at, at[1:])]

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's parts; none if the tokens of a side do not give back its bytes."""
        cut = [self.parts(t) if t else [] for t in texts]
        new = {p for parts in cut for p in parts} - self.numbers.keys()
        if new:
            self.learn(sorted(new))
        found = [np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts)) for parts in cut]
        return [x[:0] if self.broken and np.isin(x, self.broken).any() else x for x in found]


@cache
def worker_aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places starts, starts + 1, ... of every range, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values, pa.int32()))


def align_block(aligner: Aligner, docs: list[np.ndarray], vector: np.ndarray) -> tuple[dict, dict]:
    """Columns of the documents, and of the irregular pairs of all of them; ``vector`` gains the regular ones.

    ``refs`` and ``times`` are a document's distinct links and how often it has them. A
    regular link is named by its A id, others by their place among the pairs plus the size
    of A's vocabulary.
    """
    sizes = np.array([len(x) for x in docs])
    parts = np.concatenate([*docs, np.zeros(0, np.int64)])
    owner = np.repeat(np.arange(len(docs)), sizes)
    figures, links = aligner.figures, aligner.links
    columns = {name: np.bincount(owner, figures[parts, k], len(docs)).astype(np.int64) for k, name in enumerate(FIGURES)}
    written = aligner.written
    columns["groups"] = ["".join([written[i] for i in x.tolist()])[:-1] for x in docs]

    ends = np.cumsum(figures[:, 3])
    used = np.unique(parts)
    at = spread(ends[used] - figures[used, 3], figures[used, 3])
    a, b = np.divmod(links[at], len(aligner.b_bytes))
    regular = aligner.same[a] == b
    pairs, place = np.unique(links[at][~regular], return_inverse=True)
    names = np.zeros(len(links), np.int64)
    names[at] = a
    names[at[~regular]] = len(vector) + place
    counts = figures[parts, 3]
    width = len(vector) + len(pairs)
    keys, times = np.unique(np.repeat(owner, counts) * width + names[spread(ends[parts] - counts, counts)],
                            return_counts=True)
    of_doc, refs = np.divmod(keys, width)
    in_docs = np.bincount(refs, minlength=width)
    vector += in_docs[:len(vector)]
    per_doc = np.bincount(of_doc, minlength=len(docs))
    columns |= {"refs": lists(refs, per_doc), "times": lists(times, per_doc)}
    a, b = np.divmod(pairs, len(aligner.b_bytes))
    return columns, {"place": np.arange(len(pairs)), "a": a, "b": b, "docs": in_docs[len(vector):]}


@dataclass
class Alignment:
    """What :func:`align_tokenizers` finds.

    ``documents``: id, n_a, n_b, n_groups, n_links, n_best (links whose pair is in more
    documents than any other of its A id, or in as many), count_sum (documents with the
    link's pair, summed over the links), groups_sha256 and, if asked for, ``groups``.
    ``pairs``: a, b and the number of documents that hold them linked.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                     with_groups: bool = False, block_parts: int = BLOCK_PARTS) -> Alignment:
    """Align the tokens of ``a_file`` and ``b_file`` over all ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts whose bytes a
    side does not keep, have no tokens: their figures are 0, both strings empty. Repeated
    rows count as documents of their own. Other columns are not read. A task holds the
    parts of a block of documents, and of at least one whole document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = Tables(spark, "token-alignment")
    same = worker_aligner(a_file, b_file).same
    kind = dict(docs.dtypes)[id_col]
    texts = "groups_sha256 string" + ", groups string" * with_groups
    schema = (f"block long, id {kind}, {', '.join(f'{n} long' for n in FIGURES)}, {texts}, refs array<int>, "
              "times array<int>, place int, a int, b int, docs long, vector array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(a_file, b_file)
        vector = np.zeros(len(aligner.a_bytes), np.int64)
        names = [part.split()[0] for part in schema.split(", ")]
        block = TaskContext.get().partitionId() << 32
        ids, held, size = [], [], 0

        def rows(count: int, **columns) -> pa.RecordBatch:
            out = [pa.array(columns[n], type=t) if n in columns else pa.nulls(count, t) for n, t in zip(names, types)]
            return pa.RecordBatch.from_arrays(out, names)

        def finish() -> Iterator[pa.RecordBatch]:
            columns, pairs = align_block(aligner, held, vector)
            written = columns.pop("groups")
            columns["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in written]
            if with_groups:
                columns["groups"] = written
            yield rows(len(held), block=np.full(len(held), block), id=pa.concat_arrays(ids), **columns)
            yield rows(len(pairs["a"]), block=np.full(len(pairs["a"]), block), **pairs)

        types = None
        for batch in batches:
            types = types or [batch.schema.types[0] if n == "id" else arrow[n] for n in names]
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                if len(aligner.written) > MOST_PARTS and not held:
                    aligner.forget()
                ids.append(part.column(0))
                held += aligner.read(part.column(1).to_pylist())
                size += sum(map(len, held[-part.num_rows:]))
                if size >= block_parts:
                    yield from finish()
                    ids, held, size, block = [], [], 0, block + 1
        if held:
            yield from finish()
        if types:
            yield rows(1, vector=[vector])

    longs = dict.fromkeys(["block", *FIGURES, "docs"], pa.int64())
    ints = dict.fromkeys(["place", "a", "b"], pa.int32()) | dict.fromkeys(["refs", "times"], pa.list_(pa.int32()))
    arrow = longs | ints | {"groups_sha256": pa.string(), "groups": pa.string(), "vector": pa.list_(pa.int64())}

    found = tables.write(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema))
    in_blocks = found.filter("place is not null").select("block", "place", "a", "b", "docs")
    irregular = tables.write(in_blocks.groupBy("a", "b").agg(F.sum("docs").alias("docs")))
    vectors = found.filter("vector is not null").select(F.posexplode("vector").alias("a", "docs"))
    regular = tables.write(vectors.filter("docs > 0").groupBy("a").agg(F.sum("docs").alias("docs")))

    # Two numbers for each id of A's vocabulary, however many documents there are.
    most = regular.union(irregular.select("a", "docs")).groupBy("a").agg(F.max("docs").alias("most"))
    known = most.join(regular, "a", "left").toArrow()
    per_id = np.zeros((2, len(same)), np.int64)
    per_id[:, known["a"].to_numpy()] = known["docs"].fill_null(0).to_numpy(), known["most"].to_numpy()
    shared = spark.sparkContext.broadcast(per_id)
    counted = in_blocks.drop("docs").join(irregular, ["a", "b"]).select(
        F.col("block").alias("in_block"), "place", "a", "docs")
    kept = ["id", *FIGURES]
    last = ["groups_sha256", *["groups"] * with_groups]

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        docs_of, most_of = shared.value
        order = np.argsort(right["place"].to_numpy())
        irregular_docs = right["docs"].to_numpy()[order]
        counts = np.concatenate([docs_of, irregular_docs])
        best = np.concatenate([docs_of == most_of, irregular_docs == most_of[right["a"].to_numpy()[order]]])
        refs, times = (np.asarray(numbers(left[n]).flatten(), np.int64) for n in ("refs", "times"))
        owner = np.repeat(np.arange(left.num_rows), np.asarray(numbers(left["refs"]).value_lengths()))
        ends = np.searchsorted(owner, np.arange(left.num_rows + 1))
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        figures = [pa.array(total(times * best[refs])), pa.array(total(times * counts[refs]))]
        return pa.table([*(left[n] for n in kept), *figures, *(left[n] for n in last)],
                        [*kept, "n_best", "count_sum", *last])

    out = f"id {kind}, {', '.join(f'{n} long' for n in [*FIGURES, 'n_best', 'count_sum'])}, {texts}"
    rows = found.filter("refs is not null").select("block", *kept, *last, "refs", "times")
    documents = rows.groupBy("block").cogroup(counted.groupBy("in_block")).applyInArrow(look_up, out)
    partners = spark.createDataFrame(list(enumerate(same.tolist())), "a int, b int")
    return Alignment(documents, irregular.union(regular.join(partners, "a").select("a", "b", "docs")))
