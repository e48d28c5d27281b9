"""Toxicity scores of whole texts from a recurrent network over overlapping windows.

A text is as toxic as its worst window. Labels belong to whole texts, so training picks
each text's worst window under the present network and learns the text's label from it.
Every labelled text stays in training, also one that looks harmless at first: it may be in
a language with few toxic texts. Against learning single texts by heart, words are left out
at random and the vectors of words and characters are drawn back to where they began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.gated_network import Adam, Network, sigmoid, windows, word_inputs
from moodflow.llm.words import ALNUM, find_words
from moodflow.session import ship_package

#: At most so many labelled texts of each class train the network.
TRAIN_TEXTS = 1500
#: Words in fewer training texts than this are known by their characters only.
LEAST_TEXTS = 4
PICKS, STEPS, BATCH = 8, 80, 64
#: Bytes of training texts that are cut into words at a time; temporary arrays are many times as large.
FIT_BYTES = 1 << 17
#: Windows that a fit scores at a time.
FIT_WINDOWS = 1024
#: Share of a window's words that a training step leaves out, lest the network learns texts by heart.
LEFT_OUT = 0.3
#: Words with log-odds below this start without a meaning of their own.
LEAST_ODDS = 2.8
#: Words and characters learn so much slower than the rest; there are few texts for each of them.
TABLE_RATE = 0.1
#: Share of the way back to its first value that a vector of words or characters goes in each step.
DRAWN_BACK = 0.003


def telling_words(hashes: np.ndarray, at: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that stand in enough texts, and the meaning that each starts with."""
    # Texts in which each word stands, by class.
    owner = np.zeros(len(hashes), np.int64)
    owner[at[at >= 0]] = np.broadcast_to(rows, at.shape)[at >= 0]
    known, code = np.unique(hashes, return_inverse=True)
    pairs = np.unique(code * np.int64(len(toxic)) + owner)
    word, bad = pairs // len(toxic), toxic[pairs % len(toxic)] == 1
    yes, no = (np.bincount(word[x], minlength=len(known)) for x in (bad, ~bad))
    often = yes + no >= LEAST_TEXTS
    # Log-odds with a prior of two texts at the overall rate, so that chance says little about rare words.
    rate = toxic.mean()
    odds = np.log((yes + 2 * rate) / (no + 2 * (1 - rate))) - np.log(rate / (1 - rate))
    order = np.argsort(odds[often], kind="stable")
    return known[often][order], (odds[often][order] - LEAST_ODDS).clip(0, 3).astype(np.float32)


def fit(texts: list[str | None], toxic: np.ndarray, seed: int = 1) -> Network | None:
    """Train on whole texts with labels 0 and 1; None if a class has no text with words."""
    hashes, chars, at, rows = [], [], [], []
    words_so_far = rows_so_far = 0
    for words in find_words(pa.array(texts, pa.string()), ALNUM, FIT_BYTES):
        h, c = word_inputs(words)
        r, a = windows(words)
        hashes.append(h)
        chars.append(c)
        at.append(np.where(a >= 0, a + np.int32(words_so_far), np.int32(-1)))
        rows.append(r + rows_so_far)
        words_so_far, rows_so_far = words_so_far + len(h), rows_so_far + len(words.counts)
    if not rows or len(set(toxic[np.unique(np.concatenate(rows))])) < 2:
        return None
    hashes, chars, at, rows = np.concatenate(hashes), np.concatenate(chars, 1), np.concatenate(at, 1), np.concatenate(rows)
    network = Network(*telling_words(hashes, at, rows, toxic), seed)

    pick, adam = np.random.default_rng(seed), Adam(network.weights, 0.01)
    word_rows = network.word_rows(hashes).astype(np.int32)
    del hashes
    began = {"words": network.weights["words"].copy(), "chars": np.float32(0)}
    # The first pick goes by the words' own log-odds.
    logits = np.where(at >= 0, network.weights["words"][word_rows[at], 0], 0).sum(0) - 0.5
    for _ in range(PICKS):
        order = np.lexsort((-logits, rows))
        worst = order[np.concatenate([[True], rows[order][1:] != rows[order][:-1]])]
        bad = toxic[rows[worst]] == 1
        share = np.where(bad, 0.5 / bad.sum(), 0.5 / (~bad).sum())
        for some in pick.choice(worst, (STEPS, BATCH), p=share):
            a = np.where(pick.random((len(at), len(some))) < LEFT_OUT, -1, at[:, some])
            a[0] = np.where((a < 0).all(0), at[0, some], a[0])
            logit, kept = network.forward(network.vectors(word_rows[a], chars[:, a]), a >= 0, keep=True)
            slope = ((sigmoid(logit) - toxic[rows[some]]) / len(some)).astype(np.float32)
            slopes, d_x = network.backward(slope, kept)
            d_x = TABLE_RATE * d_x * (a >= 0)[..., None]
            slopes |= {k: np.zeros_like(network.weights[k]) for k in began}
            np.add.at(slopes["words"], word_rows[a], d_x)
            slopes["words"][-1] = 0
            for side in chars[:, a]:
                np.add.at(slopes["chars"], side, d_x)
            adam.update(slopes)
            for k, first in began.items():
                network.weights[k] -= DRAWN_BACK * (network.weights[k] - first)
        logits = network.score(word_rows, chars, at, FIT_WINDOWS)
    return network


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAIN_TEXTS) -> tuple[list, np.ndarray]:
    """Up to ``most`` texts of each class, those with the smallest id hashes.

    ``docs`` has id and text, ``labels`` id and toxic. Only the chosen ids meet the texts.
    """
    order = F.xxhash64("id")
    chosen = [labels.filter(F.col("toxic") == k).orderBy(order, "id").limit(most) for k in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "toxic").orderBy("toxic", "text").collect()
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64)


def toxicity_scores(docs: DataFrame, network: Network | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every text, from 0 to 1. Null and empty texts, and all texts without a network, score 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for words in find_words(batch.column(1), ALNUM):
                worst = np.zeros(len(words.counts))
                if model is not None and len(words.starts):
                    hashes, chars = word_inputs(words)
                    rows, at = windows(words)
                    logits = model.score(model.word_rows(hashes), chars, at)
                    np.maximum.at(worst, rows, sigmoid(logits))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first_row, len(worst)), pa.array(worst)],
                                                 ["id", "score"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
