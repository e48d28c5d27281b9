"""Exact nearest words by cosine similarity.

Query words and candidates are each cut into tiles of bounded size. Every pair of tiles is
scored in one group with one matrix product and keeps its own top k per word; a final
ranking per word merges them. No table of word pairs is ever materialised, and a task
holds one tile of each side, whatever the size of the tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.session import ship_package

# Rows of a tile on either side.
TILE_ROWS = 2_048


def _top_k(q_words, q_mat, c_words, c_mat, k):
    """Rows (word, rank, neighbour, cosine) of the k best candidates per query word."""
    out_w, out_r, out_n, out_c = [], [], [], []
    if len(c_words) == 0 or len(q_words) == 0:
        return out_w, out_r, out_n, out_c
    q_norm = np.linalg.norm(q_mat, axis=1)
    sims = (q_mat @ c_mat.T) / np.where(q_norm == 0, 1.0, q_norm)[:, None]
    index = {w: i for i, w in enumerate(c_words)}
    for r, word in enumerate(q_words):
        if q_norm[r] == 0:
            continue
        s = sims[r].copy()
        j = index.get(word)
        if j is not None:
            s[j] = -np.inf
        kk = min(k, int(np.isfinite(s).sum()))
        if kk <= 0:
            continue
        cut = np.partition(s, len(s) - kk)[len(s) - kk]
        cand = np.nonzero(s >= cut)[0]
        order = cand[np.lexsort((cand, -s[cand]))][:kk]
        for rank, c in enumerate(order, 1):
            out_w.append(word)
            out_r.append(rank)
            out_n.append(c_words[c])
            out_c.append(float(s[c]))
    return out_w, out_r, out_n, out_c


def _candidate_arrays(rows):
    rows = sorted(rows, key=lambda r: r[0].encode("utf-8"))
    words = [r[0] for r in rows]
    mat = np.asarray([r[1] for r in rows], dtype=np.float64).reshape(len(rows), -1)
    norm = np.linalg.norm(mat, axis=1)
    keep = norm > 0
    words = [w for w, ok in zip(words, keep) if ok]
    mat = mat[keep] / norm[keep][:, None]
    return words, mat


def nearest_words(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 5
                  ) -> DataFrame:
    """For each (word, vector) of ``queries``: its k most similar candidate words.

    Ties are broken by candidate word in byte order; all-zero candidates are skipped.
    Rows are repeated once per tile of the other side, never per pair.
    """
    ship_package(spark)
    n_cand = max(1, -(-candidates.count() // TILE_ROWS))
    n_query = max(1, -(-queries.count() // TILE_ROWS))
    cand = candidates.select(
        "word", "vector",
        F.pmod(F.xxhash64("word"), F.lit(n_cand)).alias("_ctile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query - 1).cast("long"))).alias("_qtile"),
        F.lit(1).alias("_side"))
    qry = queries.select(
        "word", "vector",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cand - 1).cast("long"))).alias("_ctile"),
        F.pmod(F.xxhash64("word"), F.lit(n_query)).alias("_qtile"),
        F.lit(0).alias("_side"))
    both = cand.unionByName(qry)
    partial_schema = "word string, rank int, neighbour string, cosine double"

    def per_tile(pdf):
        import pandas as pd

        c = pdf[pdf["_side"] == 1]
        q = pdf[pdf["_side"] == 0]
        if c.empty or q.empty:
            return pd.DataFrame({"word": [], "rank": [], "neighbour": [], "cosine": []})
        words, mat = _candidate_arrays(list(zip(c["word"], c["vector"])))
        qm = np.asarray(list(q["vector"]), dtype=np.float64).reshape(len(q), -1)
        w, r, n, cs = _top_k(list(q["word"]), qm, words, mat, k)
        return pd.DataFrame({"word": w, "rank": r, "neighbour": n, "cosine": cs})

    partial = both.groupBy("_qtile", "_ctile").applyInPandas(per_tile, partial_schema)
    w = Window.partitionBy("word").orderBy(F.col("cosine").desc(), F.col("neighbour").asc())
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)
