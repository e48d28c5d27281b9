"""Features for the two models: mean-pooled vectors and fixed-length id sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators.blocks import map_with_vectors
from moodflow.operators.lookups import look_up

PAD_LENGTH = 40
POOL_CHUNK_TOKENS = 20_000


def lookup_vectors(tokens: DataFrame, dictionary: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Attach each token's stem and the stem's vector: (..., stem, hit, vector); misses get zeros.

    The dictionary gets the vectors first, so token rows are joined only once.
    """
    v = vectors.select(F.col("word").alias("stem"), F.col("vector").alias("_vec"))
    joined = look_up(tokens, dictionary.join(v, "stem", "left"), "token")
    return joined.withColumn("hit", F.col("_vec").isNotNull()).withColumn(
        "vector", F.coalesce(F.col("_vec"), F.array_repeat(F.lit(0.0), dim))).drop("_vec")


def mean_pool(cleaned: DataFrame, dictionary: DataFrame, vectors: DataFrame, keys: Sequence[str],
              dim: int) -> DataFrame:
    """Element-wise mean of each text's token vectors: (keys..., features).

    Tokens without a vector add zeros and count in the divisor. Null texts have null features.
    """
    v = vectors.select(F.col("word").alias("stem"), "vector")
    hits = dictionary.join(v, "stem").select(F.col("token").alias("item"), "vector")

    def means(places: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(sizes), dim))
        row_of = np.repeat(np.arange(len(sizes)), sizes)
        for start in range(0, len(places), POOL_CHUNK_TOKENS):
            part = slice(start, start + POOL_CHUNK_TOKENS)
            # The tokens of a text are adjacent.
            first = np.flatnonzero(np.diff(row_of[part], prepend=-1))
            sums[row_of[part][first]] += np.add.reduceat(table[places[part]], first, axis=0)
        return sums / np.maximum(sizes, 1)[:, None]

    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    return map_with_vectors(cleaned, keys, "tokens", hits, dim, means, field)


def lookup_token_ids(tokens: DataFrame, dictionary: DataFrame, ids: DataFrame, unknown_id: int) -> DataFrame:
    """Map tokens to their stems' vocabulary ids, unknown stems to ``unknown_id``: (..., stem, token_id)."""
    i = ids.select(F.col("word").alias("stem"), F.col("token_id").alias("_id"))
    joined = look_up(tokens, dictionary.join(i, "stem", "left"), "token")
    return joined.withColumn("token_id", F.coalesce(F.col("_id"), F.lit(unknown_id)).cast("int")).drop("_id")


def encode_sequences(cleaned: DataFrame, dictionary: DataFrame, ids: DataFrame, keys: Sequence[str],
                     vocab_size: int, pad_length: int = PAD_LENGTH) -> DataFrame:
    """Fixed-length id sequences: (keys..., token_ids).

    The first ``pad_length`` tokens are kept, mapped to ids (unknown: V) and padded on the
    right with V + 1. Null texts have a null sequence.
    """
    # One more than the id, so that the zero of a missing token is told apart from the first id.
    i = ids.select(F.col("word").alias("stem"), F.array((F.col("token_id") + 1).cast("double")).alias("vector"))
    known = dictionary.join(i, "stem").select(F.col("token").alias("item"), "vector")
    heads = cleaned.withColumn("tokens", F.slice("tokens", 1, pad_length))

    def encode(places: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
        found = table[places, 0].astype(np.int32) - 1
        out = np.full((len(sizes), pad_length), vocab_size + 1, np.int32)
        out[np.arange(pad_length) < sizes[:, None]] = np.where(found < 0, vocab_size, found)
        return out

    field = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return map_with_vectors(heads, keys, "tokens", known, 1, encode, field)


def embed_sequences(sequences: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys..., pos): token_id and its embedding vector; no position is lost.

    The table is sent to every task, as there are far more positions than could be shuffled. It
    comes from the training texts, whose number is fixed, so it does not grow with the export.
    """
    exploded = sequences.select(*keys, F.posexplode("token_ids").alias("pos", "token_id"))
    return exploded.join(F.broadcast(table.select("token_id", "vector")), "token_id", "left").select(
        *keys, F.col("pos").cast("int").alias("pos"), "token_id", "vector")
