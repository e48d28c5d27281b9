"""Vocabulary and the embedding table of the sequence model.

The vocabulary is the set of distinct stems of the training texts. It is
restricted to stems that have a pretrained vector, numbered densely in byte
order of the word, and turned into an embedding table of V word rows, one
unknown row (the mean of the V vectors) and one all-zero padding row.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.operators.ordering import rank_by_order


def extract_vocabulary(stemmed_tokens: DataFrame) -> DataFrame:
    """Distinct stems: (stem)."""
    return stemmed_tokens.select("stem").distinct()


def restrict_vocabulary(vocabulary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Vocabulary stems that have a vector: (word, vector)."""
    return vectors.join(vocabulary.select(F.col("stem").alias("word")), "word", "left_semi") \
        .select("word", "vector")


def vocabulary_ids(restricted: DataFrame) -> DataFrame:
    """(word, token_id): 0-based place in UTF-8 byte order of the word."""
    ranked = rank_by_order(restricted.select("word"), [F.col("word")], "token_id")
    return ranked.select("word", F.col("token_id").cast("int").alias("token_id"))


def unknown_vector(restricted: DataFrame) -> DataFrame:
    """(n_words, vector): the unweighted mean of the restricted vectors (null when empty)."""
    # The mean of no vectors is an error, and an empty table has no group.
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    one = restricted.groupBy(F.lit("all")).agg(F.count("*").alias("n"), mean.alias("mean"))
    return one.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n_words"), F.first("mean").alias("vector"))


def embedding_table(ids: DataFrame, restricted: DataFrame, unknown: DataFrame,
                    dim: int) -> DataFrame:
    """(token_id, word, kind, vector): V word rows, then unk (V) and pad (V+1)."""
    words = ids.join(restricted, "word").select(
        "token_id", "word", F.lit("word").alias("kind"), "vector")
    extra = unknown.select(
        F.col("n_words").cast("int").alias("v"),
        F.coalesce(F.col("vector"), F.array_repeat(F.lit(0.0), dim)).alias("unk"))
    unk = extra.select(F.col("v").alias("token_id"), F.lit(None).cast("string").alias("word"),
                       F.lit("unk").alias("kind"), F.col("unk").alias("vector"))
    pad = extra.select((F.col("v") + 1).alias("token_id"), F.lit(None).cast("string").alias("word"),
                       F.lit("pad").alias("kind"),
                       F.array_repeat(F.lit(0.0), dim).alias("vector"))
    return words.unionByName(unk).unionByName(pad)
