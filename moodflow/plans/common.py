"""Shared building blocks of the jobs: table access, materialisation, and the
clean -> tokens -> stems pipeline every text job starts from.

Jobs take ``(spark, data_dir)``: ``data_dir`` is a folder holding one Parquet
table per input (``posts``, ``test_posts``, ``vector_lines``, ``model_weights``).
Intermediate tables are written under the session's checkpoint folder, which
cuts lineage (a lost executor recomputes from the written table, not from the
raw export) and lets later stages read a table instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.labels import binary_label, is_labelled
from moodflow.operators.ordering import rank_by_key, seeded_hash
from moodflow.operators.tokens import clean_rows, stem_dictionary, stem_tokens, token_rows
from moodflow.session import fresh_path
from moodflow.sources.posts import read_posts_table
from moodflow.sources.vectors import VECTOR_DIM, parse_vector_lines, read_vector_lines
from moodflow.sources.weights import read_weights

N_TRAIN = 25_000
N_VAL = 8_000
SEED = 42


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts_table(spark, table_path(data_dir, "posts"))


def test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts_table(spark, table_path(data_dir, "test_posts"))


def vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_vector_lines(spark, table_path(data_dir, "vector_lines"))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weights(spark, table_path(data_dir, "model_weights"))


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None
                ) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back."""
    out = path or fresh_path(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Labelled datasets


def split_train_val(labelled: DataFrame, n_train: int = N_TRAIN, n_val: int = N_VAL,
                    seed: int = SEED, place: Sequence[str] = ()) -> DataFrame:
    """Seeded exact cut of labelled rows: first n_val places 'val', next n_train 'train'.

    Order: lower-case hex MD5 of 'seed:line_no', then line_no. Rows past
    n_val + n_train are dropped before they are sorted. ``place`` may name a column for
    the place in this order.
    """
    keyed = labelled.withColumn("_key", seeded_hash(seed, "line_no"))
    ranked = rank_by_key(keyed, "_key", "line_no", out_col="_pos", limit=n_val + n_train)
    return ranked.select(
        F.col("line_no").alias("row_id"), binary_label().alias("label"),
        F.col("tweet").alias("text"),
        F.when(F.col("_pos") < n_val, F.lit("val")).otherwise(F.lit("train")).alias("split"),
        *(F.col("_pos").alias(name) for name in place))


def build_datasets(train_posts: DataFrame, test: DataFrame, n_train: int = N_TRAIN,
                   n_val: int = N_VAL, seed: int = SEED) -> DataFrame:
    """(row_id, label, text, split) for 'val', 'train' (from the training export)
    and 'test' (all labelled rows of the test export)."""
    cut = split_train_val(train_posts.filter(is_labelled()), n_train, n_val, seed)
    test_rows = test.filter(is_labelled()).select(
        F.col("line_no").alias("row_id"), binary_label().alias("label"),
        F.col("tweet").alias("text"), F.lit("test").alias("split"))
    return cut.unionByName(test_rows)


def load_datasets(spark: SparkSession, data_dir: str, n_train: int = N_TRAIN,
                  n_val: int = N_VAL, seed: int = SEED) -> DataFrame:
    """Build and write the labelled table; returns it read back."""
    df = build_datasets(posts(spark, data_dir), test_posts(spark, data_dir), n_train, n_val, seed)
    return materialize(spark, df, "datasets")


# ---------------------------------------------------------------------------
# Vectors


@dataclass
class Vectors:
    table: DataFrame  # word, vector, line_no
    dim: int


def word_vectors(spark: SparkSession, data_dir: str, dim: int = VECTOR_DIM) -> Vectors:
    """Parsed, de-duplicated word vectors, written once per job."""
    vectors, _ = parse_vector_lines(vector_lines(spark, data_dir), dim)
    table = materialize(spark, vectors, "vectors")
    return Vectors(table, dim)


# ---------------------------------------------------------------------------
# Clean text and stems


@dataclass
class TokenTables:
    cleaned: DataFrame  # keys..., clean, tokens, n_tokens
    stemmed: DataFrame  # keys..., pos, token, stem
    dictionary: DataFrame  # token, stem


def clean_and_stem(spark: SparkSession, texts: DataFrame, keys: Sequence[str],
                   text_col: str = "text") -> TokenTables:
    """Clean each text once (written), then stem each distinct token once.

    Returns the cleaned table, one row per token position with its stem, and
    the stem dictionary.
    """
    cleaned = materialize(spark, clean_rows(texts, keys, text_col), "cleaned")
    tokens = token_rows(cleaned, keys)
    dictionary = materialize(spark, stem_dictionary(tokens), "stems")
    return TokenTables(cleaned, stem_tokens(tokens, dictionary), dictionary)


def labelled_post_tokens(spark: SparkSession, data_dir: str) -> TokenTables:
    """Token tables of the labelled rows of the training export, keyed by line_no,
    with polarity kept beside the key."""
    labelled = posts(spark, data_dir).filter(is_labelled()).select(
        "line_no", "polarity", F.col("tweet").alias("text"))
    return clean_and_stem(spark, labelled, ["line_no", "polarity"])
