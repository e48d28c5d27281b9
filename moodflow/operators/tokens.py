"""Clean text, token rows and the stem dictionary.

Cleaning is the most expensive per-row work, so it is done once per text and
kept as a table of (key, clean, tokens, n_tokens). Token rows are produced by
``posexplode``. Stemming runs on distinct tokens only (a dictionary table of
token -> stem) and is joined back, so each distinct token is stemmed once no
matter how often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.stem import with_porter_stem
from moodflow.functions.text import split_tokens, with_clean_text


def clean_rows(df: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """(keys..., clean, tokens, n_tokens); null text gives nulls."""
    out = with_clean_text(df.select(*keys, F.col(text_col).alias("_text")), "_text").select(
        *keys, "clean")
    tokens = F.when(F.col("clean").isNotNull(), split_tokens("clean"))
    return out.select(*keys, "clean", tokens.alias("tokens"),
                      F.size(tokens).alias("n_tokens")).withColumn(
        "n_tokens", F.when(F.col("clean").isNotNull(), F.col("n_tokens")).cast("int"))


def token_rows(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per token position: (keys..., pos, token). Null texts give no rows."""
    return cleaned.filter(F.col("tokens").isNotNull()).select(
        *keys, F.posexplode("tokens").alias("pos", "token"))


def stem_dictionary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Distinct tokens and their Porter stems: (token, stem)."""
    distinct = tokens.select(F.col(token_col).alias("token")).distinct()
    return with_porter_stem(distinct, "token", "stem")


def stem_tokens(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach stems to token rows through the dictionary (no token row is lost)."""
    return tokens.join(dictionary, "token", "left")
