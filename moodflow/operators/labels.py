"""Label handling: neutral filter, binary labels, labelled-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEUTRAL = 2
NEGATIVE = 0
POSITIVE = 4


def drop_neutral(posts: DataFrame) -> DataFrame:
    """Rows whose polarity is known and not neutral (unknown codes are kept)."""
    return posts.filter(F.col("polarity").isNotNull() & (F.col("polarity") != NEUTRAL))


def binary_label(polarity: Column | str = "polarity") -> Column:
    """floor(polarity / 4): 0 -> 0, 4 -> 1 (rounding toward minus infinity)."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.floor(p / F.lit(4)).cast("int")


def binarize_labels(posts: DataFrame) -> DataFrame:
    return drop_neutral(posts).select("line_no", "polarity", binary_label().alias("label"))


def select_labeled(posts: DataFrame) -> DataFrame:
    """(row_id, label, text) of non-neutral rows; null text stays."""
    return drop_neutral(posts).select(
        F.col("line_no").alias("row_id"), binary_label().alias("label"),
        F.col("tweet").alias("text"))


def is_labelled() -> Column:
    """Usable training rows: polarity 0 or 4 and a text."""
    return F.col("polarity").isin(NEGATIVE, POSITIVE) & F.col("tweet").isNotNull()


def labelled_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(is_labelled())
