"""Parsing pretrained word vectors from their text form.

A vector file has one line per word: the word, then its values, separated by
single spaces. Files in the wild are dirty: repeated words, lines of the wrong
width, other white space between values, trailing blanks and empty lines. The
parser trims trailing spaces, tabs and carriage returns, splits at runs of
ASCII spaces or tabs only, checks the width, and quarantines bad lines. For a
repeated word the last valid line wins, as with a dictionary filled in file
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_DIM = 200
TRAILING_BLANKS = r"[ \t\r]+$"
FIELD_SEPARATOR = r"[ \t]+"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"^[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"

VECTOR_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the line table of a vector file (``line_no``, ``line``)."""
    return spark.read.schema(VECTOR_LINES_SCHEMA).parquet(path)


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw UTF-8 vector text file into (line_no, line), numbered in file order; only newlines end lines."""
    from moodflow.operators.ordering import number_rows_in_storage_order

    raw = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    raw = raw.withColumn("_file", F.input_file_name())
    return number_rows_in_storage_order(raw, "_file", "line_no").select("line_no", "line")


def _fields(lines: DataFrame) -> DataFrame:
    trimmed = F.regexp_replace(F.col("line"), TRAILING_BLANKS, "")
    return lines.select("line_no", "line", F.split(trimmed, FIELD_SEPARATOR).alias("_f"),
                        (F.length(trimmed) == 0).alias("_empty"))


def parse_vector_lines(lines: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """Parse vector lines into (vectors, quarantine).

    ``vectors``: one row per distinct word, ``word``, ``vector`` (``dim``
    doubles) and ``line_no`` of the line used (the last valid line of the word).
    ``quarantine``: ``line_no``, ``line`` and ``reason`` for empty lines, lines of
    another width and lines with a field that is not a number.
    """
    f = _fields(lines)
    values = F.slice(F.col("_f"), 2, dim + 1)
    n_values = F.size(F.col("_f")) - 1
    all_numbers = F.forall(values, lambda x: x.rlike(DECIMAL))
    reason = (
        F.when(F.col("_empty"), F.lit("empty line"))
        .when(n_values != dim, F.concat(F.lit("width "), n_values.cast("string")))
        .when(~all_numbers, F.lit("not a number"))
    )
    checked = f.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).select(
        F.col("line_no"),
        F.col("_f")[0].alias("word"),
        F.transform(values, lambda x: x.try_cast("double")).alias("vector"),
    )
    vectors = valid.groupBy("word").agg(
        F.max_by(F.col("vector"), F.col("line_no")).alias("vector"),
        F.max("line_no").alias("line_no"),
    )
    quarantine = checked.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return vectors, quarantine


def word_ids(lines: DataFrame) -> DataFrame:
    """Each word's id: the largest line number holding it, whatever the line's width."""
    trimmed = F.regexp_replace(F.col("line"), TRAILING_BLANKS, "")
    word = F.regexp_extract(trimmed, r"^([^ \t]*)", 1)
    return (
        lines.select("line_no", word.alias("word"), (F.length(trimmed) == 0).alias("_empty"))
        .filter(~F.col("_empty"))
        .groupBy("word").agg(F.max("line_no").alias("word_id"))
    )
