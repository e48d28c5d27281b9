"""Readers for labelled post exports.

An export has seven columns: the line number in the export, the polarity code
(0 negative, 2 neutral, 4 positive), the platform post id, the post time as
text, the search query, the author handle and the post text. Exports arrive as
Parquet tables or as the original Latin-1 CSV files; both are read with an
explicit schema and no inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.sources.csv_records import parse_records, read_records

POST_COLUMNS = ["line_no", "polarity", "id", "date", "query", "user", "tweet"]

POSTS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

# The CSV export has no line number; it is added from the file position.
CSV_SCHEMA = T.StructType(POSTS_SCHEMA.fields[1:])

VALID_POLARITIES = (0, 2, 4)


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export with the fixed seven-column schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path).select(*POST_COLUMNS)


def read_posts_csv(spark: SparkSession, path: str, skip_first_line: bool = False) -> DataFrame:
    """Read a raw Latin-1 CSV export (six columns, no header) with line numbers.

    Quotes are doubled inside quoted fields, so the escape character is the quote itself,
    not a backslash. The line number is the record's 0-based place, files in the order of
    their names. Large files are read by many tasks. ``skip_first_line`` drops record 0, for
    files that carry a header line.
    """
    numbered = parse_records(read_records(spark, path), CSV_SCHEMA).withColumnRenamed("record_no", "line_no")
    if skip_first_line:
        numbered = numbered.filter(F.col("line_no") > 0)
    return numbered.select(*POST_COLUMNS)


def quarantine_reason() -> F.Column:
    """Why a raw row cannot be labelled training data (null when it can)."""
    pol = F.col("polarity")
    return (
        F.when(pol.isNull(), F.lit("null polarity"))
        .when(~pol.isin(*VALID_POLARITIES), F.lit("unknown polarity"))
        .when(F.col("id").isNull(), F.lit("null id"))
        .when(F.col("tweet").isNull(), F.lit("null tweet"))
    )


def split_valid_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an export into rows that can be labelled data and a quarantine.

    The quarantine keeps every column plus ``reason``; valid rows pass unchanged.
    """
    tagged = posts.withColumn("reason", quarantine_reason())
    valid = tagged.filter(F.col("reason").isNull()).select(*POST_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine
