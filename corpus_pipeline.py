"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept. All but the last return documents with the columns of the input.
``run`` writes each stage's result as Parquet and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import queries
from moodflow.llm.near_text import near_text_groups
from moodflow.llm.packing import packed_documents
from moodflow.llm.phrase_index import contamination
from moodflow.llm.site_lines import drop_site_lines
from moodflow.llm.tables import Tables


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those in ``ids``, which are few and written first, so that Spark knows their size."""
    gone = Tables(docs.sparkSession, "removed").write(ids.select(F.col("id").alias("doc_id")))
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the toxicity network rejects."""
    scores = queries.score_toxicity(spark, docs, data_dir)
    return without(docs, scores.filter(F.col("score") >= queries.TOXIC_FROM))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that recur across a source's documents; n_chars follows the text."""
    out = drop_site_lines(docs, max_ratio=0.05, min_pages=5)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, near_text_groups(docs).filter("id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents of which benchmark items make up 5% or more."""
    return without(docs, contamination(docs, queries.table(spark, data_dir, "benchmark")).filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packed_documents(docs, queries.tokenizer_file(), 2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("site lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark overlap", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; the packed pieces."""
    tables = Tables(spark, "corpus-pipeline")
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, data_dir))
    return docs
