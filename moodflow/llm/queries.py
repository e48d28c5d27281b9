"""The operators of this package applied to whole tables, with production parameters.

Each function takes ``(spark, data_dir)`` and returns one row per document, vector, piece
or sequence. ``data_dir`` holds Parquet tables: ``documents`` (doc_id, text, source),
``embeddings`` (vec_id, embedding, label), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text). The tokenizer file comes from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.credentials import KINDS, STRONG, credential_spans
from moodflow.llm.licences import licence_notices
from moodflow.llm.near_text import near_text_groups
from moodflow.llm.near_vectors import near_vector_groups
from moodflow.llm.packing import packed_documents
from moodflow.llm.phrase_index import contamination
from moodflow.llm.site_lines import drop_site_lines
from moodflow.llm.token_alignment import align_tokenizers
from moodflow.llm.toxicity import fit, toxicity_scores, training_texts
from moodflow.llm.training_order import new_shard_folder, write_training_order

TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ordered_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in a shuffled training order; one row per sequence."""
    docs = table(spark, data_dir, "documents")
    return write_training_order(docs, tokenizer_file(), new_shard_folder(docs), key=20_240_229)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vector_groups(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, which never lend their labels to training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(id, score) of ``docs`` under a network trained on the labels that are not held out."""
    labels = table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")
    texts, toxic = training_texts(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity_scores(docs, fit(texts, toxic))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from 0 to 1, and whether it is toxic."""
    scores = score_toxicity(spark, table(spark, data_dir, "documents"), data_dir)
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, exact phrases and notices with errors."""
    return licence_notices(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that over 5% of its source's pages carry, long lines at a smaller share."""
    return drop_site_lines(table(spark, data_dir, "documents"), max_ratio=0.05, min_pages=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.75 or more."""
    found = near_text_groups(table(spark, data_dir, "documents"), size=5, percent=75)
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packed_documents(table(spark, data_dir, "documents"), tokenizer_file(), 2048).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in 13-word windows of benchmark items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the strong ones and all spans."""
    docs = table(spark, data_dir, "documents")
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")
    spans = F.coalesce("spans", F.array().cast("array<struct<start: long, kind: int, stop: long>>"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    rows = docs.select(F.col("doc_id").alias("id")).join(credential_spans(docs), "id", "left").withColumn("spans", spans)
    return rows.select(F.col("id").alias("doc_id"), *(count(k).alias(f"n_{x[0]}") for k, x in enumerate(STRONG)),
                       F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(STRONG))), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are."""
    docs = table(spark, data_dir, "documents")
    found = align_tokenizers(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return found.documents.withColumnRenamed("id", "doc_id")
