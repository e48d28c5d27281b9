"""Structured Streaming jobs over post exports arriving as files.

Exports land as Parquet files in a folder (one or more files per delivery;
``files_per_batch`` is to match, so that a delivery is one micro-batch);
every job reads that folder with ``readStream`` and a fixed schema, keeps its
progress in a checkpoint folder, and writes results so that a stop and restart
neither loses nor repeats rows:

* sinks written from ``foreachBatch`` put each micro-batch in its own folder
  named by the batch id and overwrite it on a retry, so a batch replayed after
  a crash replaces its own output instead of adding to it;
* stateful aggregations keep their state in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators import features as feat
from moodflow.operators.dates import local_hour, post_timestamp
from moodflow.operators.labels import is_labelled
from moodflow.operators.posts_reports import polarity_counts
from moodflow.operators.scoring import mlp_probabilities, predicted
from moodflow.operators.tokens import clean_rows, stem_dictionary, token_rows
from moodflow.session import path_exists
from moodflow.sources.posts import POST_COLUMNS, POSTS_SCHEMA


def posts_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving export files as a stream of post rows (fixed schema, no inference)."""
    return (spark.readStream.schema(POSTS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir).select(*POST_COLUMNS))


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def _batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def _tokens(spark: SparkSession, texts: DataFrame, out_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The micro-batch's cleaned texts and stem dictionary, written beside the sink, so that no rule runs twice."""
    paths = [f"{out_dir}_{name}/batch_id={batch_id}" for name in ("cleaned", "stems")]
    clean_rows(texts, ["line_no"]).write.mode("overwrite").parquet(paths[0])
    cleaned = spark.read.parquet(paths[0])
    stem_dictionary(token_rows(cleaned, ["line_no"])).write.mode("overwrite").parquet(paths[1])
    return cleaned, spark.read.parquet(paths[1])


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All micro-batch outputs of a foreachBatch sink (with their ``batch_id``)."""
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Continuous scoring


def score_stream(spark: SparkSession, landing_dir: str, vectors: DataFrame, dim: int,
                 params: dict, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Score arriving posts with the perceptron; predictions land per micro-batch."""

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        texts = batch.select("line_no", F.col("tweet").alias("text"))
        cleaned, stems = _tokens(spark, texts, out_dir, batch_id)
        pooled = feat.mean_pool(cleaned, stems, vectors, ["line_no"], dim)
        probs = mlp_probabilities(spark, pooled, params, ["line_no"])
        out = probs.withColumn("predicted", predicted())
        out.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    writer = (posts_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(score_batch)
              .option("checkpointLocation", checkpoint))
    _run(writer)


# ---------------------------------------------------------------------------
# Hourly sentiment


def hourly_sentiment_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                            checkpoint: str, files_per_batch: int = 1) -> None:
    """Hourly polarity counts kept up to date; late rows update their own hour.

    The aggregation runs in update mode with no watermark, so state holds one
    row per hour seen (bounded by the time span, not the row count). Each
    micro-batch writes the new totals of the hours it changed.
    """
    rows = posts_stream(spark, landing_dir, files_per_batch).select(
        local_hour(post_timestamp("date")).alias("hour"), "polarity").filter(
        F.col("hour").isNotNull())
    counts = rows.groupBy("hour").agg(*polarity_counts(rows))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(out_dir, batch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint))
    _run(writer)


def latest_counts(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Current table from update batches: per key, the row of the latest batch."""
    updates = spark.read.parquet(out_dir)
    cols = [c for c in updates.columns if c not in (key, "batch_id")]
    packed = updates.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return packed.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def windowed_sentiment_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                              checkpoint: str, watermark: str = "24 hours",
                              files_per_batch: int = 1) -> None:
    """Hourly windows emitted once, after the watermark passes; later rows are dropped."""
    rows = posts_stream(spark, landing_dir, files_per_batch).select(
        post_timestamp("date").alias("ts"), "polarity").filter(F.col("ts").isNotNull())
    counts = (rows.withWatermark("ts", watermark)
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(*polarity_counts(rows)))
    out = counts.select(F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "pos", "neg", "neutral", "other")

    def write_windows(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    writer = (out.writeStream.outputMode("append").foreachBatch(write_windows)
              .option("checkpointLocation", checkpoint))
    _run(writer)


# ---------------------------------------------------------------------------
# De-duplication by id


def dedupe_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append the first line of each new id; the written table is the set of seen ids.

    Files arrive in line order, so within a micro-batch the smallest line of an
    id is its first line, and ids already in the table are skipped. A replayed
    batch excludes its own earlier output when checking for seen ids.
    """

    def dedupe_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("id").isNotNull())
        first = rows.groupBy("id").agg(
            F.min_by(F.struct(*POST_COLUMNS), F.col("line_no")).alias("r")).select(
            *[F.col(f"r.{c}").alias(c) for c in POST_COLUMNS])
        if path_exists(spark, out_dir):
            # A stop during the first write leaves a folder without any file to take the columns from.
            written = T.StructType([*POSTS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
            seen = spark.read.schema(written).parquet(out_dir).filter(F.col("batch_id") != batch_id).select("id")
            first = first.join(seen, "id", "left_anti")
        first.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    writer = (posts_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(dedupe_batch)
              .option("checkpointLocation", checkpoint))
    _run(writer)


# ---------------------------------------------------------------------------
# Stem counts


def stem_count_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                      checkpoint: str, files_per_batch: int = 1) -> None:
    """Per micro-batch stem occurrence and document counts of labelled posts.

    Each row arrives in exactly one batch, so per-batch counts add up to the
    totals; ``stem_totals`` sums them.
    """

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(is_labelled()).select("line_no", F.col("tweet").alias("text"))
        cleaned, stems = _tokens(spark, rows, out_dir, batch_id)
        stemmed = token_rows(cleaned, ["line_no"]).join(stems, "token", "left")
        per_post = stemmed.groupBy("line_no", "stem").agg(F.count("*").alias("k"))
        per_post.groupBy("stem").agg(F.sum("k").alias("n"), F.count("*").alias("docs")).write.mode(
            "overwrite").parquet(_batch_folder(out_dir, batch_id))

    writer = (posts_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(count_batch)
              .option("checkpointLocation", checkpoint))
    _run(writer)


def stem_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(out_dir)
    return parts.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
