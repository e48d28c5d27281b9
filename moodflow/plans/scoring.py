"""Scoring and evaluation jobs with the fixed weights of ``model_weights``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import evaluation as ev
from moodflow.operators import features as feat
from moodflow.operators import scoring as sc
from moodflow.plans import common
from moodflow.plans import features as fplans
from moodflow.sources.weights import load_tensors

BATCH_SIZE = 128
THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def _mlp_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    pooled = fplans.pooled_features(spark, data_dir)
    params = load_tensors(common.model_weights(spark, data_dir), "mlp")
    return sc.mlp_probabilities(spark, pooled, params, ["row_id", "split", "label"])


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    pooled = fplans.pooled_features(spark, data_dir)
    params = load_tensors(common.model_weights(spark, data_dir), "mlp")
    return sc.mlp_probabilities(spark, pooled, params, ["row_id", "split"])


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return mlp_score(spark, data_dir).withColumn("predicted", sc.predicted())


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _mlp_scored(spark, data_dir)
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(ev.row_loss()).alias("loss"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.exact_metrics(_mlp_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _mlp_scored(spark, data_dir).withColumn("predicted", sc.predicted())
    counts = scored.groupBy("split", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"))
                      for a in (0, 1) for b in (0, 1)])
    grid = scored.select("split").distinct().select("split", F.explode(cells).alias("c")).select(
        "split", "c.label", "c.predicted")
    return grid.join(counts, ["split", "label", "predicted"], "left").select(
        "split", F.col("label").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _mlp_scored(spark, data_dir)
    grid = scored.select("split", "label", "probability",
                         F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold"))
    grid = grid.withColumn("predicted", (F.col("probability") > F.col("threshold")).cast("int"))
    agg = grid.groupBy("split", "threshold").agg(*ev.confusion_aggs())
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return agg.select("split", "threshold", "tp", "fp", "fn", "tn", precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"))


def evaluate_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE,
                     seed: int = common.SEED) -> DataFrame:
    scored = ev.batch_ids(_mlp_scored(spark, data_dir), "row_id", seed, batch_size)
    return ev.batch_mean_metrics(scored).select("split", "n_batches", *ev.METRICS)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = common.load_datasets(spark, data_dir)
    counts = ds.filter(F.col("split") == "train").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg")).first()
    majority = 1 if counts["pos"] >= counts["neg"] else 0
    scored = ds.withColumn("predicted", F.lit(majority))
    agg = scored.groupBy("split").agg(*ev.confusion_aggs())
    return agg.select("split", F.lit(majority).alias("predicted"), *ev.ratio_columns())


# ---------------------------------------------------------------------------
# Convolutional model


def _cnn_inputs(spark: SparkSession, data_dir: str):
    seqs, vocab = fplans.build_sequence_features(spark, data_dir)
    params = load_tensors(common.model_weights(spark, data_dir), "cnn")
    return seqs, params, vocab.table


def conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs, params, table = _cnn_inputs(spark, data_dir)
    return sc.cnn_outputs(spark, seqs, params, table, ["row_id", "split"],
                                    output="features")


def cnn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs, params, table = _cnn_inputs(spark, data_dir)
    return sc.cnn_outputs(spark, seqs, params, table, ["row_id", "split"])


# ---------------------------------------------------------------------------
# Batch inference over every raw post


def score_posts_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post (any polarity) with the perceptron; write predictions keyed by line_no."""
    posts = common.posts(spark, data_dir).select("line_no", F.col("tweet").alias("text"))
    tokens = common.clean_and_stem(spark, posts, ["line_no"])
    vectors = common.word_vectors(spark, data_dir)
    pooled = feat.mean_pool(tokens.cleaned, tokens.dictionary, vectors.table, ["line_no"], vectors.dim)
    params = load_tensors(common.model_weights(spark, data_dir), "mlp")
    probs = sc.mlp_probabilities(spark, pooled, params, ["line_no"])
    out = probs.withColumn("predicted", sc.predicted())
    return common.materialize(spark, out, "predictions_mlp")


def score_posts_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with the convolutional model on 40-id sequences; write predictions."""
    pipe = fplans.dataset_pipeline(spark, data_dir)
    vocab = fplans.train_vocabulary(spark, pipe)
    common.materialize(spark, vocab.table, "embedding_used")
    posts = common.posts(spark, data_dir).select("line_no", F.col("tweet").alias("text"))
    tokens = common.clean_and_stem(spark, posts, ["line_no"])
    seqs = feat.encode_sequences(tokens.cleaned, tokens.dictionary, vocab.ids, ["line_no"], vocab.size)
    seqs = common.materialize(spark, seqs, "sequences")
    params = load_tensors(common.model_weights(spark, data_dir), "cnn")
    probs = sc.cnn_outputs(spark, seqs, params, vocab.table, ["line_no"])
    out = probs.withColumn("predicted", sc.predicted())
    return common.materialize(spark, out, "predictions_cnn")


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of the fixed perceptron per split: rows grouped into equal-width
    probability bins, with the mean predicted probability beside the observed
    positive share, to see whether a 0.5 cut sits where it should."""
    scored = _mlp_scored(spark, data_dir)
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    agg = scored.groupBy("split", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_share"))
    return agg.select("split", "bin", (F.col("bin") / bins).alias("lower"),
                      ((F.col("bin") + 1) / bins).alias("upper"), "n", "mean_probability",
                      "positive_share")
