"""Evaluation aggregates over (label, probability) rows.

Exact metrics are plain aggregates per split. The batch-mean form (the mean of
per-batch metrics over mini-batches of a fixed seeded order) is computed by
numbering rows per split with the distributed rank, grouping by batch, and
averaging the per-batch rows: both are partial aggregations, so no task holds
a whole split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.operators.ordering import rank_by_key, seeded_hash

LOG_FLOOR = -100.0
METRICS = ["loss", "accuracy", "precision", "recall", "f1"]


def row_loss(label: str = "label", probability: str = "probability") -> Column:
    """Binary cross-entropy of one row; each logarithm is bounded below by -100."""
    y, p = F.col(label), F.col(probability)
    lp = F.when(p > 0, F.greatest(F.ln(p), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))
    lq = F.when(p < 1, F.greatest(F.ln(1 - p), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))
    return -(y * lp + (1 - y) * lq)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_aggs(label: str = "label", pred: str = "predicted") -> list[Column]:
    y, p = F.col(label), F.col(pred)
    return [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    ]


def ratio_columns() -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    accuracy = _ratio(tp + tn, tp + fp + fn + tn)
    return [accuracy.alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), f1.alias("f1")]


def exact_metrics(scored: DataFrame, group_cols: Sequence[str] = ("split",)) -> DataFrame:
    """(groups..., n, loss, accuracy, precision, recall, f1)."""
    with_pred = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    agg = with_pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(row_loss()).alias("loss"), *confusion_aggs())
    return agg.select(*group_cols, "n", "loss", *ratio_columns())


def batch_ids(df: DataFrame, key_col: str, seed: int, batch_size: int,
              group_cols: Sequence[str] = ("split",)) -> DataFrame:
    """Add ``batch``: floor(place / batch_size) in the order MD5('seed:key'), key."""
    keyed = df.withColumn("_key", seeded_hash(seed, key_col))
    ranked = rank_by_key(keyed, "_key", key_col, out_col="_place", group_cols=list(group_cols))
    return ranked.withColumn("batch", F.floor(F.col("_place") / batch_size)).drop("_key", "_place")


def batch_mean_metrics(scored: DataFrame, group_cols: Sequence[str] = ("split",)) -> DataFrame:
    """Unweighted mean over batches of the per-batch metrics; needs a ``batch`` column."""
    with_pred = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    per_batch = with_pred.groupBy(*group_cols, "batch").agg(
        F.avg(row_loss()).alias("loss"), *confusion_aggs())
    per_batch = per_batch.select(*group_cols, "loss", *ratio_columns())
    return per_batch.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_batches"), *[F.avg(m).alias(m) for m in METRICS])
