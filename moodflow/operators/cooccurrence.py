"""Stems that stand close together in posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stem_pairs(stemmed: DataFrame, window: int = 5) -> DataFrame:
    """(stem_a, stem_b, pos_docs, neg_docs) of all pairs within ``window`` consecutive tokens of a post.

    ``stemmed`` has a row per token (line_no, polarity, pos, stem). A post counts once for a
    pair. The pairs of a post are made from its own tokens, and counts are combined before
    they are shuffled, so a common stem's pairs never come together in one task.
    """
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("pos", "stem"))), lambda x: x["stem"])
    texts = stemmed.groupBy("line_no", "polarity").agg(in_order.alias("stems"))
    near = F.transform("stems", lambda s, i: F.transform(
        F.slice("stems", i + 2, F.lit(window - 1)),
        lambda t: F.struct(F.least(s, t).alias("stem_a"), F.greatest(s, t).alias("stem_b"))))
    pairs = F.array_distinct(F.filter(F.flatten(near), lambda p: p["stem_a"] != p["stem_b"]))
    return texts.select("polarity", F.explode(pairs).alias("pair")).groupBy("pair.stem_a", "pair.stem_b").agg(
        F.count_if(F.col("polarity") == 4).alias("pos_docs"), F.count_if(F.col("polarity") == 0).alias("neg_docs"))
