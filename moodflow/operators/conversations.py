"""Whole conversations from reply links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.operators.components import components
from moodflow.operators.posts_reports import dedupe_first


def conversation_sentiment(posts: DataFrame, replies: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Positive and negative posts of each conversation with at least two posts.

    ``replies`` (post_id, reply_to) joins posts into conversations over any number of
    links. Posts that are missing still join others. Each post counts once, as on its first
    line. The conversation's id is its smallest post id. For ``write`` see :func:`components`.
    """
    links = replies.select(F.col("post_id").alias("a"), F.col("reply_to").alias("b"))
    found = components(links, write)
    rows = dedupe_first(posts).select("id", "user", "polarity").join(found, "id")
    # Distinct users are counted from one row per user, so that no task holds all of a conversation.
    per_user = rows.groupBy("component", "user").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.count_if(F.col("polarity") == 4).alias("pos"),
        F.count_if(F.col("polarity") == 0).alias("neg"))
    whole = per_user.groupBy("component").agg(
        F.min("first").alias("conversation_id"), F.sum("n").alias("n_posts"), F.count("user").alias("n_users"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    rated = F.col("pos") + F.col("neg")
    return whole.filter("n_posts > 1").select("conversation_id", "n_posts", "n_users", "pos", "neg",
                                              F.when(rated > 0, F.col("pos") / rated).alias("pos_share"))
