"""The most frequent stems of labelled posts."""

import tempfile

from moodflow.plans.features import approx_top_stems
from moodflow.sources.posts import POSTS_SCHEMA


def test_tokens_are_counted_before_their_stems_are_looked_up(spark):
    folder = tempfile.mkdtemp(prefix="posts-")
    # Made-up posts; the neutral one and the one without text do not count.
    texts = [(4, "loved loves love day"), (0, "days love"), (2, "love"), (4, None)]
    rows = [(i, polarity, i, None, None, "amy", text) for i, (polarity, text) in enumerate(texts)]
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    found = approx_top_stems(spark, folder)
    assert [tuple(r) for r in found.collect()] == [("love", 4), ("day", 2)]
    assert "Aggregate [token" in found._jdf.queryExecution().optimizedPlan().toString()
