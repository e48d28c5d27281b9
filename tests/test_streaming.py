"""Stream jobs over files delivered in two sittings equal their batch counterparts."""

import os
import tempfile

from pyspark.sql import functions as F

from moodflow.operators.dates import local_hour, post_timestamp
from moodflow.operators.posts_reports import dedupe_first, polarity_counts
from moodflow.sources.posts import POSTS_SCHEMA
from moodflow.streaming import jobs

# Made-up export rows: a repeated id (also with a flipped label), a null id, a late
# post, an unreadable date and a neutral row.
FIRST = [
    (0, 4, 1, "Mon Apr 01 10:05:00 PDT 2019", "NO_QUERY", "amy", "good day"),
    (1, 0, 2, "Mon Apr 01 10:35:00 PDT 2019", "NO_QUERY", "bob", "bad day"),
    (2, 4, None, "Mon Apr 01 11:00:00 PDT 2019", "NO_QUERY", "cat", "no id"),
    (3, 2, 3, "n/a", "NO_QUERY", "dan", "neutral"),
]
SECOND = [
    (4, 0, 1, "Mon Apr 01 10:05:00 PDT 2019", "NO_QUERY", "amy", "good day"),
    (5, 4, 4, "Mon Apr 01 09:59:00 PDT 2019", "NO_QUERY", "eve", "late but counted"),
    (6, 4, 2, "Tue Apr 02 01:00:00 PDT 2019", "NO_QUERY", "bob", "bad day again"),
]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _two_sittings(spark, run):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "checkpoint"))
    spark.createDataFrame(FIRST, POSTS_SCHEMA).coalesce(1).write.parquet(f"{landing}/d0")
    run(landing, out, ckpt)
    spark.createDataFrame(SECOND, POSTS_SCHEMA).coalesce(1).write.parquet(f"{landing}/d1")
    run(landing, out, ckpt)
    return out


def test_dedupe_stream_equals_batch(spark):
    out = _two_sittings(spark, lambda l, o, c: jobs.dedupe_stream(spark, l, o, c))
    got = jobs.read_batches(spark, out).drop("batch_id")
    want = dedupe_first(spark.createDataFrame(FIRST + SECOND, POSTS_SCHEMA))
    assert got.count() == 4 and _same(got.select(*want.columns), want)


def test_hourly_stream_equals_batch(spark):
    out = _two_sittings(spark, lambda l, o, c: jobs.hourly_sentiment_stream(spark, l, o, c))
    got = jobs.latest_counts(spark, out, "hour")
    rows = spark.createDataFrame(FIRST + SECOND, POSTS_SCHEMA).select(
        local_hour(post_timestamp("date")).alias("hour"), "polarity").filter(
        F.col("hour").isNotNull())
    want = rows.groupBy("hour").agg(*polarity_counts(rows))
    assert _same(got.select(*want.columns), want)
