"""Fields that end in a line terminator are not taken for clean ones (all rows are made up)."""

import os
import tempfile

from pyspark.sql import functions as F

from moodflow.operators.dates import post_timestamp
from moodflow.operators.posts_reports import hourly_user_bursts
from moodflow.sources.posts import POSTS_SCHEMA
from moodflow.sources.vectors import parse_vector_lines
from moodflow.streaming.jobs import dedupe_stream


def test_vector_line_with_a_next_line_character(spark):
    lines = spark.createDataFrame([(0, "a 1 2"), (1, "b 1 2\x85"), (2, "c 1 2\r")], "line_no long, line string")
    vectors, quarantine = parse_vector_lines(lines, 2)
    assert sorted(r["word"] for r in vectors.collect()) == ["a", "c"]
    assert [tuple(r) for r in quarantine.collect()] == [(1, "b 1 2\x85", "not a number")]


def test_date_with_a_newline_is_unreadable(spark):
    good = "Mon Apr 01 00:01:32 PDT 2019"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "date string").select(post_timestamp("date").isNull().alias("x"))
    assert [r["x"] for r in rows.collect()] == [False, True]


def test_dedupe_stream_restarts_after_a_stop_in_its_first_write(spark):
    base = tempfile.mkdtemp(prefix="dedupe-")
    spark.createDataFrame([(0, 0, 7, "d", "q", "u", "t"), (1, 0, 7, "d", "q", "u", "t")], POSTS_SCHEMA).coalesce(1).write.parquet(f"{base}/in")
    os.makedirs(f"{base}/out/batch_id=0/_temporary")
    dedupe_stream(spark, f"{base}/in", f"{base}/out", f"{base}/state")
    assert [r["line_no"] for r in spark.read.parquet(f"{base}/out").collect()] == [0]


def test_hourly_bursts(spark):
    at = lambda hour: f"Mon Apr 01 {hour:02d}:10:00 PDT 2019"
    rows = [(hour, "a") for hour in (1, 2, 3)] + [(5, "a")] * 4 + [(1, "b")] * 9
    posts = spark.createDataFrame([(i, 0, i, at(h), "q", u, "t") for i, (h, u) in enumerate(rows)], POSTS_SCHEMA)
    repeated = posts.union(posts.filter("line_no = 0")).union(posts.filter("line_no = 0")).union(posts.filter("line_no = 0"))
    got = hourly_user_bursts(repeated, 3).select("user", F.hour("hour"), "n", "median").collect()
    assert [tuple(r) for r in got] == [("a", 12, 4, 1.0)]
