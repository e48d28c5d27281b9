"""Reports over raw post exports: data faults, duplicates, authors, time trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.text import WHITESPACE
from moodflow.operators.dates import post_local_date, post_timestamp
from moodflow.sources.posts import POST_COLUMNS

QUALITY_CHECKS = ["null_polarity", "bad_polarity", "null_id", "null_tweet", "blank_tweet",
                  "bad_date", "repeated_line", "conflicting_id"]


def quality_counts(posts: DataFrame, source: str) -> list[tuple]:
    """(source, check, n, rows) for the eight fault checks of one export.

    Three aggregations produce scalar counts; only those numbers reach the driver.
    """
    pol, tweet = F.col("polarity"), F.col("tweet")
    simple = posts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pol.isNull()).alias("null_polarity"),
        F.count_if(pol.isNotNull() & ~pol.isin(0, 2, 4)).alias("bad_polarity"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(tweet.isNull()).alias("null_tweet"),
        F.count_if(tweet.isNotNull() & tweet.rlike(f"^[{WHITESPACE}]*$")).alias("blank_tweet"),
        F.count_if(post_timestamp("date").isNull()).alias("bad_date"),
    ).first().asDict()
    distinct_rows = posts.select(*POST_COLUMNS[1:]).distinct().count()
    conflicting = (
        posts.filter(F.col("id").isNotNull() & pol.isin(0, 4))
        .groupBy("id").agg(F.countDistinct("polarity").alias("k"))
        .filter(F.col("k") > 1).count()
    )
    counts = dict(simple, repeated_line=simple["rows"] - distinct_rows,
                  conflicting_id=conflicting)
    return [(source, c, int(counts[c]), int(simple["rows"])) for c in QUALITY_CHECKS]


def parse_dates(posts: DataFrame) -> DataFrame:
    ts = post_timestamp("date")
    return posts.select("line_no", ts.alias("ts"), ts.isNotNull().alias("date_ok"))


def dedupe_first(posts: DataFrame) -> DataFrame:
    """One row per non-null id: the row with the smallest line_no (skew-safe min_by)."""
    rows = posts.filter(F.col("id").isNotNull())
    packed = rows.groupBy("id").agg(
        F.min_by(F.struct(*POST_COLUMNS), F.col("line_no")).alias("r"))
    return packed.select(*[F.col(f"r.{c}").alias(c) for c in POST_COLUMNS])


def keep_latest(posts: DataFrame) -> DataFrame:
    """One row per non-null id: the row with the largest line_no."""
    rows = posts.filter(F.col("id").isNotNull())
    packed = rows.groupBy("id").agg(
        F.max_by(F.struct(*POST_COLUMNS), F.col("line_no")).alias("r"))
    return packed.select(*[F.col(f"r.{c}").alias(c) for c in POST_COLUMNS])


def label_conflicts(posts: DataFrame) -> DataFrame:
    rows = posts.filter(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.array_sort(F.collect_set("polarity")).alias("polarities"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_line"))
    return agg.filter(F.size("polarities") >= 2).select(
        "id", F.col("polarities").cast("array<int>").alias("polarities"), "n_lines", "first_line")


def user_activity(posts: DataFrame, k: int = 20) -> DataFrame:
    rows = posts.filter(F.col("user").isNotNull())
    per_user = rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("polarity") == 4).alias("pos"),
        F.count_if(F.col("polarity") == 0).alias("neg"))
    total = rows.count()
    top = per_user.orderBy(F.col("n").desc(), F.col("user").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("user").asc())
    return top.select(
        "user", "n", "distinct_ids", "pos", "neg",
        (F.col("n") / F.lit(float(total) if total else None)).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def user_sentiment(posts: DataFrame) -> DataFrame:
    rows = posts.filter(F.col("user").isNotNull() & F.col("polarity").isin(0, 4))
    with_id = rows.filter(F.col("id").isNotNull()).select(
        "user", "id", "polarity", "tweet").distinct()
    no_id = rows.filter(F.col("id").isNull()).select("user", "id", "polarity", "tweet")
    both = with_id.unionByName(no_id)
    agg = both.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("polarity") == 4).alias("pos"))
    return agg.select("user", "n", "pos", (F.col("pos") / F.col("n")).alias("pos_share"))


def polarity_counts(df: DataFrame) -> list:
    pol = F.col("polarity")
    return [
        F.count_if(pol == 4).alias("pos"),
        F.count_if(pol == 0).alias("neg"),
        F.count_if(pol == 2).alias("neutral"),
        F.count_if(pol.isNull() | ~pol.isin(0, 2, 4)).alias("other"),
    ]


def daily_sentiment(posts: DataFrame) -> DataFrame:
    dated = posts.select(post_local_date("date").alias("day"), "polarity").filter(
        F.col("day").isNotNull())
    agg = dated.groupBy("day").agg(*polarity_counts(dated))
    share = F.when((F.col("pos") + F.col("neg")) > 0,
                   F.col("pos") / (F.col("pos") + F.col("neg")))
    return agg.select("day", "pos", "neg", "neutral", "other", share.alias("pos_share"))


def flag_late(posts: DataFrame, delay_hours: int = 24, chunk_rows: int = 1 << 20) -> DataFrame:
    """Rows whose time is more than ``delay_hours`` behind the latest time of earlier lines.

    The running maximum over line order is computed per chunk of line numbers
    (a window inside each chunk) plus the maximum of all earlier chunks (a
    prefix over the small per-chunk table), so no single task sees every row.
    """
    dated = posts.select("line_no", post_timestamp("date").alias("ts")).filter(
        F.col("ts").isNotNull()).withColumn("_chunk", F.floor(F.col("line_no") / chunk_rows))
    chunk_max = dated.groupBy("_chunk").agg(F.max("ts").alias("_cmax"))
    prior = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select("_chunk", F.max("_cmax").over(prior).alias("_before"))
    inner = Window.partitionBy("_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    running = dated.withColumn("_within", F.max("ts").over(inner)).join(
        F.broadcast(chunk_prior), "_chunk")
    seen = F.greatest(F.col("_within"), F.col("_before"))
    out = running.select("line_no", "ts", seen.alias("seen"))
    late = out.filter(F.col("ts") < F.col("seen") - F.expr(f"INTERVAL {delay_hours} HOURS"))
    return late.select("line_no", "ts", "seen",
                       (F.unix_seconds("seen") - F.unix_seconds("ts")).alias("lag_seconds"))


def hourly_user_bursts(posts: DataFrame, factor: float) -> DataFrame:
    """(user, hour, n, median) where an author's posts in an hour exceed ``factor`` times their median.

    Repeated lines of one id count once. Hours without a post do not enter the median.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp(post_timestamp("date")) / 3600) * 3600)
    rows = posts.select("user", hour.alias("hour"), "id").filter("user is not null and hour is not null")
    counts = rows.groupBy("user", "hour").agg(
        (F.countDistinct("id") + F.count_if(F.col("id").isNull())).alias("n"))
    usual = counts.groupBy("user").agg(F.percentile("n", 0.5).alias("median"))
    return counts.join(usual, "user").filter(F.col("n") > factor * F.col("median")).select("user", "hour", "n", "median")
