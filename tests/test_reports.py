"""Report operators whose distributed form needs a brute-force check."""

import datetime as dt
import random

from moodflow.operators.posts_reports import flag_late
from moodflow.sources.posts import POSTS_SCHEMA


def test_flag_late_across_chunks_matches_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2019, 4, 1)
    rows, times = [], []
    for i in range(300):
        t = base + dt.timedelta(hours=i // 2) - dt.timedelta(hours=rnd.choice([0, 0, 0, 30, 60]))
        date = t.strftime("%a %b %d %H:%M:%S PDT %Y") if i % 17 else "n/a"
        rows.append((i, 4, i, date, "q", "u", "t"))
        times.append(t if i % 17 else None)
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    got = {r["line_no"]: r["lag_seconds"] for r in flag_late(posts, 24, chunk_rows=7).collect()}
    want, seen = {}, None
    for i, t in enumerate(times):
        if t is None:
            continue
        if seen is not None and t < seen - dt.timedelta(hours=24):
            want[i] = int((seen - t).total_seconds())
        seen = t if seen is None else max(seen, t)
    assert want and got == want


def test_equal_width_histogram(spark):
    from moodflow.plans.features import equal_width_histogram

    values = [1, 1, 2, 5, 7, 10, 10, 11, 21]
    df = spark.createDataFrame([(v,) for v in values], "length int")
    got = {r["bin"]: (r["lower"], r["upper"], r["n"])
           for r in equal_width_histogram(spark, df, "length").collect()}
    lo, w = 1.0, 2.0
    want = {b: (lo + (b - 1) * w, lo + b * w,
                sum(1 for v in values if min(int((v - lo) // w) + 1, 10) == b)) for b in range(1, 11)}
    assert got == want and sum(n for _, _, n in got.values()) == len(values)
    same = spark.createDataFrame([(4,), (4,)], "length int")
    flat = {r["bin"]: r["n"] for r in equal_width_histogram(spark, same, "length").collect()}
    assert flat[1] == 2 and sum(flat.values()) == 2 and len(flat) == 10
