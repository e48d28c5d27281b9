"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from moodflow.plans import loading, text
from moodflow.plans.sql import EXPECTED_RESULT_SQL

JOBS = {
    "drop_neutral": loading.drop_neutral,
    "binarize_labels": loading.binarize_labels,
    "select_labeled": loading.select_labeled,
    "shuffle_rows": loading.shuffle_rows,
    "split_train_val": loading.split_train_val,
    "load_datasets": loading.load_datasets,
    "class_balance": loading.class_balance,
    "assign_batches": loading.assign_batches,
    "dedupe_posts": loading.dedupe_posts,
    "label_conflicts": loading.label_conflicts,
    "word_ids": loading.word_ids,
    "user_activity": loading.user_activity,
    "user_sentiment": loading.user_sentiment,
    "daily_sentiment": loading.daily_sentiment,
    "flag_late_posts": loading.flag_late_posts,
    "parse_post_dates": loading.parse_post_dates,
    "hashtag_counts": text.hashtag_counts,
    "post_quality_report": loading.post_quality_report,
}

TABLES = ["posts", "test_posts", "vector_lines", "model_weights"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _rows(cols, rows):
    return sorted((tuple(_norm(r[i]) for i in range(len(cols))) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    cols, expected = _duck(folder, EXPECTED_RESULT_SQL[name])
    df = JOBS[name](spark, folder).select(*cols)
    got = [tuple(r) for r in df.collect()]
    assert _rows(cols, got) == _rows(cols, expected)


def test_majority_baseline_matches_reference_sql(spark, data_root):
    from moodflow.plans import scoring

    folder = os.path.join(data_root, "sf0.01")
    cols, expected = _duck(folder, EXPECTED_RESULT_SQL["majority_baseline"])
    got = [tuple(r) for r in scoring.majority_baseline(spark, folder).select(*cols).collect()]
    assert _rows(cols, got) == _rows(cols, expected)
