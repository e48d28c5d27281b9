"""Jobs that read, check, label, order and cut the raw exports.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators import conversations, labels, posts_reports
from moodflow.operators.ordering import rank_by_key, seeded_hash
from moodflow.plans import common
from moodflow.session import fresh_path
from moodflow.sources.posts import split_valid_posts
from moodflow.sources.vectors import parse_vector_lines
from moodflow.sources.vectors import word_ids as vector_word_ids

BATCH_SIZE = 128


def _read_checked(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    valid, quarantine = split_valid_posts(raw)
    base = fresh_path(spark, name)
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    valid.write.mode("overwrite").parquet(f"{base}/posts")
    return spark.read.parquet(f"{base}/posts")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training export: rows with polarity 0/2/4, an id and a text; the rest
    are written to a quarantine table with the reason."""
    return _read_checked(spark, common.posts(spark, data_dir), "read_posts")


def read_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed test export with the same checks as the training export."""
    return _read_checked(spark, common.test_posts(spark, data_dir), "read_test_posts")


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per word (last valid line wins); bad lines are quarantined."""
    vectors, quarantine = parse_vector_lines(common.vector_lines(spark, data_dir))
    base = fresh_path(spark, "read_word_vectors")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    vectors.write.mode("overwrite").parquet(f"{base}/vectors")
    return spark.read.parquet(f"{base}/vectors").select("word", "vector", "line_no")


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector-file word and the line number of its last line."""
    return vector_word_ids(common.vector_lines(spark, data_dir))


def drop_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.drop_neutral(common.posts(spark, data_dir))


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.binarize_labels(common.posts(spark, data_dir))


def select_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.select_labeled(common.posts(spark, data_dir))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = common.SEED) -> DataFrame:
    """Reproducible order of labelled rows, numbered 0..n-1 (MD5 of 'seed:line_no')."""
    rows = labels.labelled_posts(common.posts(spark, data_dir)).select("line_no")
    keyed = rows.withColumn("_key", seeded_hash(seed, "line_no"))
    ranked = rank_by_key(keyed, "_key", "line_no", out_col="pos")
    return ranked.select(F.col("line_no").alias("row_id"), F.col("pos").cast("bigint"))


def split_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labels.labelled_posts(common.posts(spark, data_dir))
    return common.split_train_val(posts)


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table of all three splits (written once, read back)."""
    return common.load_datasets(spark, data_dir)


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE,
                   seed: int = common.SEED, epochs: int = 3) -> DataFrame:
    """Per epoch, reshuffled mini-batches of the training rows."""
    train = common.load_datasets(spark, data_dir).filter(F.col("split") == "train")
    per_epoch = train.select(
        "row_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = per_epoch.withColumn("_key", seeded_hash(seed, "epoch", "row_id"))
    ranked = rank_by_key(keyed, "_key", "row_id", out_col="_place", group_cols=["epoch"])
    return ranked.select("epoch", "row_id",
                         F.floor(F.col("_place") / batch_size).cast("bigint").alias("batch_id"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = common.load_datasets(spark, data_dir)
    counts = ds.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", "label", "n", (F.col("n") / F.col("_total")).alias("share"))


def post_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (posts_reports.quality_counts(common.posts(spark, data_dir), "posts")
            + posts_reports.quality_counts(common.test_posts(spark, data_dir), "test_posts"))
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("check", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def parse_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_reports.parse_dates(common.posts(spark, data_dir))


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_reports.dedupe_first(common.posts(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_reports.label_conflicts(common.posts(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return posts_reports.user_activity(common.posts(spark, data_dir), k)


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_reports.user_sentiment(common.posts(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_reports.daily_sentiment(common.posts(spark, data_dir))


def hourly_user_bursts(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Hours in which an author posts over ``factor`` times their own median hour."""
    return posts_reports.hourly_user_bursts(common.posts(spark, data_dir), factor)


def conversation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative posts of every conversation that reply links join."""
    replies = spark.read.schema("post_id long, reply_to long").parquet(common.table_path(data_dir, "replies"))
    return conversations.conversation_sentiment(common.posts(spark, data_dir), replies,
                                                lambda df: common.materialize(spark, df, "conversations"))


def flag_late_posts(spark: SparkSession, data_dir: str, delay_hours: int = 24) -> DataFrame:
    return posts_reports.flag_late(common.posts(spark, data_dir), delay_hours)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) of the jobs above, over views named after the tables.

LABELLED = "polarity IN (0, 4) AND tweet IS NOT NULL"
SHUFFLE_ORDER = "md5('42:' || CAST(line_no AS VARCHAR)), line_no"

NON_NEUTRAL_ROWS_SQL = """
SELECT * FROM posts WHERE polarity IS NOT NULL AND polarity <> 2
"""

BINARY_LABELS_SQL = """
SELECT line_no, polarity, CAST(floor(polarity / 4.0) AS INTEGER) AS label
FROM posts WHERE polarity IS NOT NULL AND polarity <> 2
"""

LABELED_TEXT_SQL = """
SELECT line_no AS row_id, CAST(floor(polarity / 4.0) AS INTEGER) AS label, tweet AS text
FROM posts WHERE polarity IS NOT NULL AND polarity <> 2
"""

SEEDED_ORDER_SQL = f"""
SELECT line_no AS row_id, row_number() OVER (ORDER BY {SHUFFLE_ORDER}) - 1 AS pos
FROM posts WHERE {LABELLED}
"""

TRAIN_VAL_CUT_SQL = f"""
WITH o AS (
  SELECT line_no, polarity, tweet, row_number() OVER (ORDER BY {SHUFFLE_ORDER}) - 1 AS pos
  FROM posts WHERE {LABELLED})
SELECT line_no AS row_id, CAST(polarity / 4 AS INTEGER) AS label, tweet AS text,
       CASE WHEN pos < 8000 THEN 'val' ELSE 'train' END AS split
FROM o WHERE pos < 33000
"""

LABELLED_SPLITS_SQL = TRAIN_VAL_CUT_SQL + f"""
UNION ALL
SELECT line_no AS row_id, CAST(polarity / 4 AS INTEGER) AS label, tweet AS text, 'test' AS split
FROM test_posts WHERE {LABELLED}
"""

SPLIT_LABEL_COUNTS_SQL = f"""
WITH d AS ({LABELLED_SPLITS_SQL})
SELECT split, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM d GROUP BY split, label
"""

EPOCH_BATCHES_SQL = f"""
WITH d AS ({LABELLED_SPLITS_SQL}), t AS (SELECT row_id FROM d WHERE split = 'train'),
e AS (SELECT t.row_id, g.epoch FROM t, (SELECT range AS epoch FROM range(3)) g)
SELECT CAST(epoch AS INTEGER) AS epoch, row_id,
       (row_number() OVER (PARTITION BY epoch
          ORDER BY md5('42:' || CAST(epoch AS VARCHAR) || ':' || CAST(row_id AS VARCHAR)), row_id) - 1)
         // 128 AS batch_id
FROM e
"""

FIRST_LINE_PER_ID_SQL = """
SELECT line_no, polarity, id, date, query, "user", tweet FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS r
  FROM posts WHERE id IS NOT NULL) WHERE r = 1
"""

CONFLICTING_LABELS_SQL = """
SELECT id, list_sort(list_distinct(list(polarity))) AS polarities, count(*) AS n_lines,
       min(line_no) AS first_line
FROM posts WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT polarity) >= 2
"""

LAST_LINE_PER_WORD_SQL = """
WITH w AS (
  SELECT line_no, regexp_replace(line, '[ \\t\\r]+$', '') AS t FROM vector_lines)
SELECT regexp_extract(t, '^([^ \\t]*)', 1) AS word, max(line_no) AS word_id
FROM w WHERE length(t) > 0 GROUP BY 1
"""

TOP_AUTHORS_SQL = """
WITH u AS (
  SELECT "user", count(*) AS n, count(DISTINCT id) AS distinct_ids,
         count(*) FILTER (WHERE polarity = 4) AS pos, count(*) FILTER (WHERE polarity = 0) AS neg
  FROM posts WHERE "user" IS NOT NULL GROUP BY "user"),
tot AS (SELECT sum(n) AS total FROM u)
SELECT "user", n, distinct_ids, pos, neg, n / total AS share,
       CAST(row_number() OVER (ORDER BY n DESC, "user") AS INTEGER) AS rank
FROM u, tot ORDER BY n DESC, "user" LIMIT 20
"""

AUTHOR_POSITIVE_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT "user", id, polarity, tweet FROM posts
  WHERE "user" IS NOT NULL AND polarity IN (0, 4) AND id IS NOT NULL
  UNION ALL
  SELECT "user", id, polarity, tweet FROM posts
  WHERE "user" IS NOT NULL AND polarity IN (0, 4) AND id IS NULL)
SELECT "user", count(*) AS n, count(*) FILTER (WHERE polarity = 4) AS pos,
       count(*) FILTER (WHERE polarity = 4) / count(*) AS pos_share
FROM r GROUP BY "user"
"""

POST_DATE_PATTERN = (
    "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} PDT [0-9]{4}$")

DAILY_POLARITY_SQL = f"""
WITH d AS (
  SELECT CAST(try_strptime(date, '%a %b %d %H:%M:%S PDT %Y') AS DATE) AS day, polarity
  FROM posts WHERE regexp_full_match(date, '{POST_DATE_PATTERN}'))
SELECT day, count(*) FILTER (WHERE polarity = 4) AS pos, count(*) FILTER (WHERE polarity = 0) AS neg,
       count(*) FILTER (WHERE polarity = 2) AS neutral,
       count(*) FILTER (WHERE polarity IS NULL OR polarity NOT IN (0, 2, 4)) AS other,
       CASE WHEN count(*) FILTER (WHERE polarity IN (0, 4)) > 0
            THEN count(*) FILTER (WHERE polarity = 4) / count(*) FILTER (WHERE polarity IN (0, 4))
       END AS pos_share
FROM d WHERE day IS NOT NULL GROUP BY day
"""

POST_TIMES_SQL = f"""
WITH d AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(date, '{POST_DATE_PATTERN}')
              THEN try_strptime(date, '%a %b %d %H:%M:%S PDT %Y') + INTERVAL 7 HOUR END AS ts
  FROM posts)
SELECT line_no, ts, ts IS NOT NULL AS date_ok FROM d
"""

LATE_POSTS_SQL = f"""
WITH d AS (
  SELECT line_no, try_strptime(date, '%a %b %d %H:%M:%S PDT %Y') + INTERVAL 7 HOUR AS ts
  FROM posts WHERE regexp_full_match(date, '{POST_DATE_PATTERN}')),
s AS (
  SELECT line_no, ts, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS seen
  FROM d WHERE ts IS NOT NULL)
SELECT line_no, ts, seen, CAST(epoch(seen) - epoch(ts) AS BIGINT) AS lag_seconds
FROM s WHERE ts < seen - INTERVAL 24 HOUR
"""

MAJORITY_CLASS_SQL = f"""
WITH d AS ({LABELLED_SPLITS_SQL}),
m AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) >= count(*) FILTER (WHERE label = 0)
                  THEN 1 ELSE 0 END AS predicted FROM d WHERE split = 'train'),
c AS (
  SELECT split, m.predicted,
         count(*) FILTER (WHERE m.predicted = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE m.predicted = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE m.predicted = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE m.predicted = 0 AND label = 0) AS tn
  FROM d, m GROUP BY split, m.predicted),
r AS (
  SELECT split, predicted, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT split, predicted, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0 END AS f1
FROM r
"""

BLANK_RE2 = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*")


def _quality_sql(table: str) -> str:
    checks = ["null_polarity", "bad_polarity", "null_id", "null_tweet", "blank_tweet",
              "bad_date", "repeated_line", "conflicting_id"]
    names = ", ".join(f"'{c}'" for c in checks)
    return f"""
SELECT '{table}' AS source, unnest([{names}]) AS "check",
       unnest([r.null_polarity, r.bad_polarity, r.null_id, r.null_tweet, r.blank_tweet,
               r.bad_date, r.rows - d.distinct_rows, c.conflicting_id]) AS n, r.rows
FROM (SELECT count(*) AS rows,
             count(*) FILTER (WHERE polarity IS NULL) AS null_polarity,
             count(*) FILTER (WHERE polarity IS NOT NULL AND polarity NOT IN (0, 2, 4))
               AS bad_polarity,
             count(*) FILTER (WHERE id IS NULL) AS null_id,
             count(*) FILTER (WHERE tweet IS NULL) AS null_tweet,
             count(*) FILTER (WHERE tweet IS NOT NULL AND regexp_full_match(tweet, '{BLANK_RE2}'))
               AS blank_tweet,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '{POST_DATE_PATTERN}')
               AND try_strptime(date, '%a %b %d %H:%M:%S PDT %Y') IS NOT NULL, false)) AS bad_date
      FROM {table}) r,
     (SELECT count(*) AS distinct_rows
      FROM (SELECT DISTINCT polarity, id, date, query, "user", tweet FROM {table})) d,
     (SELECT count(*) AS conflicting_id FROM (
        SELECT id FROM {table} WHERE id IS NOT NULL AND polarity IN (0, 4)
        GROUP BY id HAVING count(DISTINCT polarity) > 1)) c
"""


EXPORT_FAULTS_SQL = _quality_sql("posts") + "UNION ALL" + _quality_sql("test_posts")
