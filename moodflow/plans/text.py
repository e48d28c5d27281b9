"""Jobs over post text: each cleaning rule on its own, the full cleaning, tokens,
stems, and text-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import text as rules
from moodflow.operators.labels import is_labelled
from moodflow.operators.ordering import rank_by_key, seeded_hash
from moodflow.operators.tokens import clean_rows, stem_dictionary as build_stem_dictionary
from moodflow.operators.tokens import token_rows
from moodflow.plans import common


def _rule(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return common.posts(spark, data_dir).select("line_no", fn(F.col("tweet")).alias("text"))


def tag_urls(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_urls)


def tag_users(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_users)


def tag_numbers(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_numbers)


def tag_emoticons(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_emoticons)


def split_punctuation(spark, data_dir):
    return _rule(spark, data_dir, rules.split_punctuation)


def split_hashtags(spark, data_dir):
    return _rule(spark, data_dir, rules.split_hashtags)


def tag_allcaps(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_allcaps)


def tag_elongation(spark, data_dir):
    return _rule(spark, data_dir, rules.tag_elongation)


def tag_social_text(spark, data_dir):
    posts = common.posts(spark, data_dir).select("line_no", "tweet")
    return rules.with_clean_text(posts, "tweet", "text", tag_only=True).select("line_no", "text")


def expand_contractions(spark, data_dir):
    return _rule(spark, data_dir, rules.expand_contractions)


def normalize_text(spark, data_dir):
    return _rule(spark, data_dir, rules.normalize_text)


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every post once; the written table is the input of later jobs."""
    posts = common.posts(spark, data_dir).select("line_no", F.col("tweet").alias("text"))
    return common.materialize(spark, clean_rows(posts, ["line_no"]), "clean_posts")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.posts(spark, data_dir).filter(F.col("tweet").isNotNull()).select(
        "line_no", F.col("tweet").alias("text"))
    cleaned = common.materialize(spark, clean_rows(posts, ["line_no"]), "cleaned")
    return token_rows(cleaned, ["line_no"]).select(
        "line_no", F.col("pos").cast("int").alias("pos"), "token")


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.posts(spark, data_dir).filter(F.col("tweet").isNotNull()).select(
        "line_no", F.col("tweet").alias("text"))
    cleaned = common.materialize(spark, clean_rows(posts, ["line_no"]), "cleaned")
    return build_stem_dictionary(token_rows(cleaned, ["line_no"]))


def preview_cleaning(spark: SparkSession, data_dir: str, n: int = 25,
                     n_train: int = common.N_TRAIN, n_val: int = common.N_VAL,
                     seed: int = common.SEED) -> DataFrame:
    """The first n training rows in shuffle order, before and after cleaning.

    Only the first n_val + n places are ranked; the cleaning runs on n rows.
    """
    labelled = common.posts(spark, data_dir).filter(is_labelled())
    keyed = labelled.withColumn("_key", seeded_hash(seed, "line_no"))
    ranked = rank_by_key(keyed, "_key", "line_no", out_col="_place",
                         limit=n_val + min(n, n_train))
    head = ranked.filter(F.col("_place") >= n_val).select(
        (F.col("_place") - n_val).cast("int").alias("pos"),
        F.col("line_no").alias("row_id"), F.col("tweet").alias("text"))
    return rules.with_clean_text(head, "text", "clean")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive hashtag counts and the number of distinct authors using each."""
    posts = common.posts(spark, data_dir).filter(F.col("tweet").isNotNull())
    tags = posts.select(
        "user",
        F.explode(F.regexp_extract_all(
            "tweet", F.lit(f"#([^{rules.WHITESPACE}#]+)"), 1)).alias("tag"))
    return tags.groupBy(F.lower("tag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user").alias("users"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of posts whose cleaned text is identical and not empty."""
    posts = common.posts(spark, data_dir).filter(F.col("tweet").isNotNull())
    cleaned = rules.with_clean_text(posts.select("line_no", "id", "user", "polarity", "tweet"),
                                    "tweet", "clean")
    # Written first: a filter on the clean text would run all rules once more.
    cleaned = common.materialize(spark, cleaned, "clean-texts")
    groups = cleaned.filter(F.col("clean") != "").groupBy("clean").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.countDistinct("user").alias("n_users"),
        F.countDistinct("polarity").alias("n_labels"),
        F.min("line_no").alias("first_line"))
    return groups.filter(F.col("n_rows") >= 2)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test posts whose clean text the training set has too, with how often and under which label."""
    rows = common.load_datasets(spark, data_dir)
    rows = common.materialize(spark, rules.with_clean_text(rows, "text", "clean"), "clean-splits").filter("clean <> ''")
    train = rows.filter("split = 'train'").groupBy("clean").agg(
        F.count("*").alias("n_train"), F.sum("label").alias("n_positive"))
    same = F.when(F.col("label") == 1, F.col("n_positive")).otherwise(F.col("n_train") - F.col("n_positive"))
    return rows.filter("split <> 'train'").join(train, "clean").select(
        "split", "row_id", "label", "n_train", same.cast("long").alias("n_same_label"))


# Expected-result SQL (DuckDB) of hashtag_counts over a view named posts. White space
# is the Unicode set of the rules, spelled for the RE2 engine.
HASHTAG_WHITESPACE_RE2 = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
HASHTAG_COUNTS_SQL = f"""
WITH t AS (
  SELECT "user", unnest(regexp_extract_all(tweet, '#([^{HASHTAG_WHITESPACE_RE2}#]+)', 1)) AS tag
  FROM posts WHERE tweet IS NOT NULL)
SELECT lower(tag) AS hashtag, count(*) AS n, count(DISTINCT "user") AS users
FROM t GROUP BY lower(tag)
"""
