"""Vocabulary, feature and text-statistics jobs.

Most jobs start from the same pipeline: labelled rows -> clean text (written)
-> token rows -> stems via a dictionary of distinct tokens -> lookups against
the parsed word vectors or the training vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import TAGS
from moodflow.operators import features as feat
from moodflow.operators import vocab as voc
from moodflow.operators.cooccurrence import stem_pairs
from moodflow.operators.dates import post_local_date, post_timestamp
from moodflow.operators.labels import binary_label
from moodflow.operators.ordering import rank_by_order
from moodflow.operators.tokens import stem_tokens, token_rows
from moodflow.plans import common
from moodflow.sources.posts import read_posts_csv
from moodflow.sources.vectors import VECTOR_DIM, parse_vector_lines, read_vector_text

PAD_LENGTH = feat.PAD_LENGTH
DATASET_KEYS = ["split", "row_id", "label"]


# ---------------------------------------------------------------------------
# Shared fitted pieces


@dataclass
class Vocabulary:
    restricted: DataFrame  # word, vector
    ids: DataFrame  # word, token_id
    unknown: DataFrame  # n_words, vector
    table: DataFrame  # token_id, word, kind, vector
    size: int  # V


def fit_vocabulary(spark: SparkSession, train_stemmed: DataFrame, vectors: common.Vectors
                   ) -> Vocabulary:
    """Vocabulary of the training stems with vectors, ids and the embedding table (written)."""
    vocabulary = voc.extract_vocabulary(train_stemmed)
    restricted = common.materialize(spark, voc.restrict_vocabulary(vocabulary, vectors.table),
                                    "restricted")
    ids = common.materialize(spark, voc.vocabulary_ids(restricted), "vocab_ids")
    size = ids.count()
    unknown = voc.unknown_vector(restricted)
    table = common.materialize(
        spark, voc.embedding_table(ids, restricted, unknown, vectors.dim), "embedding")
    return Vocabulary(restricted, ids, unknown, table, size)


@dataclass
class DatasetPipeline:
    datasets: DataFrame
    tokens: common.TokenTables
    vectors: common.Vectors


def dataset_pipeline(spark: SparkSession, data_dir: str) -> DatasetPipeline:
    """load_datasets, then clean and stem all three splits once."""
    ds = common.load_datasets(spark, data_dir)
    tokens = common.clean_and_stem(spark, ds, DATASET_KEYS)
    return DatasetPipeline(ds, tokens, common.word_vectors(spark, data_dir))


def train_vocabulary(spark: SparkSession, pipe: DatasetPipeline) -> Vocabulary:
    train = pipe.tokens.stemmed.filter(F.col("split") == "train")
    return fit_vocabulary(spark, train, pipe.vectors)


# ---------------------------------------------------------------------------
# Vocabulary jobs


def extract_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = dataset_pipeline(spark, data_dir)
    return voc.extract_vocabulary(pipe.tokens.stemmed.filter(F.col("split") == "train"))


def restrict_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_vocabulary(spark, dataset_pipeline(spark, data_dir)).restricted


def vocabulary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_vocabulary(spark, dataset_pipeline(spark, data_dir)).ids


def unknown_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_vocabulary(spark, dataset_pipeline(spark, data_dir)).unknown


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_vocabulary(spark, dataset_pipeline(spark, data_dir)).table


# ---------------------------------------------------------------------------
# Token lookups over the labelled rows of the training export


def _labelled_with_vocabulary(spark: SparkSession, data_dir: str):
    pipe = dataset_pipeline(spark, data_dir)
    vocab = train_vocabulary(spark, pipe)
    posts = common.labelled_post_tokens(spark, data_dir)
    return posts, vocab, pipe.vectors


def lookup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.labelled_post_tokens(spark, data_dir)
    vectors = common.word_vectors(spark, data_dir)
    out = feat.lookup_vectors(token_rows(posts.cleaned, ["line_no"]), posts.dictionary, vectors.table, vectors.dim)
    return out.select("line_no", F.col("pos").cast("int").alias("pos"), "stem", "hit", "vector")


def mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.labelled_post_tokens(spark, data_dir)
    vectors = common.word_vectors(spark, data_dir)
    texts = posts.cleaned.filter("tokens is not null")
    return feat.mean_pool(texts, posts.dictionary, vectors.table, ["line_no"], vectors.dim)


def lookup_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, vocab, _ = _labelled_with_vocabulary(spark, data_dir)
    out = feat.lookup_token_ids(token_rows(posts.cleaned, ["line_no"]), posts.dictionary, vocab.ids, vocab.size)
    return out.select("line_no", F.col("pos").cast("int").alias("pos"), "stem", "token_id")


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, vocab, _ = _labelled_with_vocabulary(spark, data_dir)
    texts = posts.cleaned.filter("tokens is not null")
    return feat.encode_sequences(texts, posts.dictionary, vocab.ids, ["line_no"], vocab.size)


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, vocab, _ = _labelled_with_vocabulary(spark, data_dir)
    texts = posts.cleaned.filter("tokens is not null")
    seqs = feat.encode_sequences(texts, posts.dictionary, vocab.ids, ["line_no"], vocab.size)
    return feat.embed_sequences(seqs, vocab.table, ["line_no"])


def pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job for the perceptron: (row_id, split, label, features), written."""
    pipe = dataset_pipeline(spark, data_dir)
    pooled = feat.mean_pool(pipe.tokens.cleaned.filter("tokens is not null"), pipe.tokens.dictionary,
                            pipe.vectors.table, DATASET_KEYS, pipe.vectors.dim)
    out = pooled.select("row_id", "split", "label", "features")
    return common.materialize(spark, out, "pooled_features")


def features_from_files(spark: SparkSession, posts: str, test_posts: str, vectors: str) -> DataFrame:
    """Whole feature job from raw files: two Latin-1 CSV exports and a UTF-8 vector text file.

    (row_id, split, label, features), written; ``row_id`` is a record's place in its export.
    Malformed vector lines are kept in a table of their own.
    """
    ds = common.materialize(spark, common.build_datasets(read_posts_csv(spark, posts), read_posts_csv(spark, test_posts)),
                            "datasets")
    tokens = common.clean_and_stem(spark, ds, DATASET_KEYS)
    parsed, quarantine = parse_vector_lines(read_vector_text(spark, vectors))
    common.materialize(spark, quarantine, "vector_quarantine")
    table = common.materialize(spark, parsed, "vectors")
    pooled = feat.mean_pool(tokens.cleaned.filter("tokens is not null"), tokens.dictionary, table, DATASET_KEYS, VECTOR_DIM)
    return common.materialize(spark, pooled.select("row_id", "split", "label", "features"), "pooled_features")


def build_sequence_features(spark: SparkSession, data_dir: str,
                            pad_length: int = PAD_LENGTH):
    """(sequence table, vocabulary): all splits encoded with the training vocabulary."""
    pipe = dataset_pipeline(spark, data_dir)
    vocab = train_vocabulary(spark, pipe)
    seqs = feat.encode_sequences(pipe.tokens.cleaned.filter("tokens is not null"), pipe.tokens.dictionary,
                                 vocab.ids, DATASET_KEYS, vocab.size, pad_length)
    table = common.materialize(spark, seqs.select("row_id", "split", "label", "token_ids"),
                               "sequence_features")
    return table, vocab


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sequence_features(spark, data_dir)[0]


# ---------------------------------------------------------------------------
# Text statistics


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = dataset_pipeline(spark, data_dir)
    vocab = train_vocabulary(spark, pipe)
    vec = pipe.vectors.table.select(F.col("word").alias("stem"), F.lit(True).alias("_vh"))
    ids = vocab.ids.select(F.col("word").alias("stem"), F.lit(True).alias("_ih"))
    t = pipe.tokens.stemmed.join(vec, "stem", "left")
    t = t.join(ids, "stem", "left")
    per_token = t.groupBy("split").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("_vh").isNotNull()).alias("vector_hits"),
        F.count_if(F.col("_ih").isNotNull()).alias("vocab_hits"))
    per_stem = t.select("split", "stem", "_vh").distinct().groupBy("split").agg(
        F.count(F.lit(1)).alias("stems"),
        F.count_if(F.col("_vh").isNotNull()).alias("stem_hits"))
    out = per_token.join(per_stem, "split")
    return out.select("split", "tokens", "vector_hits", "vocab_hits", "stems", "stem_hits",
                      (F.col("vector_hits") / F.col("tokens")).alias("token_rate"))


def _stem_counts(stemmed: DataFrame) -> DataFrame:
    per_post = stemmed.groupBy("line_no", "polarity", "stem").agg(F.count("*").alias("k"))
    return per_post.groupBy("stem").agg(
        F.sum("k").alias("n"), F.count("*").alias("docs"), F.count_if(F.col("polarity") == 4).alias("pos_docs"))


def stem_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.labelled_post_tokens(spark, data_dir)
    ranked = rank_by_order(_stem_counts(posts.stemmed), [F.col("n").desc(), F.col("stem").asc()], "rank")
    return ranked.select("stem", "n", "docs", "pos_docs", "rank")


def stem_cooccurrence(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Pairs of stems that stand close together in labelled posts, with the posts of each class that have them."""
    return stem_pairs(common.labelled_post_tokens(spark, data_dir).stemmed, window)


def oov_stems(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Most frequent stems with no vector, and whether an unstemmed token had one."""
    posts = common.labelled_post_tokens(spark, data_dir)
    vectors = common.word_vectors(spark, data_dir)
    words = vectors.table.select(F.col("word").alias("stem"))
    missing = posts.stemmed.join(words, "stem", "left_anti")
    counts = missing.groupBy("stem").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("stem").asc()).limit(k)
    # raw_hit: some token mapping to this stem equals a vector word.
    raw = posts.dictionary.join(
        vectors.table.select(F.col("word").alias("token")), "token", "left_semi"
    ).select("stem").distinct().withColumn("raw_hit", F.lit(True))
    out = top.join(raw, "stem", "left").withColumn(
        "raw_hit", F.coalesce(F.col("raw_hit"), F.lit(False)))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("n").desc(), F.col("stem").asc())
    return out.select("stem", "n", "raw_hit", F.row_number().over(w).cast("int").alias("rank"))


def oov_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stems without a pretrained vector per search query, to see where the vocabulary misses most."""
    posts = common.posts(spark, data_dir).filter(F.col("tweet").isNotNull()).select(
        "line_no", "query", F.col("tweet").alias("text"))
    stemmed = common.clean_and_stem(spark, posts, ["line_no", "query"]).stemmed
    words = common.word_vectors(spark, data_dir).table.select(F.col("word").alias("stem"), F.lit(0).alias("missed"))
    counts = stemmed.groupBy("query", "stem").agg(F.count("*").alias("k")).join(words, "stem", "left")
    missed = F.coalesce("missed", F.lit(1))
    found = counts.groupBy("query").agg(
        F.sum("k").alias("tokens"), F.sum(F.col("k") * missed).alias("oov_tokens"),
        F.count("*").alias("stems"), F.sum(missed).alias("oov_stems"))
    rows = posts.groupBy(F.col("query").alias("q")).agg(F.count("*").alias("n"))
    return found.join(rows, F.col("query").eqNullSafe(F.col("q"))).select(
        "query", "n", "tokens", "oov_tokens", "stems", "oov_stems",
        (F.col("oov_tokens") / F.col("tokens")).alias("token_share"),
        (F.col("oov_stems") / F.col("stems")).alias("stem_share"))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = common.labelled_post_tokens(spark, data_dir)
    tokens = posts.stemmed.filter(F.col("token").isin(*TAGS)).select(
        "line_no", F.col("token").alias("tag"), binary_label().alias("label"))
    counts = tokens.groupBy("tag", "label").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("line_no").alias("docs"))
    grid = spark.createDataFrame([(t, lab) for t in TAGS for lab in (0, 1)],
                                 "tag string, label int")
    return grid.join(counts, ["tag", "label"], "left").select(
        "tag", "label", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("docs", F.lit(0)).alias("docs"))


def sentiment_lexicon(spark: SparkSession, data_dir: str, min_docs: int = 5) -> DataFrame:
    posts = common.labelled_post_tokens(spark, data_dir)
    totals = posts.cleaned.agg(F.count_if(F.col("polarity") == 4).alias("P"),
                               F.count_if(F.col("polarity") == 0).alias("N")).first()
    p_total, n_total = float(totals["P"]), float(totals["N"])
    docs = posts.stemmed.select("line_no", "polarity", "stem").distinct().groupBy("stem").agg(
        F.count_if(F.col("polarity") == 4).alias("pos_docs"),
        F.count_if(F.col("polarity") == 0).alias("neg_docs"))
    lo = (F.log((F.col("pos_docs") + 1) / F.lit(p_total + 1))
          - F.log((F.col("neg_docs") + 1) / F.lit(n_total + 1)))
    return docs.filter(F.col("pos_docs") + F.col("neg_docs") >= min_docs).select(
        "stem", "pos_docs", "neg_docs", lo.alias("log_odds"))


def _dataset_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = common.load_datasets(spark, data_dir)
    from moodflow.operators.tokens import clean_rows

    return clean_rows(ds, ["split", "row_id", "label"]).select(
        "split", "row_id", "label", F.col("n_tokens").alias("length"))


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    lengths = _dataset_lengths(spark, data_dir).filter(F.col("split") == "train")
    lengths = common.materialize(spark, lengths, "train_lengths")
    return equal_width_histogram(spark, lengths, "length", bins)


def equal_width_histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 10
                          ) -> DataFrame:
    """(bin, lower, upper, n): ``bins`` equal-width bins from the smallest to the largest
    value; the largest value falls in the last bin; empty bins are kept; with a single
    distinct value every row is in bin 1 and the width is 0."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    lo = float(lo or 0)
    hi = float(hi or 0)
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.filter(F.col(col).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def length_by_class(spark: SparkSession, data_dir: str, limit: int = PAD_LENGTH) -> DataFrame:
    from moodflow.operators.labels import is_labelled
    from moodflow.operators.tokens import clean_rows

    posts = common.posts(spark, data_dir).filter(is_labelled()).select(
        "line_no", (F.col("polarity") / 4).cast("int").alias("label"),
        F.col("tweet").alias("text"))
    lengths = clean_rows(posts, ["line_no", "label"])
    return lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("n_tokens").alias("mean_len"),
        F.min("n_tokens").alias("min_len"), F.max("n_tokens").alias("max_len"),
        F.count_if(F.col("n_tokens") > limit).alias("over40"))


def truncation_rate(spark: SparkSession, data_dir: str, pad_length: int = PAD_LENGTH
                    ) -> DataFrame:
    lengths = _dataset_lengths(spark, data_dir)
    agg = lengths.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("length") > pad_length).alias("n_truncated"),
        F.max("length").alias("max_len"), F.avg("length").alias("mean_len"))
    return agg.select("split", "n", "n_truncated", (F.col("n_truncated") / F.col("n")).alias("share"),
                      "max_len", "mean_len")


# ---------------------------------------------------------------------------
# Approximate statistics (one pass, bounded memory, mergeable sketches)


def approx_distinct_stems(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    pipe = dataset_pipeline(spark, data_dir)
    return pipe.tokens.stemmed.groupBy("split").agg(
        F.approx_count_distinct("stem", rsd).cast("double").alias("stems"))


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    posts = common.posts(spark, data_dir)
    rows = posts.filter(post_timestamp("date").isNotNull() & F.col("user").isNotNull())
    return rows.groupBy(post_local_date("date").alias("day")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("users"))


def approx_length_quantiles(spark: SparkSession, data_dir: str,
                            probabilities=(0.5, 0.9, 0.95, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    lengths = _dataset_lengths(spark, data_dir)
    qs = F.percentile_approx("length", list(probabilities), accuracy)
    agg = lengths.groupBy("split").agg(qs.alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("q"),
                          F.col("_q").alias("length"))
    return agg.select("split", F.explode(zipped).alias("z")).select(
        "split", F.col("z.q").alias("q"), F.col("z.length").cast("int").alias("length"))


def approx_top_stems(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Most frequent stems of the labelled posts.

    Counts are exact: the map-side partial aggregation already reduces each
    partition to its distinct stems, so one pass with a small shuffle suffices
    and the error bound holds with zero error.
    """
    posts = common.labelled_post_tokens(spark, data_dir)
    # Tokens are counted first, so that stems are looked up once for each distinct token.
    tokens = token_rows(posts.cleaned, ["line_no"]).groupBy("token").agg(F.count("*").alias("n"))
    counts = stem_tokens(tokens, posts.dictionary).groupBy("stem").agg(F.sum("n").alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("stem").asc()).limit(k)


# ---------------------------------------------------------------------------
# Nearest words


def similar_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from moodflow.operators.neighbours import nearest_words

    pipe = dataset_pipeline(spark, data_dir)
    vocab = train_vocabulary(spark, pipe)
    return nearest_words(spark, vocab.restricted, pipe.vectors.table, k)
