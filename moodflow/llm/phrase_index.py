"""Benchmark texts inside a corpus, found through a positional inverted index.

A window of a benchmark item can only occur where its rarest word does. Corpus counts of
the benchmark's words name that word for every window, and the index stores a posting for
each place of such a word: document, position and the words around it. A window's other
words are then compared at their offsets from the posting. All steps are SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a window's distinct words that makes a proximity match, in any order.
NEAR_SHARE = 0.8


def word_list(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, win, words): all windows of ``size`` words; a shorter item is one window."""
    words = items.select("item_id", word_list(F.col("text")).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("win")).select(
        "item_id", "win", F.slice("all", F.col("win"), F.lit(size)).alias("words"))


def rarest_words(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """``windows`` with the word that the corpus has least often, and its offset; windows
    with a word that the corpus lacks cannot occur and go."""
    places = windows.select("item_id", "win", F.posexplode("words").alias("offset", "word"))
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")
    best = (places.join(counts, "word", "left").groupBy("item_id", "win").agg(F.min(order).alias("best"))
            .filter("best.n > 0").select("item_id", "win", "best.word", "best.offset"))
    return windows.join(best, ["item_id", "win"])


def phrase_index(docs: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """(id, n_words, word, pos, first, around): a posting for each place of an anchor word.

    ``around`` holds the words from ``first`` on that any window through ``pos`` could
    have. Each document's first word has a row too, where ``word`` can be null; it
    carries ``n_words``. A text without words has one row without a position.
    """
    words = docs.select("id", word_list(F.col("text")).alias("all"))
    places = words.select("id", "all", F.posexplode_outer("all").alias("pos", "w"))
    first = F.greatest(F.col("pos") - (size - 1), F.lit(0))
    return (places.join(anchors, F.col("w") == F.col("word"), "left").filter("word is not null or pos = 0 or pos is null")
            .select("id", F.size("all").alias("n_words"), "word", "pos", first.alias("first"),
                    F.when(F.col("word").isNotNull(), F.slice("all", first + 1, F.lit(2 * size - 1))).alias("around")))


def phrase_matches(docs: DataFrame, items: DataFrame, *, size: int = 13, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(matches, sizes) of the items' windows in ``docs``.

    ``matches`` (id, item_id, start, length, exact) has every place of every window;
    ``exact`` is false for a proximity match: most of the window's words in any order
    around its rarest word. ``sizes`` (id, n_words) has a row for every document. Null
    texts have no words; items without words match nothing.
    """
    tables = Tables(docs.sparkSession, "phrase-index")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = tables.write(item_windows(items, size))
    # Small written tables: Spark sees their size and broadcasts them if they are small enough.
    words = tables.write(windows.select(F.explode("words").alias("word")).distinct())
    counts = docs.select(F.explode(word_list(F.col("text"))).alias("word")).join(words, "word").groupBy("word").agg(
        F.count("*").alias("n"))
    windows = tables.write(rarest_words(windows, counts))
    anchors = tables.write(windows.select("word").distinct())
    index = tables.write(phrase_index(docs, anchors, size))

    start = F.col("pos") - F.col("offset")
    length = F.size("words")
    here = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), length)
    exact = (start >= 0) & (here == F.col("words"))
    distinct = F.size(F.array_distinct("words"))
    near = (distinct > 2) & (F.size(F.array_intersect("around", "words")) >= F.ceil(distinct * NEAR_SHARE))
    pairs = index.filter("word is not null").withColumnRenamed("word", "w").join(
        windows, (F.col("w") == F.col("word")) & (exact | near))
    matches = pairs.select("id", "item_id", F.greatest(start, F.lit(0)).alias("start"), length.alias("length"),
                           exact.alias("exact"))
    return matches, index.filter("pos = 0 or pos is null").select("id", "n_words")


def contamination(docs: DataFrame, items: DataFrame, *, size: int = 13, id_col: str = "doc_id",
                  text_col: str = "text", percent: int = 5) -> DataFrame:
    """(id, n_words, n_hit, items, near_items, contaminated) of every document.

    ``n_hit`` counts the words that lie in an exact match, ``items`` lists the items with
    one, ``near_items`` those with a proximity match. A document is contaminated if
    ``percent`` of its words or more are hit.
    """
    matches, sizes = phrase_matches(docs, items, size=size, id_col=id_col, text_col=text_col)
    spans = F.collect_set(F.when(F.col("exact"), F.struct("start", "length")))
    found = matches.groupBy("id").agg(
        spans.alias("spans"), F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item_id"))).alias("near_items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    none = F.array().cast("array<long>")
    hit = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    return (sizes.join(found, "id", "left")
            .select("id", F.col("n_words").cast("long").alias("n_words"), F.when(F.col("spans").isNull(), 0).otherwise(hit).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)))
