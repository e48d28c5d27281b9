"""Conversations rebuilt from quotations: which message answers which.

A reply quotes what it answers with ``>`` before each line, older text with more of them.
Quoted passages are matched with the paragraphs that other messages wrote themselves, by a
hash that ignores case, spacing and punctuation. The message behind the outermost quotes is
the parent; deeper quotes tell apart messages that wrote the same. All steps are SQL
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables

QUOTE = r"^((?:[ \t]*>)+)[ \t]?(.*)$"
#: The line that mail programs put above a quotation.
INTRODUCTION = r"(?i)^[ \t>]*(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:[ \t]*$"


def quoted_lines(text: Column) -> Column:
    """An array of (depth, line): how many quote marks a line has, and the line without them."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: ~x.rlike(INTRODUCTION))
    marked = F.transform(lines, lambda x: F.struct(F.regexp_extract(x, QUOTE, 1).alias("marks"), x.alias("line")))
    return F.transform(marked, lambda x: F.struct(
        F.length(F.regexp_replace(x["marks"], "[^>]", "")).alias("depth"),
        F.when(x["marks"] != "", F.regexp_extract(x["line"], QUOTE, 2)).otherwise(x["line"]).alias("line")))


def passages(messages: DataFrame) -> DataFrame:
    """(id, depth, key, size): the distinct paragraphs of one quote depth in every message.

    Paragraphs end where the depth changes and at blank lines. ``key`` hashes a
    paragraph's letters and digits; ``size`` counts them. Those without any are left out.
    """
    mark = "\x1e"
    # A column of its own, as it is read once for each depth.
    messages = messages.select("id", quoted_lines(F.translate("text", mark, " ")).alias("lines"))
    lines = F.col("lines")
    # Each line becomes "depth mark line"; a paragraph is then a run of lines with an equal start.
    depths = F.array_distinct(F.transform(lines, lambda x: x["depth"]))
    cut = F.transform(depths, lambda d: F.struct(d.alias("depth"), F.array_join(F.transform(
        lines, lambda x: F.when((x["depth"] == d) & (F.trim(x["line"]) != ""), x["line"]).otherwise(mark)), " ").alias("all")))
    rows = messages.select("id", F.inline(cut)).select("id", "depth", F.explode(F.split("all", mark)).alias("part"))
    plain = F.regexp_replace(F.lower("part"), r"[^\p{L}\p{N}]+", "")
    return (rows.select("id", "depth", plain.alias("plain")).filter("plain <> ''")
            .select("id", "depth", F.xxhash64("plain").alias("key"), F.length("plain").alias("size")).distinct())


def contexts(found: DataFrame) -> DataFrame:
    """(id, depth, key, size, keys): three hashes of every passage, each with more of what lies deeper.

    The first is the passage alone, the second adds the largest passage one level deeper in
    the same message, the third also that of two levels deeper.
    """
    levels = found.groupBy("id", "depth").agg(F.max(F.struct("size", "key"))["key"].alias("largest"))
    below = lambda k: levels.select("id", (F.col("depth") - k).alias("depth"), F.col("largest").alias(f"below_{k}"))
    rows = found.join(below(1), ["id", "depth"], "left").join(below(2), ["id", "depth"], "left")
    nothing = F.lit(0).cast("long")
    more = [F.coalesce(f"below_{k}", nothing) for k in (1, 2)]
    return rows.select("id", "depth", "key", "size", F.array(
        F.col("key"), F.xxhash64("key", more[0]), F.xxhash64("key", *more)).alias("keys"))


def latest_before(events: DataFrame, tables: Tables) -> DataFrame:
    """``events`` that are no authors, with ``author``: the latest id below their own that wrote their ``hash``.

    ``events`` has id, hash and writes. Rows are cut into blocks of neighbouring ids, so that a
    hash with very many rows is spread over tasks: the latest author comes from within the
    block or from the last block before it that has one.
    """
    rows = tables.write(events.repartitionByRange("id").withColumn("block", F.spark_partition_id()))
    blocks = rows.filter("writes").groupBy("hash", "block").agg(F.max("id").alias("latest"))
    seen = rows.select("hash", "block").distinct().join(blocks, ["hash", "block"], "left")
    earlier = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.select("hash", "block", F.max("latest").over(earlier).alias("carried"))
    smaller = Window.partitionBy("hash", "block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.max(F.when(F.col("writes"), F.col("id"))).over(smaller)).filter("not writes")
    author = F.coalesce("inside", "carried")
    return inside.join(seen, ["hash", "block"]).withColumn("author", author).filter("author is not null").drop(
        "block", "inside", "carried", "writes")


def quotation_links(messages: DataFrame, tables: Tables) -> DataFrame:
    """(id, parent, size): the message that each message quotes at depth 1, if it is known.

    A message can only answer an earlier one. Many messages may have written the same
    passage. Its author is then the one whose own quotations agree with the deeper quotations
    of the reply, two levels of them before one; among equals the latest. If several
    messages are quoted, the one with the most quoted text is the parent, on a tie the latest.
    """
    found = contexts(tables.write(passages(messages))).filter("depth <= 1")
    events = found.select("id", (F.col("depth") == 0).alias("writes"), "key", "size", F.posexplode("keys").alias("agrees", "hash"))
    authors = latest_before(events, tables).groupBy("id", "key", "size").agg(F.max(F.struct("agrees", "author"))["author"].alias("author"))
    answered = authors.groupBy("id", "author").agg(F.sum("size").alias("size"))
    best = answered.groupBy("id").agg(F.max(F.struct("size", "author")).alias("best"))
    return best.select("id", F.col("best.author").alias("parent"), F.col("best.size").alias("size"))


def thread_starts(links: DataFrame, tables: Tables) -> DataFrame:
    """(id, top, level): the message that opens each reply's thread, and how many replies lie between.

    Every step doubles the distance that a message looks up its thread, so long threads take
    few steps, and only messages that have not reached the start take part in the next one.
    """
    replies = links.select(F.col("id").alias("parent"), F.lit(False).alias("starts"))
    step = tables.write(links.join(replies, "parent", "left").select(
        "id", F.col("parent").alias("top"), F.lit(1).alias("level"), F.coalesce("starts", F.lit(True)).alias("done")))
    finished = step.filter("done")
    while not step.filter("not done").isEmpty():
        rest = step.filter("not done")
        further = finished.union(rest).select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("level").alias("more"), "done")
        step = tables.write(rest.drop("done").join(further, "top").select(
            "id", F.col("next").alias("top"), (F.col("level") + F.col("more")).alias("level"), "done"))
        finished = finished.union(step.filter("done"))
    return finished.drop("done")


def conversations(messages: DataFrame, *, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(id, thread_id, parent, level, body) of every message; a thread in reply order is
    ordered by level and id.

    ``body`` is the message without quotations and their introductions. A message that
    quotes nothing known opens a thread. Null texts have an empty body. Ids must be
    unique, not null and in order of time.
    """
    tables = Tables(messages.sparkSession, "quotations")
    messages = messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = tables.write(quotation_links(messages, tables))
    up = thread_starts(links, tables)
    own = F.transform(F.filter(quoted_lines(F.col("text")), lambda x: x["depth"] == 0), lambda x: x["line"])
    return (messages.join(links.select("id", "parent"), "id", "left").join(up, "id", "left")
            .select("id", F.coalesce("top", "id").alias("thread_id"), "parent", F.coalesce("level", F.lit(0)).alias("level"),
                    F.trim(F.array_join(own, "\n"), F.lit(" \n\t")).alias("body")))
