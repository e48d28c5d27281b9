"""Secrets in texts, and credentials whose parts only mean something together.

Strong patterns are reported wherever they stand. Weak parts (a login name, a random
looking string, a service address) are common in harmless text; they are reported only if
complementary parts stand in the same scope of a few lines. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.tables import Tables

#: (kind, role, pattern, group that must be long enough, its least length). Order matters in reports.
STRONG = [
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("identifier", "identifier", r"""(?i)\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", 0, 0),
    ("secret", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{20,}", 0, 0),
    ("endpoint", "endpoint", r"(?i)\b(?:https?|ftp|jdbc|postgres|mysql|redis|amqp|s3)(?::[a-z]+)?://[^\s\"'<>]+", 0, 0),
]
#: What must stand near a weak part of each role.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
KINDS = STRONG + WEAK
SCOPE = 300


def found_parts(text: Column) -> Column:
    """An array of (kind, i, gap, size, ok): each match's length and the text before it.

    The pieces between matches and the matches themselves come from the same scan order,
    so running sums over them give positions in characters.
    """
    def lengths(number: int) -> Column:
        _, _, pattern, group, least = KINDS[number]
        columns = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all")]
        if group:
            columns.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
        return F.transform(F.arrays_zip(*columns), lambda x, i: F.struct(
            F.lit(number).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["all"]).alias("size"),
            (F.length(x["part" if group else "all"]) >= least).alias("ok")))

    strong, weak = ([lengths(n) for n in some] for some in (range(len(STRONG)), range(len(STRONG), len(KINDS))))
    # Every weak part needs an identifier beside it or is one; texts without any need no search for them.
    identified = text.rlike("|".join(f"(?:{k[2]})" for k in KINDS if k[1] == "identifier"))
    arrays = [*strong, F.when(identified, F.concat(*weak)).otherwise(F.filter(strong[0], lambda x: F.lit(False)))]
    return F.filter(F.concat(*arrays), lambda x: x["size"].isNotNull())


def parts(docs: DataFrame) -> DataFrame:
    """(id, kind, start, stop): all matches of all patterns; ``docs`` has id and text."""
    rows = docs.select("id", F.inline(found_parts(F.coalesce("text", F.lit(""))))).dropDuplicates(["id", "kind", "i"])
    so_far = Window.partitionBy("id", "kind").orderBy("i")
    return (rows.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far)).filter("ok")
            .select("id", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop"))


def linked_parts(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have all their complements within ``scope`` characters.

    An interval join on scope-wide bins, between starts. A complement must not overlap the
    part, or characters that match two patterns would complete themselves. Matches of one
    pattern never overlap, so a bin holds a bounded number of parts, however long the text.
    """
    role = F.element_at(F.array(*(F.lit(k[1]) for k in KINDS)), F.col("kind") + 1)
    at = found.withColumn("role", role).withColumn("bin", F.floor(F.col("start") / scope))
    weak = at.filter(F.col("kind") >= len(STRONG))
    other = at.select("id", F.explode(F.expr("sequence(bin - 1, bin + 1)")).alias("bin"), F.col("role").alias("other"),
                      F.col("start").alias("from"), F.col("stop").alias("to"))
    beside = (F.abs(F.col("from") - F.col("start")) <= scope) & ((F.col("to") <= F.col("start")) | (F.col("from") >= F.col("stop")))
    met = weak.join(other, ["id", "bin"]).filter(beside).groupBy("id", "kind", "start", "stop", "role").agg(
        F.collect_set("other").alias("others"))
    needs = F.coalesce(*(F.when(F.col("role") == r, F.array(*map(F.lit, c))) for r, c in COMPLEMENTS.items()))
    return met.filter(F.size(F.array_except(needs, "others")) == 0).select("id", "kind", "start", "stop")


def credential_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """(id, spans) of every text with secrets; spans (start, kind, stop) are in order.

    ``kind`` is a place in KINDS; positions count characters, ``stop`` is exclusive. Null
    and empty texts have none. Ids must be unique, but for exact copies of a row.
    """
    # Written, so that the patterns run once.
    found = Tables(docs.sparkSession, "credentials").write(
        parts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    spans = found.filter(F.col("kind") < len(STRONG)).union(linked_parts(found, scope))
    return spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "stop"))).alias("spans"))
