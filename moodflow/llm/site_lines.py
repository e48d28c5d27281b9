"""Boilerplate lines: those that a large share of a site's pages carry.

The share is taken within the site, so a line counts as boilerplate where it is part of
the page frame and stays elsewhere. Short lines also repeat by chance and long ones do not,
so the share that a line needs falls with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines of up to so many characters need the full share; one of twice the length needs half of it.
CHANCE_CHARS = 40
#: What is stripped from both ends of a line; texts may have carriage returns before line feeds.
WHITE_SPACE = " \t\r\v\f\u00a0"


def stripped(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def trimmed_lines(text: Column) -> Column:
    """Every line without its outer white space, but for blank ones."""
    return F.filter(F.transform(F.split(text, "\n"), stripped), lambda x: x != "")


def line_keys(text: Column) -> Column:
    """A hash of every line without its outer white space; blank lines have none."""
    return F.transform(trimmed_lines(text), lambda x: F.xxhash64(x))


def boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(site, line, pages, ratio): lines on more than ``max_ratio`` of a site's pages, long ones on less.

    ``pages`` has site and text. Pages with the same text count as one, else a page's
    copies would make its own lines look like boilerplate.
    """
    page = F.xxhash64("text").alias("page")
    totals = pages.select("site", page).distinct().groupBy("site").agg(F.count("*").alias("total"))
    sized = F.transform(trimmed_lines(F.col("text")), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    lines = (pages.select("site", page, F.inline(sized)).distinct()
             .groupBy("site", "line").agg(F.count("*").alias("pages"), F.max("chars").alias("chars"))
             .filter(F.col("pages") >= min_pages))
    needed = max_ratio * F.least(F.lit(1.0), CHANCE_CHARS / F.col("chars"))
    return (lines.join(totals, "site").withColumn("ratio", F.col("pages") / F.col("total"))
            .filter(F.col("ratio") > needed).select("site", "line", "pages", "ratio"))


def drop_site_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                    max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``docs`` without boilerplate lines, and n_dropped (lines taken out of each text).

    Texts without such lines stay as they are, byte for byte, and so do a page that
    would lose all its text, and rows with a null text or site. Every row gives a row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    rows = rows.filter("text is not null and site is not null")
    frame = boilerplate_lines(rows, max_ratio, min_pages)
    marks = (rows.select("id", "site", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line"))
             .join(frame.select("site", "line"), ["site", "line"]).groupBy("id", "site")
             .agg(F.collect_set("line").alias("frame_lines")))
    keys = {id_col: "frame_id", site_col: "frame_site"}
    marks = marks.select(F.col("id").alias("frame_id"), F.col("site").alias("frame_site"), "frame_lines")
    both = docs.join(marks, [docs[a] == marks[b] for a, b in keys.items()], "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(marks["frame_lines"], F.xxhash64(stripped(x))))
    some = marks["frame_lines"].isNotNull() & F.exists(kept, lambda x: stripped(x) != "")
    text = F.when(some, F.array_join(kept, "\n")).otherwise(docs[text_col]).alias(text_col)
    dropped = F.when(some, F.size(lines) - F.size(kept)).otherwise(0).alias("n_dropped")
    return both.select(*(text if c == text_col else docs[c] for c in docs.columns if c != "n_dropped"), dropped)
