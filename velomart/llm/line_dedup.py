"""Boilerplate lines of web pages, found by how common they are on their own site.

A line is boilerplate on a host if at least a given share of the host's pages
hold it.  Only few lines can be: with a share of 1/5 at most five times as many
as a page of the host has on average.  Each host's set is therefore small enough
to travel with its pages, and no line has to be joined with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import store
from velomart.llm.texts import url_host

#: Tags that end a line of text.
BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h1|h2|h3|h4|h5|h6|head|header|hr|html|"
              "li|main|nav|ol|option|p|pre|section|select|table|td|th|title|tr|ul")

#: Character references to replace, `&amp;` last so that none is replaced twice.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def text_lines(html: Column) -> Column:
    """The non-empty lines of a page's visible text, in order; null pages have none.

    As in browsers, a script, style or comment without an end hides the rest of
    the page.  A tag ends before the next one starts, so no part of a page is
    looked at again for each unclosed tag in it.
    """
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)", "\n")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^<>]*>", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z!][^<>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    # Without the lambda, `transform` would hand a line's place to `trim` as the characters to cut.
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def boilerplate(lines: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Per host the hash values of the lines that too many of its pages hold: host, common."""
    pages = lines.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = (lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= min_pages))
    return (seen.join(pages, "host").where(F.col("times") > max_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def drop_boilerplate(pages: DataFrame, max_share: float = 0.2, min_pages: int = 2) -> DataFrame:
    """One row per page: page_id, host, text without boilerplate lines, lines and lines_dropped.

    A line goes if more than `max_share` of its host's pages and at least
    `min_pages` of them hold it; how often it stands on one page does not
    matter.  By default the share decides wherever a line can repeat.  Pages
    without an address share the empty host.
    """
    lines = store(pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                               text_lines(F.col("html")).alias("lines")), "page-lines")
    kept = F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    # Once stored, the sets have a known size: Spark sends them to the pages if they are small enough.
    common = store(boilerplate(lines, max_share, min_pages), "boilerplate")
    return (lines.join(common, "host", "left")
            .select("page_id", "host", F.size("lines").alias("lines"), F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), "lines", (F.col("lines") - F.size("kept")).alias("lines_dropped")))
