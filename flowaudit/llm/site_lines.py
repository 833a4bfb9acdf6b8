"""Removal of lines that a site repeats over its pages.

A line is boilerplate of its site when more than a given share of the site's pages hold it. What a site
repeats is a short list (the share bounds its length), and every page is cleaned against its site's list
in place: the texts themselves are neither taken apart into rows nor put together again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches

MAX_SHARE = 0.1
# A line on fewer pages is never boilerplate, however small the site.
MIN_PAGES = 5
# In a whole source, lines of up to so many characters have the share above. That of longer ones falls with
# the square of their length, as people seldom write the same long line by chance.
EVERYDAY_LENGTH = 20
# Near copies of a text share long lines as well. They are few, and boilerplate is above these limits.
SOURCE_MIN_SHARE = 0.001
SOURCE_MIN_PAGES = 10
# Low bits of a sized key, which hold the line's length.
LENGTH_BITS = 10


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a leading ``www.``; null if it has none."""
    found = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)", 1)
    return F.when(found != "", found)


def html_text(html: Column) -> Column:
    """The visible text of a page, one line per block element."""
    bare = F.regexp_replace(html, r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->", " ")
    flowing = F.regexp_replace(bare, r"[\t-\r]+", " ")
    block = (r"(?i)</?(?:address|article|aside|blockquote|body|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|html"
             r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
    text = F.regexp_replace(F.regexp_replace(flowing, block, "\n"), r"<[^>]*>", "")
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return F.trim(F.regexp_replace(text, r"\n[ \n]+", "\n"), F.lit(" \n"))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r\f\v")))


def _sized_key(line: Column) -> Column:
    """A key that also tells the line's length, up to the greatest that fits."""
    greatest = (1 << LENGTH_BITS) - 1
    length = F.least(F.length(F.trim(line, F.lit(" \t\r\f\v"))), F.lit(greatest)).cast("long")
    return _key(line).bitwiseAND(F.lit(~greatest)).bitwiseOR(length)


def _source_share(key: Column) -> Column:
    """Greatest share of a source's documents that may hold the line of a sized key."""
    length = F.greatest(key.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)), F.lit(EVERYDAY_LENGTH))
    return F.greatest(MAX_SHARE * F.pow(EVERYDAY_LENGTH / length, F.lit(2.0)), F.lit(SOURCE_MIN_SHARE))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_lines(pages: DataFrame, max_share: float | Column = MAX_SHARE, min_pages: int = MIN_PAGES,
                   key: Callable[[Column], Column] = _key, spare_copies: bool = False) -> DataFrame:
    """(site, boilerplate): keys of the lines each site repeats, from pages with site and text.

    The share of a line is the number of pages that hold it over the number of all pages of the site,
    blank ones too. With ``spare_copies``, pages of equal lines count once and blank ones not at all, so
    that a text with many copies doesn't turn into boilerplate. ``max_share`` may depend on the column
    ``line``, which has the line's key.
    """
    solid = F.filter(_lines(F.col("text")), lambda x: F.trim(x, F.lit(" \t\r\f\v")) != "")
    held = pages.select("site", F.coalesce(F.array_sort(F.array_distinct(F.transform(solid, key))),
                                           F.array().cast("array<bigint>")).alias("lines"))
    alike = held.groupBy("site", "lines").agg(F.count(F.lit(1)).alias("weight"))
    if spare_copies:
        alike = alike.where(F.size("lines") > 0).withColumn("weight", F.lit(1).cast("long"))
    alike = stored(alike, "site-lines")
    sites = stored(alike.groupBy("site").agg(F.sum("weight").alias("pages")), "site-pages")
    counted = (alike.select("site", "weight", F.explode("lines").alias("line")).groupBy("site", "line")
               .agg(F.sum("weight").alias("n")).where(F.col("n") >= min_pages))
    common = with_matches(counted, sites, ["site"], "inner").where(F.col("n") > max_share * F.col("pages"))
    return stored(common.groupBy("site").agg(F.collect_list("line").alias("boilerplate")), "site-boilerplate")


def clean_lines(pages: DataFrame, max_share: float | Column = MAX_SHARE, min_pages: int = MIN_PAGES,
                key: Callable[[Column], Column] = _key, spare_copies: bool = False) -> DataFrame:
    """Replace ``text`` by the text without its site's boilerplate, and count lines and dropped lines.

    ``pages`` has site and text. All pages stay: a null text stays null, and one that has nothing but
    boilerplate keeps its blank lines only, or all of its text with ``spare_copies``. Null sites form one
    site. A line repeated within a page counts once for the site, and goes each time. Other columns pass
    through, whatever their names; ``n_lines`` and ``n_dropped`` are replaced.
    """
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), "site", "text")
    found = with_matches(rows, repeated_lines(pages, max_share, min_pages, key, spare_copies), ["site"])
    lines = _lines(F.col("text"))
    # The site's list may be long; what a page holds of it is short.
    known = found.withColumn("known", F.coalesce(F.array_intersect("boilerplate", F.transform(lines, key)),
                                                 F.array().cast("array<bigint>")))
    split = known.withColumn("rest", F.when(F.size("known") > 0, F.filter(
        lines, lambda x: ~F.array_contains("known", key(x)))).otherwise(lines))
    gone = F.coalesce(F.size(lines) - F.size("rest"), F.lit(0))
    if spare_copies:
        gone = F.when(F.exists("rest", lambda x: F.trim(x, F.lit(" \t\r\f\v")) != ""), gone).otherwise(F.lit(0))
    counted = split.withColumn("gone", F.when(F.col("text").isNull(), F.lit(0)).otherwise(gone))
    text = F.when(F.col("gone") > 0, F.array_join("rest", "\n")).otherwise(F.col("text"))
    kept = [c for c in pages.columns if c not in ("n_lines", "n_dropped")]
    return counted.select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in kept],
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(lines)).alias("n_lines"), F.col("gone").alias("n_dropped"))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with cleaned texts and the columns they came with; a document's source is its site.

    A source is far larger than a site and has no common layout, so the longer a line is, the smaller is
    the share of documents that makes it boilerplate. Copies of a whole document are no boilerplate.
    """
    cleaned = clean_lines(docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("site"), "text"),
                          _source_share(F.col("line")), SOURCE_MIN_PAGES, _sized_key, spare_copies=True)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
