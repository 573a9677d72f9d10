"""Boilerplate lines of web sites.

A line that stands on a large share of a site's pages is navigation, a notice or an advert, not
content.  For each host, the pages that hold a line are counted and divided by the pages of the host;
lines above ``ratio`` are dropped from all its pages.  A line counts once per page, without outer
white space; blank lines stay, and so do lines that only one page holds, however small the site.

A page holds only so many lines, so at most (mean lines per page / ratio) lines of a host can
pass the ratio: the list that goes with each host stays short at any number of pages.

Null texts count as empty; pages without a readable host share the empty host name.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATIO = 0.3
# Tags that begin or end a line of the page as a reader sees it.
BLOCKS = "address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def page_lines(html: str = "html") -> F.Column:
    """The visible text of a page: scripts, styles and comments go, block tags end lines, other tags go."""
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.regexp_replace(text, r"[ \t\r\f]*\n\s*", "\n")


def host(url: str = "url") -> F.Column:
    """Lower-case host name of an address, without user name and port; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``page_id``, ``host``, ``text`` without boilerplate lines, ``n_lines`` and ``n_dropped`` of each row.

    ``pages`` has ``page_id``, ``host`` and ``text``.
    """
    rows = pages.select("page_id", "host", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))

    def key(line: F.Column) -> F.Column:
        return F.xxhash64(F.trim(line))

    held = rows.select("host", F.explode(F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), key))).alias("line"))
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    counts = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    common = counts.join(totals, "host").filter(F.col("n") > F.lit(ratio) * F.col("n_pages"))
    lists = common.groupBy("host").agg(F.collect_set("line").alias("common"))
    none = F.array().cast("array<bigint>")
    marked = rows.join(lists, "host", "left").withColumn("common", F.coalesce("common", none))
    kept = marked.withColumn("kept", F.filter("lines", lambda x: ~F.array_contains("common", key(x)) | (F.trim(x) == "")))
    return kept.select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )
