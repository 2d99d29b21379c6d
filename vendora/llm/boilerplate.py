"""Drop the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that stand inside a sentence: text goes on behind their tags.
INLINE = (
    "a|abbr|b|bdi|bdo|big|cite|code|data|del|dfn|em|font|i|ins|kbd|label|mark|nobr|q|s|samp|small|span"
    "|strike|strong|sub|sup|time|tt|u|var|wbr"
)
COMMENT = r"(?s)<!--.*?-->"
#: One match takes a script or a style sheet with its content, or any other tag that ends a piece of text.
BLOCK_TAG = rf"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<(?!/?(?:{INLINE})[\s/>])[^>]*>"


def html_lines(html: Column) -> Column:
    """The pieces of text between a page's block tags, without surrounding white space or empty pieces.

    Comments, links, bold words and the like do not end a piece.
    """
    bare = F.when(html.contains("<!--"), F.regexp_replace(html, COMMENT, "")).otherwise(html)

    def plain(piece: Column) -> Column:
        inside = F.when(piece.contains("<"), F.regexp_replace(piece, "<[^>]*>", "")).otherwise(piece)
        return F.trim(inside, F.lit(" \t\r\n"))

    return F.array_remove(F.transform(F.split(bare, BLOCK_TAG), plain), "")


def unescape(text: Column) -> Column:
    """Replace the character references that most pages use."""
    for name, plain in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(plain))
    return text


def url_host(url: Column) -> Column:
    """Lower-case host name of a URL, without user, port or a leading ``www.``."""
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    lines: Column,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    copies_share: float | None = None,
) -> DataFrame:
    """Add ``kept_lines``: each page's lines without those on more than ``max_ratio`` of its host's pages.

    A line on fewer than ``min_pages`` pages of its host always stays, so a
    site of one page loses nothing. A line counts once per page, however often
    the page repeats it; blank lines are never counted and never dropped.
    Lines are compared by a 64-bit hash. A host has at most (mean lines per
    page) / ``max_ratio`` such lines, so its list stays short however large it
    is. NULL hosts form one site; a page with NULL lines keeps NULL. Every
    input column and row is kept, but a column called kept_lines is replaced.

    A text with many copies or near copies on a host has all its lines on many
    pages. With ``copies_share``, pages of which a larger share of the lines
    is that common are taken for such copies: they do not count, neither as
    pages with a line nor as pages of the host, so a text is not removed for
    having copies.
    """
    names = [c for c in pages.columns if c != "kept_lines"]
    numbered = [f"_{i}" for i in range(len(names))]  # no input name can clash with those used here
    listed = pages.select(*[F.col(f"`{c}`") for c in names], host, lines).toDF(*numbered, "_host", "_lines")
    per_page = listed.select("_host", F.array_compact(F.array_distinct(_line_keys(F.col("_lines")))).alias("keys"))
    common = _common_lines(per_page, max_ratio, min_pages)
    if copies_share is not None:
        seen = per_page.join(common, F.col("_host").eqNullSafe(F.col("_site")), "left")
        repeated = F.size(F.array_intersect("keys", "_common"))
        counted = seen.where(F.coalesce(repeated <= F.size("keys") * copies_share, F.lit(True)))
        common = _common_lines(counted.select("_host", "keys"), max_ratio, min_pages)
    joined = listed.join(common, F.col("_host").eqNullSafe(F.col("_site")), "left")
    stays = F.filter("_lines", lambda line: ~F.coalesce(F.array_contains("_common", F.xxhash64(line)), F.lit(False)))
    kept = F.when(F.col("_common").isNull(), F.col("_lines")).otherwise(stays)
    return joined.select(*[F.col(n).alias(c) for n, c in zip(numbered, names)], kept.alias("kept_lines"))


def _common_lines(per_page: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(_site, _common): the lines on too many pages of each host that has any.

    Stored at once: Spark splits a large host's share of a join only if the
    other side comes from storage, not straight from an aggregation.
    """
    totals = per_page.groupBy("_host").agg(F.count("*").alias("pages"))
    counts = per_page.select("_host", F.explode("keys").alias("key")).groupBy("_host", "key").count()
    common = counts.where(F.col("count") >= min_pages).alias("c").join(totals.alias("t"), F.expr("c._host <=> t._host"))
    common = common.where(F.col("count") > F.col("pages") * max_ratio).groupBy(F.col("c._host").alias("_site"))
    return common.agg(F.collect_set("key").alias("_common")).checkpoint()


def _line_keys(lines: Column) -> Column:
    """Hashes of the lines; NULL for blank ones."""
    return F.transform(lines, lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
