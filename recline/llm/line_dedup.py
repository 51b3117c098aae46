"""Drop lines that a site repeats on too large a share of its pages.

Within each site, the number of pages that contain a line is divided by the
site's number of pages; a line above the ratio is boilerplate there and is cut
from the site's pages. Footers, licenses and notices often stand on only a few
per cent of a site's pages, so the ratio lies below that. Pages of a site with equal text count once, so copies of
one page do not turn its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.session import run_dir

BROADCAST_LINES = 1_000_000  # boilerplate lines of all sites, of eight bytes each, sent to every task at most

def _lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _trimmed(line) -> F.Column:
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def _key(line) -> F.Column:
    """A line's identity: its trimmed content. 64 bits, so two lines of a site practically never meet."""
    return F.xxhash64(_trimmed(line))


def boilerplate_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text",
                      ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``site, line_key, pages, site_pages`` of each line on more than ``ratio`` of its site's pages.

    A line must also be on ``min_pages`` different pages, so small sites lose
    nothing by chance. Blank lines never count. A null site is a site.
    """
    pages = docs.select(F.col(site_column).alias("site"), F.xxhash64(text_column).alias("page"),
                        F.array_distinct(F.transform(
                            F.filter(_lines(F.col(text_column)), lambda x: _trimmed(x) != ""), _key)).alias("keys"))
    # Equal pages fall together before their lines are counted; only hashes are shuffled.
    distinct = pages.select("site", "page", F.explode_outer("keys").alias("line_key")).distinct()
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("site_pages"))
    counts = distinct.where(F.col("line_key").isNotNull()).groupBy("site", "line_key").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    return counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site"))).where(
        F.col("pages") > ratio * F.col("site_pages")).select("c.site", "line_key", "pages", "site_pages")


def drop_boilerplate_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text",
                           ratio: float = 0.01, min_pages: int = 5, dropped_column: str | None = None) -> DataFrame:
    """The documents with their site's boilerplate lines cut from the text; all rows and columns stay.

    A null text stays null. ``dropped_column`` adds the number of lines cut.
    """
    found = boilerplate_lines(docs, site_column, text_column, ratio, min_pages)
    path = run_dir(docs.sparkSession, "boilerplate")
    found.select("site", "line_key").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # A site has at most (lines per page / ratio) such lines, so its list stays short.
    lists = found.groupBy("site").agg(F.collect_set("line_key").alias("line_keys"))
    if found.count() <= BROADCAST_LINES:  # then documents needn't move; else they meet their site's list
        lists = F.broadcast(lists)
    kept = F.filter(_lines(F.col("d.text")), lambda x: ~F.array_contains(F.col("l.line_keys"), _key(x)))
    body = docs.select(F.struct(*docs.columns).alias("row"), F.col(site_column).alias("site"),
                       F.col(text_column).alias("text"))
    joined = body.alias("d").join(lists.alias("l"), F.col("d.site").eqNullSafe(F.col("l.site")), "left")
    text = F.when(F.col("l.line_keys").isNull() | F.col("d.text").isNull(), F.col("d.text")) \
        .otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_column else F.col("d.row").getField(c).alias(c) for c in docs.columns]
    if dropped_column:
        columns.append(F.when(F.col("l.line_keys").isNull() | F.col("d.text").isNull(), 0).otherwise(
            F.size(_lines(F.col("d.text"))) - F.size(kept)).alias(dropped_column))
    return joined.select(*columns)
