"""Removing boilerplate lines by how common they are within their site.

A menu entry or a notice stands on many pages of one site, while a sentence of the text does not. For each site the
pages that contain a line are counted and divided by the site's pages; lines above ``max_ratio`` are dropped
wherever they occur on that site.

The lines of an article that stands on a site in two versions are shared too, but they are no boilerplate. So pages with
the same text count once, and all pages that share nearly their whole text with others of the site count as one page:
a menu is also on the other pages, the article isn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

MAX_RATIO = 0.05
#: A line on a single page is never boilerplate, however few pages its site has.
MIN_PAGES = 2
#: The share of its lines, and of its characters, that a page has in common with others when it is a version of them.
COPY_SHARE = 0.8


def _line_key(site: Column, line: Column) -> Column:
    """What identifies a line of a site."""
    return F.xxhash64(site, F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\\n", -1)


def _versions(pages: DataFrame, copy_share: float) -> DataFrame:
    """The pages (``page``) of which at least ``copy_share`` stands on other pages of the site too."""
    lines = pages.select("page", F.inline("lines"))
    repeated = lines.groupBy("key").agg(F.count("*").alias("on")).where("on > 1")
    shared = lines.join(repeated, "key", "left_semi").groupBy("page").agg(
        F.count("*").alias("shared"), F.sum("size").alias("shared_size"))
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    return pages.select("page", F.size("lines").alias("count"), size.alias("size")).join(shared, "page").where(
        (F.col("shared") >= copy_share * F.col("count")) & (F.col("shared_size") >= copy_share * F.col("size"))).select("page")


def boilerplate(docs: DataFrame, site: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                copy_share: float = COPY_SHARE) -> DataFrame:
    """The boilerplate of each site: (``site``, ``lines``), line hashes in an array.

    A line counts when it stands on at least ``min_pages`` different pages of the site and on more than ``max_ratio``
    of them, so a site has at most 1 / ``max_ratio`` times as many as a page has lines on average. Pages that share at
    least ``copy_share`` of their lines and characters with others count as one page. Lines are compared without
    surrounding blanks; blank lines never count. Null sites form one site.
    """
    at, text = F.col(site), F.col("text")
    line = lambda x: F.struct(_line_key(at, x).alias("key"), F.length(F.trim(x)).alias("size"))
    lines = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), line))
    pages = staged(docs.where(text.isNotNull())
                   .select(at.alias("site"), F.xxhash64(at, text).alias("page"), lines.alias("lines"))
                   .dropDuplicates(["page"]), "page-lines")
    versions = staged(_versions(pages, copy_share).withColumn("version", F.lit(1)), "versions")
    counted = pages.join(versions, "page", "left")
    # All versions together are one page.
    count = F.count_if(F.col("version").isNull()) + F.coalesce(F.max("version"), F.lit(0))
    totals = counted.groupBy("site").agg(count.alias("pages"))
    common = (counted.select("site", "version", F.explode("lines.key").alias("key")).groupBy("site", "key")
              .agg(count.alias("on")).where(F.col("on") >= min_pages)).alias("c")
    return (common.join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
            .where(F.col("on") > max_ratio * F.col("pages")).groupBy(F.col("c.site").alias("site"))
            .agg(F.collect_list("key").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text``; every row and column stays.

    The other lines keep their order and wording. A text that is all boilerplate becomes empty, a null one stays
    null. Where the table has ``n_chars``, it is the length of the new text.
    """
    # Staged, so that Spark knows its size when it plans the join: texts are only shuffled where it is large.
    found = staged(boilerplate(docs, site, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(found, F.col(f"row.{site}").eqNullSafe(found["site"]), "left")
    text = F.col("row.text")
    kept = F.array_join(F.filter(_lines(text), lambda x: ~F.array_contains("lines", _line_key(F.col(f"row.{site}"), x))), "\n")
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(kept)
    new = {"text": cleaned, "n_chars": F.length(cleaned).cast("long")}
    return joined.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that more than 5% of their source's pages share."""
    return drop_boilerplate(load(spark, data_dir, "documents"))
