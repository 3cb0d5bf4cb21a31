"""Social posts from captured search pages.

Pages are parsed once per row by :mod:`shopstar.functions.html_posts`; the
array of posts is then exploded, counted and joined with built-in
operators.  Filters on capture columns (dates, keywords, the latest capture
per url) run before parsing, so only the pages a report needs are parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dates import utc_date, utc_instant
from shopstar.functions.html_posts import extract_posts_column
from shopstar.functions.text import contains_ignore_case

POST_COLUMNS = ["page_id", "post_idx", "caption", "author", "created_text"]


def with_posts(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``posts``: the parsed post array of each page (empty for blank pages)."""
    return pages.withColumn("posts", extract_posts_column(html))


def explode_posts(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per post: ``post_idx`` numbers a page's posts from 0 in document order."""
    keep = keep or ["page_id"]
    return parsed.select(*keep, F.posexplode("posts").alias("post_idx", "p")).select(
        *keep,
        F.col("post_idx").cast("int").alias("post_idx"),
        F.col("p.caption").alias("caption"),
        F.col("p.author").alias("author"),
        F.col("p.created_text").alias("created_text"),
        F.col("p.truncated").alias("truncated"),
    )


def extract_posts(pages: DataFrame) -> DataFrame:
    """``page_id, post_idx, caption, author, created_text`` for every post of every page."""
    return explode_posts(with_posts(pages.select("page_id", "html"))).select(*POST_COLUMNS)


def truncated_posts(pages: DataFrame) -> DataFrame:
    return explode_posts(with_posts(pages.select("page_id", "html"))).select("page_id", "post_idx", "truncated")


def post_count_per_page(pages: DataFrame) -> DataFrame:
    """Post containers per page; pages without posts (or html) count 0."""
    return with_posts(pages.select("page_id", "html")).select(
        "page_id", F.size("posts").cast("int").alias("posts")
    )


def distinct_created_text(pages: DataFrame) -> DataFrame:
    return extract_posts(pages).select("page_id", "created_text").distinct()


def latest_captures(pages: DataFrame) -> DataFrame:
    """Per url, the capture with non-empty html and the latest ``captured_at`` (then larger id)."""
    usable = pages.where(F.col("html").isNotNull() & (F.length("html") > 0))
    pick = usable.groupBy("url").agg(F.max(F.struct("captured_at", "page_id")).alias("w"))
    chosen = pick.select(F.col("w.page_id").alias("page_id"))
    return usable.join(chosen, "page_id", "left_semi")


def latest_capture_posts(pages: DataFrame) -> DataFrame:
    """Posts of the most recent usable capture of each search url."""
    latest = latest_captures(pages.select("page_id", "url", "captured_at", "html"))
    posts = explode_posts(with_posts(latest), keep=["url", "page_id"])
    return posts.select("url", *POST_COLUMNS)


def sightings(pages: DataFrame) -> DataFrame:
    """What the pages show of each post (author and caption): first and last capture, and distinct pages.

    ``first`` is the earliest sighting, by capture time, page and place on the page.
    Sightings of other pages can be merged in any order by :func:`merged_sightings`.
    """
    found = explode_posts(with_posts(pages.select("page_id", "captured_at", "html")), keep=["page_id", "captured_at"])
    per_page = found.groupBy("author", "caption", "page_id").agg(
        F.min(F.struct("captured_at", "page_id", "post_idx", "created_text")).alias("first")
    )
    return per_page.groupBy("author", "caption").agg(
        F.min("first").alias("first"), F.max("first.captured_at").alias("last_captured_at"), F.count(F.lit(1)).alias("pages")
    )


def merged_sightings(one: DataFrame, other: DataFrame) -> DataFrame:
    """Sightings of two sets of pages that have no page in common."""
    return one.unionByName(other).groupBy("author", "caption").agg(
        F.min("first").alias("first"), F.max("last_captured_at").alias("last_captured_at"), F.sum("pages").alias("pages")
    )


def archived_posts(found: DataFrame) -> DataFrame:
    """One row per post ever seen; its creation label is the one of its earliest capture."""
    return found.select(
        "author", "caption", F.col("first.created_text").alias("created_text"), "pages",
        F.col("first.captured_at").alias("first_captured_at"), "last_captured_at",
    )


def author_post_counts(latest_posts: DataFrame) -> DataFrame:
    return latest_posts.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("url").alias("pages")
    )


def post_search(spark: SparkSession, pages: DataFrame, keyword: str, date_from, date_to) -> DataFrame:
    """Posts whose caption contains ``keyword`` (any case), from pages captured in the date range.

    The UTC date range is written as a range of instants on ``captured_at`` so
    the filter reaches the Parquet scan and only matching captures are parsed.
    """
    start = utc_instant(date_from)
    end = utc_instant(date_to + dt.timedelta(days=1))
    in_range = pages.where((F.col("captured_at") >= start) & (F.col("captured_at") < end))
    posts = extract_posts(in_range)
    return posts.where(contains_ignore_case(F.col("caption"), F.lit(keyword)))


def keyword_mentions_daily(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Per search keyword and UTC capture day: captures, posts, posts mentioning the keyword."""
    parsed = with_posts(
        pages.select("page_id", "search_keyword", utc_date(spark, "captured_at").alias("capture_date"), "html")
    )
    matching = F.size(
        F.filter("posts", lambda p: contains_ignore_case(p["caption"], F.col("search_keyword")))
    )
    per_page = parsed.select(
        "search_keyword", "capture_date", F.size("posts").alias("n_posts"), matching.alias("n_matching")
    )
    return per_page.groupBy("search_keyword", "capture_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_posts").cast("long").alias("posts"),
        F.sum("n_matching").cast("long").alias("matching"),
    )


def caption_words(caption: Column) -> Column:
    """Lower-cased words of a caption, split on white space, non-breaking spaces included."""
    return F.filter(F.split(F.lower(caption), r"(?U)\s+"), lambda w: F.length(w) > 0)
