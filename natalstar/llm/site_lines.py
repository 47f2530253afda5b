"""Removing the lines that a site repeats on many of its pages.

A line is boilerplate on a host if the share of the host's pages that have it exceeds a
ratio. Lines are counted per page once, with partial sums before the shuffle. A page has
few lines beside its host's pages, so at most ``mean lines per page / ratio`` lines of a
host can exceed the ratio: the list joined back to the pages of a host is short, however
many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import saved


def host_of(url: Column) -> Column:
    """The host of ``url`` in lower case, without user and port; empty if there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|:\d*$", ""))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, r"\s+", " ")))


def boilerplate(lined: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per ``host`` the ``keys`` of its boilerplate lines, from ``host`` and the lines' ``keys`` of each page."""
    pages = lined.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (lined.select("host", F.explode(F.array_distinct("keys")).alias("key"))
              .groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return (counts.join(pages, "host").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("key").alias("common")))


def drop_site_boilerplate(pages: DataFrame, ratio: float = 0.3, min_pages: int = 3) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``text``) without the lines that their sites repeat.

    A line goes if more than ``ratio`` of the host's pages, and at least ``min_pages``, have
    it; white space within lines doesn't matter. Blank lines stay. Pages without a host,
    or with a NULL url, form one site. Returns one row per row of ``pages``: ``page_id``,
    ``host``, ``n_lines``, ``n_dropped`` and the kept ``text`` (empty for NULL).
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    lined = pages.select("page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), lines.alias("lines"))
    keys = F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _key)
    common = saved(boilerplate(lined.select("host", keys.alias("keys")), ratio, min_pages), "site-lines")
    joined = lined.join(common, "host", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    kept = F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("common"), _key(x)))
    return joined.withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
