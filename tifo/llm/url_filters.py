"""URL filters: captures judged by the block list as it stood when they were fetched.

A list is a log of dated entries that add or remove a pattern. Each addition
holds until the pattern's next removal, which makes validity intervals; a
capture is blocked when one of its patterns was valid at its fetch time. A
pattern is a domain, which covers its subdomains, or a domain and the first
part of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, category, valid_from, valid_to) of list entries (pattern,
    category, action, listed_at); valid_to is null while the pattern is listed.

    action is ``add`` or ``remove``; at equal times removals come last. Entries
    with another action or a null pattern or time are ignored. A repeated
    addition changes nothing.
    """
    known = (entries.where("action in ('add', 'remove') and pattern is not null and listed_at is not null")
             .select(F.lower(F.trim("pattern")).alias("pattern"), "category", "action", "listed_at").distinct())
    timeline = Window.partitionBy("pattern", "category").orderBy("listed_at", "action")
    changes = (known.withColumn("before", F.lag("action").over(timeline)).where("not action <=> before")
               .withColumn("valid_to", F.lead("listed_at").over(timeline)))
    return (changes.where("action = 'add' and (valid_to is null or valid_to > listed_at)")
            .select("pattern", "category", F.col("listed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, the domains above it, and each with the first path part."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)), F.lit("."))
    part = F.lower(F.regexp_extract(url, r"//[^/?#]*/([^/?#\s]+)", 1))
    names = F.split(host, r"\.")
    domains = F.when(host != "", F.transform(F.sequence(F.lit(1), F.size(names)),
                                             lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))).otherwise(F.array())
    return F.when(part == "", domains).otherwise(F.concat(domains, F.transform(domains, lambda d: F.concat(d, F.lit("/"), part))))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture (page_id, url, fetched_at) with ``blocked``, the longest
    ``pattern`` valid when it was fetched, and all its ``categories``.

    Equal captures give one row; other columns are ignored. A capture without a
    host or fetch time is not blocked. The join is by pattern, so a list may be
    of any size, and adaptive execution splits the captures of a common host.
    """
    distinct = captures.select("page_id", "url", "fetched_at").distinct()
    asked = distinct.select("*", F.explode(url_patterns(F.col("url"))).alias("asked"))
    valid = validity_intervals(entries)
    hits = asked.join(valid, (asked["asked"] == valid["pattern"]) & (asked["fetched_at"] >= valid["valid_from"])
                      & (valid["valid_to"].isNull() | (asked["fetched_at"] < valid["valid_to"])))
    found = hits.groupBy("page_id", "url", "fetched_at").agg(
        F.max(F.struct(F.length("pattern"), "pattern"))["pattern"].alias("pattern"),
        F.sort_array(F.collect_set("category")).alias("categories"))
    open_ = distinct.select("*", F.lit(None).cast("string").alias("pattern"), F.array().cast("array<string>").alias("categories"))
    return (open_.unionByName(found).groupBy("page_id", "url", "fetched_at")
            .agg(F.max("pattern").alias("pattern"), F.max("categories").alias("categories"))
            .select("page_id", "url", "fetched_at", F.col("pattern").isNotNull().alias("blocked"), "pattern", "categories"))
