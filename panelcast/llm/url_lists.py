"""URL filters with a memory: every capture is judged by the list entries of its own time.

Lists change: entries are added and removed on dates.  The dated entries become validity
intervals, and a capture meets those that were active when it was fetched.  Pattern and
month together are the join key, so a host with a large share of all captures is
spread over its months, and only intervals that touch the month are compared.  A top-level
domain such as ``com`` is part of most captures' keys, so its captures are also dealt out by
url, and the few entries that name one are repeated for every part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Parts into which the captures of one top-level domain and month are dealt.
PARTS = 64


def _month(at: Column) -> Column:
    return (F.year(at) * 12 + F.month(at)).cast("int")


def url_keys(url: Column) -> Column:
    """What an entry may name: the host, its parent domains, and the host with each leading part of the path."""
    place = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.rtrim(place, F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.when(F.size(parts) > 0, paths).otherwise(F.array().cast("array<string>")))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``category``, ``pattern``, ``valid_from`` and ``valid_to`` (null: still active) from dated entries.

    ``entries`` has ``category``, ``pattern``, ``listed_at`` and ``active`` (added or removed).  Entries of one
    moment that disagree count as added.  Rows with a null in any of these are ignored.
    """
    columns = ["category", "pattern", "listed_at"]
    changes = entries.na.drop(subset=[*columns, "active"]).groupBy(*columns).agg(F.max("active").alias("active"))
    in_time = Window.partitionBy("category", "pattern").orderBy("listed_at")
    turns = changes.withColumn("before", F.lag("active", 1, False).over(in_time)).filter("active <> before")
    spans = turns.withColumn("valid_to", F.lead("listed_at").over(in_time)).filter("active")
    return spans.select("category", "pattern", F.col("listed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with ``blocked`` and the entry that decides.

    Of several active entries the longest pattern decides, then the one added last, then the last
    category.  A null url or time meets no entry and is not blocked; repeated rows are judged alike.
    """
    seen = captures.select("url", "fetched_at").na.drop().distinct()
    shared = ~F.contains("pattern", F.lit("."))
    keyed = seen.withColumns({"pattern": F.explode(url_keys(F.col("url"))), "month": _month(F.col("fetched_at"))})
    keyed = keyed.withColumn("part", F.when(shared, F.pmod(F.xxhash64("url"), F.lit(PARTS))).otherwise(0))
    last = captures.agg(F.max("fetched_at")).first()[0]
    ends = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    spans = validity_intervals(entries).filter(F.col("valid_from") <= F.lit(last))
    monthly = spans.withColumn("month", F.explode(F.sequence(_month(F.col("valid_from")), F.greatest(_month(ends), _month(F.col("valid_from"))))))
    every, first = (F.sequence(F.lit(0), F.lit(last)).cast("array<bigint>") for last in (PARTS - 1, 0))
    monthly = monthly.withColumn("part", F.explode(F.when(shared, every).otherwise(first)))
    active = keyed.join(monthly, ["pattern", "month", "part"]).filter("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    entry = F.struct("category", "pattern", "valid_from")
    rank = F.struct(F.length("pattern"), "valid_from", "category", "pattern")
    decided = active.groupBy("url", "fetched_at").agg(F.max_by(entry, rank).alias("entry"), F.count(F.lit(1)).alias("n_active"))
    judged = captures.select("page_id", "url", "fetched_at").join(decided, ["url", "fetched_at"], "left")
    return judged.select("page_id", "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"), "entry.*", F.coalesce("n_active", F.lit(0)).alias("n_active"))
