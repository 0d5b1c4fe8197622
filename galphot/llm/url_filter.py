"""Filtering captured URLs by block lists as they stood when each page was fetched.

List entries are dated: a domain is added or removed at a time. Per list and
domain they become validity intervals, gathered into one row per domain. A
capture is looked up under its host and every parent domain, and each hit is
evaluated as of its fetch time. The join is on the domain alone, with the small
interval rows on one side, so Spark can split a domain with very many captures.

Defined results: an entry applies from its own time on, up to (not including) the
next change. Of changes at one time the removal wins; repeated entries change
nothing. Captures without a URL, host or fetch time match nothing and are
allowed. Host names compare in lower case, without port, user and final dot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, NULL if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """A host and its parent domains, longest first: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Per domain: `spans`, an array of (list, from, until) in which it was listed.

    `entries`: list, domain, at (timestamp), listed (true: added, false: removed).
    The last interval of a list has no end (NULL).
    """
    changes = entries.select("list", F.regexp_replace(F.lower(F.trim("domain")), r"\.$", "").alias("domain"), "at", "listed").filter(
        "domain != '' AND at IS NOT NULL AND listed IS NOT NULL").groupBy("list", "domain", "at").agg(F.min("listed").alias("listed"))
    in_time = Window.partitionBy("list", "domain").orderBy("at")
    spans = changes.withColumn("until", F.lead("at").over(in_time)).filter("listed")
    return spans.groupBy("domain").agg(F.sort_array(F.collect_list(F.struct("list", F.col("at").alias("from"), "until"))).alias("spans"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """`captures` with `blocked` and `hits`, an array of (domain, list) that listed it when fetched."""
    kept = [F.col(f"`{c}`") for c in captures.columns if c not in ("blocked", "hits")]
    rows = captures.select(F.struct(*kept).alias("row"), F.col(fetched).alias("at"), host_of(F.col(url)).alias("host"))
    hosts = rows.filter("host IS NOT NULL").select("host").distinct()
    listed = hosts.select("host", F.explode(parent_domains(F.col("host"))).alias("domain")).join(validity_intervals(entries), "domain")
    by_host = listed.groupBy("host").agg(F.flatten(F.collect_list(
        F.transform("spans", lambda s: F.struct(F.col("domain").alias("domain"), s["list"].alias("list"), s["from"].alias("from"), s["until"].alias("until"))))).alias("spans"))
    active = F.filter("spans", lambda s: (s["from"] <= F.col("at")) & (s["until"].isNull() | (F.col("at") < s["until"])))
    hits = F.coalesce(F.sort_array(F.transform(active, lambda s: F.struct(s["domain"].alias("domain"), s["list"].alias("list")))),
                      F.array().cast("array<struct<domain:string,list:string>>"))
    return rows.join(by_host, "host", "left").withColumn("hits", hits).select("row.*", (F.size("hits") > 0).alias("blocked"), "hits")
