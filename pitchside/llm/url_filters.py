"""Filter captures by the blocklist entries in force when each page was fetched.

List entries are dated: a domain is added to a list and may be removed later.
Each entry holds until the next one for its list and domain, which makes
validity intervals. Those are gathered once for every host, so that a capture
only meets the intervals of its own host. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.plans.joins import small_side


def url_host(url: Column) -> Column:
    """The host of an address in lower case, without user, port and a final dot; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, domain, since, until`` from ``entries(list_name, domain, listed_at, listed)``.

    An entry with ``listed`` true puts the domain on the list, false takes it
    off. ``until`` isn't included and is null for entries still in force. Of
    entries made at the same time the one that takes off counts. Entries with a
    null in any of these columns say nothing. Repeated additions make intervals
    that follow on each other.
    """
    known = entries.dropna(subset=["list_name", "domain", "listed_at", "listed"])
    moments = known.groupBy("list_name", F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "listed_at").agg(
        F.min("listed").alias("listed"))
    following = F.lead("listed_at").over(Window.partitionBy("list_name", "domain").orderBy("listed_at"))
    return (
        moments.withColumn("until", following).where("listed")
        .select("list_name", "domain", F.col("listed_at").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``matches`` and ``blocked`` to ``captures(url, fetched_at)``.

    ``matches`` holds the entries for the host or a domain above it that were in
    force at ``fetched_at``, as list name, domain and since when; ``blocked`` says
    whether there are any. Captures without a host or a time match nothing.
    Columns of these names are replaced, all others and all rows kept.
    """
    captures = captures.drop("host", "matches", "blocked").withColumn("host", url_host(F.col("url")))
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = captures.where("host is not null").select(F.col("host").alias("_host")).distinct()
    entry = F.struct("list_name", "domain", "since", "until")
    by_host = (
        hosts.select("_host", F.explode(above).alias("domain")).join(validity_intervals(entries), "domain")
        .groupBy("_host").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    )
    in_force = F.filter("_entries", lambda e: (e["since"] <= F.col("fetched_at")) & (
        e["until"].isNull() | (F.col("fetched_at") < e["until"])))
    found = F.transform(in_force, lambda e: F.struct(
        e["list_name"].alias("list_name"), e["domain"].alias("domain"), e["since"].alias("since")))
    joined = captures.join(small_side(by_host), F.col("host") == F.col("_host"), "left")
    return (
        joined.withColumn("matches", F.coalesce(found, F.array().cast("array<struct<list_name:string,domain:string,since:timestamp>>")))
        .withColumn("blocked", F.size("matches") > 0).drop("_host", "_entries")
    )
