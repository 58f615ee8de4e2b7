"""Connected components of a link table, by rounds of joins.

Every round joins each node's neighbours to the smallest of them (first the
larger neighbours, then the smaller ones), which halves the distance to the
component's smallest id about once a round. Links stay in Spark tables; each
round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every id in ``links(a, b)``.

    Repeated links, links in both directions and links of an id to itself are
    allowed; links with a null end are ignored. Ids without links to others
    aren't listed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    while not _finished(links):
        least = _both(links).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            _both(links).where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        large = materialize(large, "links")
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        links = materialize(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


def _both(links: DataFrame) -> DataFrame:
    """Every link in both directions, from one scan."""
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _finished(links: DataFrame) -> bool:
    """Whether each id is linked either to smaller ids, and then to one only, or to larger ones."""
    ids = _both(links).groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return ids.where("low < a and n > 1").agg(F.count("*")).first()[0] == 0
