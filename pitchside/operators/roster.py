"""Directory listings: the load roster, profile links and the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_URL_TEMPLATE = "https://players.example.com/player/{player_id}/{slug}"
GOALKEEPER = "G"


def filter_letter_range(pages: DataFrame, begin: str = "A", end: str = "Z") -> DataFrame:
    """Directory pages whose surname initial lies in [begin, end]."""
    return pages.where(F.col("letter").between(F.lit(begin), F.lit(end)))


def exclude_goalkeepers(listings: DataFrame) -> DataFrame:
    """Listings whose position is not exactly ``G`` (goalkeepers keep different statistics)."""
    return listings.where(~F.col("pos").eqNullSafe(F.lit(GOALKEEPER)))


def linked_outfielders(listings: DataFrame) -> DataFrame:
    """Listed players with a profile id who are not exactly goalkeepers."""
    return exclude_goalkeepers(listings).where(F.col("player_id").isNotNull())


def load_roster(listings: DataFrame) -> DataFrame:
    """One row per player id: name and position from its newest listing.

    Newest is by page fetch time, then larger page id, then later row.
    """
    latest = linked_outfielders(listings).groupBy("player_id").agg(
        F.max_by(F.struct("player", "pos"), F.struct("fetched_at", "page_id", "row_idx")).alias("r")
    )
    return latest.select("player_id", F.col("r.player").alias("player"), F.col("r.pos").alias("pos"))


def player_links(listings: DataFrame, template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Profile slug and URL of each linked, non-goalkeeper listing.

    The slug lower-cases the name and turns each space into a hyphen; nothing
    else changes and nothing is percent-encoded.
    """
    rows = linked_outfielders(listings)
    slug = F.translate(F.lower(F.col("player")), " ", "-")
    url = F.lit(template)
    url = F.replace(url, F.lit("{player_id}"), F.col("player_id"))
    url = F.replace(url, F.lit("{slug}"), slug)
    return rows.select("page_id", "row_idx", "player_id", "player", slug.alias("slug"),
                       url.alias("url"))


def player_dimension(listings: DataFrame) -> DataFrame:
    """One current row per player id from every directory fetch, goalkeepers included."""
    linked = listings.where(F.col("player_id").isNotNull())
    return merge_dimension(dimension_rows(linked))


def dimension_rows(linked: DataFrame) -> DataFrame:
    """Dimension-shaped rows of one batch of listings (one per listing)."""
    return linked.select(
        "player_id",
        F.struct("fetched_at", "page_id", "row_idx").alias("_newest"),
        "player", "pos", "letter",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("bigint").alias("n_listings"),
    )


def merge_dimension(rows: DataFrame) -> DataFrame:
    """Combine dimension rows per player id; associative, so batches merge in any order."""
    merged = rows.groupBy("player_id").agg(
        F.max_by(F.struct("player", "pos", "letter"), "_newest").alias("v"),
        F.max("_newest").alias("_newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_listings").alias("n_listings"),
    )
    return merged.select(
        "player_id", F.col("v.player").alias("player"), F.col("v.pos").alias("pos"),
        F.col("v.letter").alias("letter"), "first_seen", "last_seen", "n_listings", "_newest",
    )


def position_changes(listings: DataFrame) -> DataFrame:
    """Players listed under two or more positions, with the latest one."""
    rows = listings.where(F.col("player_id").isNotNull() & F.col("pos").isNotNull())
    per_pos = rows.groupBy("player_id", "pos").agg(
        F.max(F.struct("fetched_at", "page_id", "row_idx")).alias("newest")
    )
    out = per_pos.groupBy("player_id").agg(
        F.sort_array(F.collect_list("pos")).alias("positions"),
        F.max_by("pos", "newest").alias("latest_pos"),
    )
    return out.where(F.size("positions") >= 2)


def roster_changes(listings: DataFrame, page_meta: DataFrame) -> DataFrame:
    """Players added, removed or moved between positions from one directory fetch to the next.

    A fetch round of a letter is the set of its pages fetched n-th (pages that
    held no listing, such as maintenance pages, do not count as a fetch). Each
    letter's consecutive rounds are compared player by player; ``changed_at``
    is when the later round finished.
    """
    listed_pages = listings.select("page_id").distinct()
    pages = page_meta.select("page_id", "letter", "page_no", "fetched_at").join(
        listed_pages, on="page_id", how="left_semi"
    )
    w = Window.partitionBy("letter", "page_no").orderBy("fetched_at", "page_id")
    pages = pages.withColumn("fetch_round", F.row_number().over(w)).select("page_id", "fetch_round")
    tagged = listings.where(F.col("player_id").isNotNull()).join(pages, on="page_id", how="inner")
    per = tagged.groupBy("letter", "fetch_round", "player_id").agg(
        F.max_by(F.struct("player", "pos"), F.struct("fetched_at", "page_id", "row_idx")).alias("v")
    )
    ends = tagged.groupBy("letter", "fetch_round").agg(F.max("fetched_at").alias("round_end"))
    before = per.select("letter", "fetch_round", "player_id",
                        F.lit(True).alias("was_listed"),
                        F.col("v.pos").alias("old_pos"), F.col("v.player").alias("old_player"))
    after = per.select("letter", (F.col("fetch_round") - 1).alias("fetch_round"), "player_id",
                       F.lit(True).alias("is_listed"),
                       F.col("v.pos").alias("new_pos"), F.col("v.player").alias("new_player"))
    pairs = before.join(after, on=["letter", "fetch_round", "player_id"], how="full")
    # Only rounds that have a following round are compared.
    nexts = ends.select("letter", (F.col("fetch_round") - 1).alias("fetch_round"),
                        F.col("round_end").alias("changed_at"))
    firsts = ends.select("letter", "fetch_round")
    pairs = pairs.join(nexts, on=["letter", "fetch_round"]).join(firsts, on=["letter", "fetch_round"])
    change = (
        F.when(F.col("was_listed").isNull(), F.lit("added"))
        .when(F.col("is_listed").isNull(), F.lit("removed"))
        .when(~F.col("old_pos").eqNullSafe(F.col("new_pos")), F.lit("moved"))
    )
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "player_id", "letter", (F.col("fetch_round") + 1).alias("fetch_round"), "change",
        "old_pos", "new_pos", F.coalesce("new_player", "old_player").alias("player"), "changed_at",
    )
