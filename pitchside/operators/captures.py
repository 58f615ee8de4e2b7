"""Crawler captures of profile pages: attempt choice, page choice, panel merge.

Captures are chosen from page metadata alone (no HTML is read), so only the
pages a load needs reach the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import ship_package
from pitchside.plans.joins import small_side
from pitchside.sources.pages import distinct_spread, game_log_row_count, page_fragments

PAGE_KEYS = ["player_id", "attempt", "season_idx"]
RECORD_KEYS = ["player_id", "attempt", "season_idx", "row_idx"]


def page_metadata(pages: DataFrame) -> DataFrame:
    """Everything about a capture but its HTML."""
    return pages.select("capture_id", "player_id", "attempt", "panel", "season_idx", "season",
                        "fetched_at")


def attempt_summary(meta: DataFrame) -> DataFrame:
    """Per player and attempt: whether every page shows a season label, and its page count."""
    return meta.groupBy("player_id", "attempt").agg(
        F.bool_and(F.col("season") != F.lit("")).alias("complete"),
        F.count_distinct("capture_id").alias("n_pages"),
    )


def first_complete_capture(meta: DataFrame) -> DataFrame:
    """Per player, the smallest attempt whose pages all carry a season label."""
    complete = attempt_summary(meta).where(F.col("complete"))
    best = complete.groupBy("player_id").agg(
        F.min(F.struct("attempt", "n_pages")).alias("b")
    )
    return best.select("player_id", F.col("b.attempt").alias("attempt"),
                       F.col("b.n_pages").alias("n_pages"))


def newest_pages(meta: DataFrame) -> DataFrame:
    """Per player, attempt, season and panel: the capture with the largest id."""
    return meta.groupBy("player_id", "attempt", "season_idx", "panel").agg(
        F.max("capture_id").alias("capture_id")
    )


def capture_retry_report(meta: DataFrame) -> DataFrame:
    """Attempts, pages and blank labels stored per player, and whether any attempt is complete."""
    pages = meta.groupBy("player_id").agg(
        F.count_distinct("attempt").alias("n_attempts"),
        F.count_distinct("capture_id").alias("n_pages"),
        F.count_distinct(F.when(F.col("season") == F.lit(""), F.col("capture_id"))).alias("n_blank_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    complete = attempt_summary(meta).groupBy("player_id").agg(
        F.bool_or("complete").alias("complete")
    )
    return pages.join(complete, on="player_id", how="left").select(
        "player_id", "n_attempts", "n_pages", "n_blank_pages", "first_fetch", "last_fetch",
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
    )


def trim_history(pages: DataFrame) -> DataFrame:
    """Each attempt's fantasy seasons up to the last one with matches, gaps included."""
    ship_package(pages.sparkSession)
    fantasy = pages.where(F.col("panel") == F.lit("fantasy"))
    chosen = newest_pages(page_metadata(fantasy))
    wanted = fantasy.join(small_side(chosen.select("capture_id")), on="capture_id", how="left_semi")
    fragments = distinct_spread(page_fragments(wanted.select("capture_id", *PAGE_KEYS, "season", "html")))
    counted = fragments.select(
        "capture_id", *PAGE_KEYS, "season",
        game_log_row_count(F.col("fragment")).cast("bigint").alias("n_rows"),
    )
    w = Window.partitionBy("player_id", "attempt")
    last = F.max(F.when(F.col("n_rows") > 0, F.col("season_idx"))).over(w)
    return counted.withColumn("_last", last).where(F.col("season_idx") <= F.col("_last")).select(
        "player_id", "attempt", "season_idx", "season", "n_rows"
    )


def merge_game_logs(records: DataFrame) -> DataFrame:
    """Fantasy records with minutes and shots copied from the games record at the same position.

    One aggregation per (player, attempt, season, row) pairs the two panels,
    keeps the newest capture of each and drops stored copies, so the merge
    costs a single shuffle of parsed records.
    """
    is_fantasy = F.col("panel") == F.lit("fantasy")
    is_games = F.col("panel") == F.lit("games")
    extra = [c for c in ("short_row", "page_unknown_key") if c in records.columns]
    fantasy_value = F.struct("season", "cells", *extra)
    grouped = records.groupBy(*RECORD_KEYS).agg(
        F.max_by(fantasy_value, F.when(is_fantasy, F.col("capture_id"))).alias("f"),
        F.max_by("cells", F.when(is_games, F.col("capture_id"))).alias("g"),
    ).where(F.col("f").isNotNull())
    games = F.col("g")
    paired = games.isNotNull() & F.map_contains_key(games, "min") & F.map_contains_key(games, "s")
    merged_cells = F.map_concat(
        F.map_filter(F.col("f.cells"), lambda k, v: ~k.isin("min", "s")),
        F.create_map(F.lit("min"), games.getItem("min"), F.lit("s"), games.getItem("s")),
    )
    return grouped.select(
        *RECORD_KEYS,
        F.col("f.season").alias("season"),
        F.when(paired, merged_cells).otherwise(F.col("f.cells")).alias("cells"),
        (~paired).alias("unpaired_row"),
        *[F.col(f"f.{c}").alias(c) for c in extra],
    )
