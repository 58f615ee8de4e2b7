"""Do difficulty-adjusted forecasts beat plain ones? A test on past seasons, each from earlier ones only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scoring import round2_half_even
from pitchside.operators.adjust import DEFAULT_THRESHOLD, fully_keyed, situation_cells, tiered_cells
from pitchside.plans.joins import small_side
from pitchside.schema import SITUATION_KEYS
from pitchside.sources.tables import read_matches


def outlook_backtest(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``season, n_matches, mae_outlook, mae_plain`` of every season that follows a stored one.

    A match is forecast from the season before: as the player's mean adjusted
    points, moved by how hard the same situation was then, and as the player's
    plain mean. Rows without a season, and rows that lack a part of either
    forecast, don't count.

    One table of baselines serves all seasons. It holds each season's
    situations as they were known when that season ended: the only group that
    spans seasons, all matches against an opponent, is a running total.
    """
    rows = matches.where(F.col("season").isNotNull()).select("player_id", *SITUATION_KEYS, "fpts", "ghost_fpts")
    cells = situation_cells(rows)
    base = small_side(tiered_cells(cells, threshold, as_of_season=True).select(
        *SITUATION_KEYS, "group_avg_fpts", "season_avg_fpts"))
    # One row a season, so a single window over them is small.
    after = cells.select("season").distinct().select(
        "season", F.lead("season").over(Window.orderBy("season")).alias("next"))

    adjusted = F.when(fully_keyed(), round2_half_even(F.col("fpts") - F.col("group_avg_fpts") + F.col("season_avg_fpts")))
    form = rows.join(base, list(SITUATION_KEYS), "left").groupBy("player_id", "season").agg(
        F.avg(adjusted).alias("form"), F.avg("fpts").alias("plain")).where("form is not null")
    form = small_side(form.join(F.broadcast(after), "season").select(
        "player_id", F.col("next").alias("season"), "form", "plain"))
    situations = small_side(base.join(F.broadcast(after), "season").select(
        F.col("next").alias("season"), "opp", "pos", "venue", "group_avg_fpts", "season_avg_fpts"))

    tried = rows.where(F.col("fpts").isNotNull()).join(form, ["player_id", "season"]).join(
        situations, list(SITUATION_KEYS)).where("group_avg_fpts is not null")
    outlook = F.col("form") + F.col("group_avg_fpts") - F.col("season_avg_fpts")
    return tried.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg(F.abs(F.col("fpts") - outlook)).alias("mae_outlook"),
        F.avg(F.abs(F.col("fpts") - F.col("plain"))).alias("mae_plain"))


def outlook_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook_backtest(read_matches(spark, source_dir))
