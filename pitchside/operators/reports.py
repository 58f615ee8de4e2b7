"""Reports over the stored fact table: per-player form, leaders, splits and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.scoring import ghost_points as ghost_points_expr
from pitchside.functions.scoring import round2_half_even
from pitchside.operators.adjust import DEFAULT_THRESHOLD, baseline_cells, fully_keyed
from pitchside.operators.sequence import rolling_window, with_positions
from pitchside.plans.joins import small_side
from pitchside.schema import FACT_COLUMNS, SITUATION_KEYS
from pitchside.sources.tables import read_matches


def latest_season(matches: DataFrame) -> DataFrame:
    """One row: the greatest non-null season label in binary order (NULL if none)."""
    return matches.agg(F.max("season").alias("season"))


def latest_season_value(matches: DataFrame) -> str | None:
    """The greatest season label as a value (one aggregate row reaches the driver)."""
    return latest_season(matches).first()["season"]


def without_latest_season(matches: DataFrame) -> DataFrame:
    """Every row whose season is NULL or differs from the greatest season."""
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    return matches.join(latest, on="season", how="left_anti").select(*matches.columns)


def ghost_points(matches: DataFrame) -> DataFrame:
    """Ghost points recomputed from points, goals, assists, clean sheets and position."""
    return matches.select(
        "id", "pos", "fpts",
        ghost_points_expr(F.col("fpts"), F.col("goals"), F.col("assists"),
                          F.col("clean_sheets"), F.col("pos")).alias("ghost_fpts"),
    )


def dedupe(matches: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column but id: the smallest id.

    The grouping key is the whole row, so partial aggregation collapses even a
    very large set of copies inside each map task before the shuffle.
    """
    others = [c for c in FACT_COLUMNS if c != "id"]
    return matches.groupBy(*others).agg(F.min("id").alias("id")).select(*FACT_COLUMNS)


def keyed_baselines(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Baselines of every fully keyed situation, with season means, measured for broadcast."""
    return small_side(baseline_cells(matches, threshold, None).where(fully_keyed()))


def with_fresh_adjustment(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                          base: DataFrame | None = None) -> DataFrame:
    """All rows plus ``fresh_adjusted_fpts``: adjusted points computed now (NULL if not keyed).

    ``base`` may pass in baselines already built by ``keyed_baselines``.
    """
    base = base if base is not None else keyed_baselines(matches, threshold)
    joined = matches.join(base, on=list(SITUATION_KEYS), how="left")
    return joined.withColumn(
        "fresh_adjusted_fpts",
        round2_half_even(F.col("fpts") - F.col("group_avg_fpts") + F.col("season_avg_fpts")),
    ).select(*matches.columns, "fresh_adjusted_fpts")


def player_season_summary(matches: DataFrame) -> DataFrame:
    rows = with_fresh_adjustment(matches).where(F.col("season").isNotNull())
    return rows.groupBy("player_id", "season").agg(
        F.max_by("player", "id").alias("player"),
        F.count(F.lit(1)).alias("n_matches"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.sum("fpts").alias("total_fpts"),
        F.avg("fpts").alias("avg_fpts"),
        F.avg("ghost_fpts").alias("avg_ghost_fpts"),
        F.avg("fresh_adjusted_fpts").alias("avg_adjusted_fpts"),
    )


def opponent_difficulty_rank(matches: DataFrame) -> DataFrame:
    rows = matches.where(
        F.col("season").isNotNull() & F.col("pos").isNotNull()
        & F.col("opp").isNotNull() & F.col("fpts").isNotNull()
    )
    agg = rows.groupBy("season", "pos", "opp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("fpts").alias("avg_fpts_conceded")
    )
    w = Window.partitionBy("season", "pos").orderBy(F.col("avg_fpts_conceded").desc())
    return agg.withColumn("difficulty_rank", F.rank().over(w).cast("int"))


def _top_per_group(agg: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def ghost_points_leaders(matches: DataFrame, top: int = 20, min_matches: int = 5) -> DataFrame:
    rows = matches.where(
        F.col("season").isNotNull() & F.col("pos").isNotNull() & F.col("ghost_fpts").isNotNull()
    )
    agg = rows.groupBy("season", "pos", "player_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ghost_fpts").alias("avg_ghost_fpts"),
        F.max_by("player", "id").alias("player"),
    ).where(F.col("n") >= min_matches)
    out = _top_per_group(agg, ["season", "pos"],
                         [F.col("avg_ghost_fpts").desc(), F.col("player_id").asc()], top)
    return out.select("season", "pos", "rank", "player_id", "player", "n", "avg_ghost_fpts")


def per90_leaders(matches: DataFrame, top: int = 10, min_minutes: int = 900) -> DataFrame:
    rows = matches.where(
        F.col("season").isNotNull() & F.col("pos").isNotNull()
        & F.col("fpts").isNotNull() & F.col("minutes").isNotNull()
    )
    agg = rows.groupBy("season", "pos", "player_id").agg(
        F.sum("minutes").cast("bigint").alias("minutes"), F.sum("fpts").alias("_fpts")
    ).where(F.col("minutes") >= min_minutes)
    agg = agg.withColumn("fpts_per90", F.lit(90.0) * F.col("_fpts") / F.col("minutes"))
    out = _top_per_group(agg, ["season", "pos"],
                         [F.col("fpts_per90").desc(), F.col("player_id").asc()], top)
    return out.select("season", "pos", "rank", "player_id", "minutes", "fpts_per90")


def home_away_split(matches: DataFrame) -> DataFrame:
    rows = matches.where(
        F.col("season").isNotNull() & F.col("fpts").isNotNull() & F.col("venue").isin("H", "A")
    )
    home = F.col("venue") == "H"
    away = F.col("venue") == "A"
    return rows.groupBy("player_id", "season").agg(
        F.count_if(home).alias("n_home"),
        F.count_if(away).alias("n_away"),
        F.avg(F.when(home, F.col("fpts"))).alias("avg_home_fpts"),
        F.avg(F.when(away, F.col("fpts"))).alias("avg_away_fpts"),
    )


def rolling_form(matches: DataFrame, size: int = 5) -> DataFrame:
    """Mean points over each scored match and up to ``size - 1`` scored matches before it."""
    rows = matches.where(F.col("fpts").isNotNull()).select("id", "player_id", "match_date", "fpts")
    out = rolling_window(
        rows, "player_id", ["match_date", "id"], size,
        {"form5": F.avg("fpts"), "n_in_window": F.count(F.lit(1))},
    )
    return out.select("id", "player_id", "match_date",
                      F.col("n_in_window").cast("int").alias("n_in_window"), "form5")


def return_streaks(matches: DataFrame) -> DataFrame:
    """Longest run of consecutive matches with a goal or assist, per player.

    Gaps and islands over global positions: for consecutive returning rows the
    difference between a row's position among all rows and its position among
    returning rows is constant, so each run is one (player, difference) group.
    """
    rows = matches.select("id", "player_id", "match_date", "goals", "assists")
    order = ["player_id", "match_date", "id"]
    everyone = with_positions(rows, order, "pos_all")
    returning = everyone.where((F.col("goals") + F.col("assists")) >= 1)
    runs_in = with_positions(returning, order, "pos_ret")
    runs = runs_in.groupBy("player_id", (F.col("pos_all") - F.col("pos_ret")).alias("island")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("pos_all").alias("start_pos"),
        F.min_by("match_date", "pos_all").alias("streak_start"),
        F.max_by("match_date", "pos_all").alias("streak_end"),
    )
    best = runs.groupBy("player_id").agg(
        F.max(F.struct(F.col("length"), (-F.col("start_pos")).alias("neg_start"),
                       F.col("streak_start"), F.col("streak_end"))).alias("b")
    )
    players = matches.select("player_id").distinct()
    out = players.join(best, on="player_id", how="left")
    return out.select(
        "player_id",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.streak_start").alias("streak_start"),
        F.col("b.streak_end").alias("streak_end"),
    )


def team_match_totals(matches: DataFrame) -> DataFrame:
    return matches.groupBy("team", "match_date", "opp", "venue").agg(
        F.count(F.lit(1)).alias("n_players"), F.sum("fpts").alias("total_fpts")
    )


def duplicate_match_report(matches: DataFrame) -> DataFrame:
    """Player/team/date groups stored more than once, and how many distinct versions they hold.

    Versions are first collapsed per full row (map-side combined), then counted
    per group, so neither step gathers a large group's rows in one place.
    """
    others = [c for c in FACT_COLUMNS if c != "id"]
    versions = matches.groupBy(*others).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    groups = versions.groupBy("player_id", "match_date", "team").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )
    return groups.where(F.col("n_rows") > 1)


def namesake_conflicts(matches: DataFrame) -> DataFrame:
    pairs = matches.where(F.col("player").isNotNull()).select("player", "player_id").distinct()
    return pairs.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sort_array(F.collect_list("player_id")).alias("player_ids"),
    ).where(F.col("n_ids") >= 2)


def season_coverage(matches: DataFrame) -> DataFrame:
    """Players, rows and teams per season (exact distinct counts)."""
    per_player = matches.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("player_id").alias("n_players"),
        F.count_distinct("team").alias("n_teams"),
    )
    return per_player.select("season", "n_players", "n_rows", "n_teams")


def data_quality_profile(matches: DataFrame) -> DataFrame:
    """Null counts of every fact column but id and season, per season, in one pass."""
    profiled = [c for c in FACT_COLUMNS if c not in ("id", "season")]
    agg = matches.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in profiled],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null"))
        for c in profiled
    ])).alias("cell")
    return agg.select("season", "n_rows", stacked).select(
        "season", "cell.column_name", "n_rows", "cell.n_null"
    )


# Jobs over a data folder -------------------------------------------------------

def latest_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_season(read_matches(spark, source_dir))


def ghost_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ghost_points(read_matches(spark, source_dir))


def player_season_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_season_summary(read_matches(spark, source_dir))


def opponent_difficulty_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return opponent_difficulty_rank(read_matches(spark, source_dir))


def ghost_points_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ghost_points_leaders(read_matches(spark, source_dir))


def per90_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return per90_leaders(read_matches(spark, source_dir))


def home_away_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_away_split(read_matches(spark, source_dir))


def rolling_form_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_form(read_matches(spark, source_dir))


def return_streaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_streaks(read_matches(spark, source_dir))


def team_match_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_match_totals(read_matches(spark, source_dir))


def duplicate_match_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_match_report(read_matches(spark, source_dir))


def namesake_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return namesake_conflicts(read_matches(spark, source_dir))


def season_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_coverage(read_matches(spark, source_dir))


def data_quality_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_quality_profile(read_matches(spark, source_dir))


def adjusted_form_trend(matches: DataFrame, size: int = 5) -> DataFrame:
    """Per fully keyed match, the mean freshly adjusted points over it and up to
    ``size - 1`` earlier adjusted matches of the player: form with fixture
    difficulty taken out."""
    scored = with_fresh_adjustment(matches).where(F.col("fresh_adjusted_fpts").isNotNull())
    rows = scored.select("id", "player_id", "match_date", "fresh_adjusted_fpts")
    out = rolling_window(
        rows, "player_id", ["match_date", "id"], size,
        {"adjusted_form5": F.avg("fresh_adjusted_fpts"), "n_in_window": F.count(F.lit(1))},
    )
    return out.select("id", "player_id", "match_date",
                      F.col("n_in_window").cast("int").alias("n_in_window"), "adjusted_form5")


def adjusted_form_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return adjusted_form_trend(read_matches(spark, source_dir))
