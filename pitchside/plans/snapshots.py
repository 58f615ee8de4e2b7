"""Snapshot tables (fixtures, players) and the reports built on feeds and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators import schedule, status
from pitchside.operators.adjust import DEFAULT_THRESHOLD, situation_baselines
from pitchside.operators.reports import keyed_baselines, latest_season, with_fresh_adjustment
from pitchside.plans.joins import small_side
from pitchside.session import fresh_path
from pitchside.sinks.tables import Tables
from pitchside.sources.exports import read_player_status
from pitchside.sources.feeds import read_fixtures, read_teams
from pitchside.sources.tables import read_matches, read_table


FIXTURES = "fixtures"
PLAYERS = "players"
FIXTURES_SCHEMA = "gameweek int, team string, opp string, venue string"
PLAYERS_SCHEMA = "player string, status string"


def replace_snapshot(df: DataFrame, path: str, table: str = "snapshot") -> None:
    """Replace a whole snapshot table (an empty input gives an empty table)."""
    tables = Tables(df.sparkSession, path)
    tables.replace(table, df)
    tables.commit()


def upcoming_schedule(team_feeds: DataFrame, overrides: DataFrame, fixture_feeds: DataFrame) -> DataFrame:
    """Upcoming fixtures, a row for each team; fails at once if one names an unknown team id."""
    fixtures = schedule.scheduled_fixtures(team_feeds, overrides, fixture_feeds)
    schedule.check_known_teams(fixtures)
    return schedule.team_schedule(fixtures)


def load_schedule(team_feeds: DataFrame, overrides: DataFrame, fixture_feeds: DataFrame,
                  path: str) -> None:
    """Write the upcoming-fixture snapshot; an unknown team id fails before anything is written."""
    replace_snapshot(upcoming_schedule(team_feeds, overrides, fixture_feeds), path, FIXTURES)


def load_player_status(exports: DataFrame, path: str) -> None:
    """Write the players table from the newest status export."""
    replace_snapshot(status.current_status(exports), path, PLAYERS)


def _feeds(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "team_feeds"),
            read_table(spark, source_dir, "team_overrides"),
            read_table(spark, source_dir, "fixture_feeds"))


# Jobs over a data folder ---------------------------------------------------------------

def read_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_teams(read_table(spark, source_dir, "team_feeds"))


def read_fixtures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_fixtures(read_table(spark, source_dir, "fixture_feeds")).drop("fetched_at")


def read_player_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_player_status(read_table(spark, source_dir, "status_exports"))


def load_schedule_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = fresh_path(spark, "fixtures")
    load_schedule(*_feeds(spark, source_dir), path)
    return Tables(spark, path).read(FIXTURES, FIXTURES_SCHEMA)


def load_player_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = fresh_path(spark, "players")
    load_player_status(read_table(spark, source_dir, "status_exports"), path)
    return Tables(spark, path).read(PLAYERS, PLAYERS_SCHEMA)


def blank_double_gameweeks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.blank_double_gameweeks(*_feeds(spark, source_dir))


def next_fixtures_per_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.next_fixtures_per_team(*_feeds(spark, source_dir))


def team_code_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.team_code_changes(read_table(spark, source_dir, "team_feeds"))


def schedule_rows_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return upcoming_schedule(*_feeds(spark, source_dir))


def _latest_baselines(matches: DataFrame, threshold: int) -> DataFrame:
    """Baselines of the latest season only, with that season's mean points."""
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    base = situation_baselines(matches, threshold).join(latest, on="season", how="left_semi")
    season_mean = matches.join(latest, on="season", how="left_semi").agg(
        F.avg("fpts").alias("season_avg_fpts"))
    return base, season_mean


def upcoming_fixture_difficulty(schedule_rows: DataFrame, matches: DataFrame,
                                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Baseline points by outfield position for every upcoming fixture."""
    base, _ = _latest_baselines(matches, threshold)
    base = small_side(base.select("opp", "pos", "venue", "tier",
                                  F.col("group_avg_fpts").alias("expected_fpts")))
    rows = schedule_rows.select("*", F.explode(F.array(F.lit("D"), F.lit("M"), F.lit("F"))).alias("pos"))
    return rows.join(base, on=["opp", "pos", "venue"], how="left").select(
        "gameweek", "team", "opp", "venue", "pos", "tier", "expected_fpts"
    )


def upcoming_fixture_difficulty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return upcoming_fixture_difficulty(schedule_rows_of(spark, source_dir),
                                       read_matches(spark, source_dir))


def player_fixture_outlook(schedule_rows: DataFrame, matches: DataFrame,
                           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Expected points of each player in each of the team's upcoming fixtures."""
    return outlook_by_position(schedule_rows, matches, threshold).drop("pos")


def outlook_by_position(schedule_rows: DataFrame, matches: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                        base: DataFrame | None = None) -> DataFrame:
    """Expected points with the position of each player that they are based on.

    One set of baselines serves both the players' fresh adjusted form and the
    fixtures' situation means; ``base`` may pass in ones already built.
    """
    base = base if base is not None else keyed_baselines(matches, threshold)
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    season_rows = with_fresh_adjustment(matches, threshold, base).join(latest, on="season",
                                                                       how="left_semi")
    players = season_rows.groupBy("player_id").agg(
        F.max_by(F.struct("team", "pos"), F.struct("match_date", "id")).alias("now"),
        F.avg("fresh_adjusted_fpts").alias("form"),
    ).select("player_id", F.col("now.team").alias("team"), F.col("now.pos").alias("pos"), "form")
    players = players.where(F.col("pos").isNotNull() & F.col("team").isNotNull())
    situations = base.join(latest, on="season", how="left_semi").select(
        "opp", "pos", "venue", "group_avg_fpts", "season_avg_fpts")
    fixtures = schedule_rows.join(players, on="team", how="inner")
    out = fixtures.join(situations, on=["opp", "pos", "venue"], how="left")
    return out.select(
        "player_id", "team", "gameweek", "opp", "venue", "pos",
        (F.col("form") + F.col("group_avg_fpts") - F.col("season_avg_fpts")).alias("expected_fpts"),
    )


def player_fixture_outlook_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_fixture_outlook(schedule_rows_of(spark, source_dir), read_matches(spark, source_dir))


def free_agent_upgrades_job(spark: SparkSession, source_dir: str) -> DataFrame:
    outlook = outlook_by_position(schedule_rows_of(spark, source_dir), read_matches(spark, source_dir))
    # A fixture repeated in a feed is still one match.
    totals = outlook.where("expected_fpts is not null").distinct().groupBy("player_id", "pos").agg(
        F.sum("expected_fpts").alias("expected_total"))
    return status.free_agent_upgrades(read_table(spark, source_dir, "status_exports"), totals)


def available_player_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    matches = read_matches(spark, source_dir)
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    scored = with_fresh_adjustment(matches).join(latest, on="season", how="left_semi")
    return status.available_player_ranking(read_table(spark, source_dir, "status_exports"), scored)


HISTORY = "status_history"
_HISTORY_SCHEMA = ("player_id string, status string, valid_from timestamp, valid_to timestamp, "
                   "seen array<struct<exported_at timestamp, export_id bigint>>")


def update_status_history(spark: SparkSession, exports: DataFrame, path: str) -> None:
    """Merge exports, in whatever order they arrive, into the history stored at ``path``."""
    tables = Tables(spark, path)
    tables.replace(HISTORY, status.merge_status_history(tables.read(HISTORY, _HISTORY_SCHEMA), exports))
    tables.commit()


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: a row for each unbroken run of a status."""
    return Tables(spark, path).read(HISTORY, _HISTORY_SCHEMA).drop("seen")


def status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = fresh_path(spark, HISTORY)
    update_status_history(spark, read_table(spark, source_dir, "status_exports"), path)
    return read_status_history(spark, path)


def status_at_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status.status_at_match(read_matches(spark, source_dir),
                                  read_table(spark, source_dir, "status_exports"))


def captaincy_picks(outlook: DataFrame, top: int = 3) -> DataFrame:
    """Per gameweek, the ``top`` players by expected points summed over their fixtures
    that week (a double gameweek counts both; ties by player id)."""
    weekly = outlook.where(F.col("gameweek").isNotNull() & F.col("expected_fpts").isNotNull()).groupBy(
        "gameweek", "player_id").agg(
        F.max("team").alias("team"),
        F.count(F.lit(1)).alias("n_fixtures"),
        F.sum("expected_fpts").alias("expected_fpts"),
    )
    w = Window.partitionBy("gameweek").orderBy(F.col("expected_fpts").desc(), F.col("player_id"))
    ranked = weekly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "gameweek", "rank", "player_id", "team", "n_fixtures", "expected_fpts")


def captaincy_picks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return captaincy_picks(player_fixture_outlook_job(spark, source_dir))
