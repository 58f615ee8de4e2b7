"""From header-keyed match records to typed fact rows, with a named reason for each reject.

A record is first stamped with the roster's name and position, then bound to
the fact columns by header name, and finally screened. The first reason that
applies wins:

================== ===========================================================
short_row          the game-log row had fewer cells than headers
unpaired_row       no games-panel row at the same position carried min and s
bad_date           no calendar date could be resolved
missing_matchup    no team or opp cell
bad_scoring_input  fpts, g, at or cs missing or not a number of its kind
unknown_column     the record's page has a header the fact table does not know
bad_value          another counter present but not an integer, or text too long
================== ===========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parsing import matchup, parse_decimal, parse_integer, resolve_match_date
from pitchside.functions.scoring import ghost_points
from pitchside.plans.joins import small_side
from pitchside.schema import COUNTER_COLUMNS, RENAMED_LOG_KEYS

# Longest text each stored column accepts.
MAX_LENGTHS = {"score": 5, "pos": 1, "player": 250}

SCORING_KEYS = ("fpts", "g", "at", "cs")

RECORD_ID = ["player_id", "attempt", "season_idx", "row_idx"]


def log_key(column: str) -> str:
    return RENAMED_LOG_KEYS.get(column, column)


def cell(name: str) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(name))


def attach_players(records: DataFrame, roster: DataFrame, roster_stored: bool = False) -> DataFrame:
    """Records of roster players, with the roster's current name and position.

    ``roster_stored`` says the roster is already a stored table, so it is only
    measured before being broadcast.
    """
    return records.join(small_side(roster, stage=not roster_stored), on="player_id", how="inner")


def conform_matches(records: DataFrame) -> DataFrame:
    """Typed fact columns of each attached record; no record is dropped here."""
    team, opp, venue = matchup(cell("team"), cell("opp"))
    typed = {}
    for column in ("minutes",) + COUNTER_COLUMNS:
        typed[column] = parse_integer(cell(log_key(column)))
    fpts = parse_decimal(cell("fpts"))
    keep = [c for c in records.columns if c not in ("cells",)]
    out = records.select(
        *keep,
        resolve_match_date(cell("date"), F.col("season")).alias("match_date"),
        team.alias("team"), opp.alias("opp"), venue.alias("venue"),
        cell("score").alias("score"),
        typed["minutes"].alias("minutes"),
        fpts.alias("fpts"),
        ghost_points(fpts, typed["goals"], typed["assists"], typed["clean_sheets"],
                     F.col("pos")).alias("ghost_fpts"),
        *[typed[c].alias(c) for c in COUNTER_COLUMNS],
        F.col("cells"),
    )
    return out


def reject_reason(conformed: DataFrame) -> Column:
    """The first reason a conformed record cannot be loaded, or NULL."""
    def bad_number(key: str, parsed: Column) -> Column:
        return cell(key).isNull() | parsed.isNull()

    scoring_bad = (
        bad_number("fpts", F.col("fpts")) | bad_number("g", F.col("goals"))
        | bad_number("at", F.col("assists")) | bad_number("cs", F.col("clean_sheets"))
    )
    other_counters = [c for c in ("minutes",) + COUNTER_COLUMNS
                      if c not in ("goals", "assists", "clean_sheets")]
    value_bad = F.lit(False)
    for column in other_counters:
        value_bad = value_bad | (cell(log_key(column)).isNotNull() & F.col(column).isNull())
    for column, limit in MAX_LENGTHS.items():
        value_bad = value_bad | F.coalesce(F.length(F.col(column)) > F.lit(limit), F.lit(False))
    short = F.coalesce(F.col("short_row"), F.lit(False))
    unpaired = F.coalesce(F.col("unpaired_row"), F.lit(False))
    unknown = F.coalesce(F.col("page_unknown_key"), F.lit(False))
    return (
        F.when(short, F.lit("short_row"))
        .when(unpaired, F.lit("unpaired_row"))
        .when(F.col("match_date").isNull(), F.lit("bad_date"))
        .when(cell("team").isNull() | cell("opp").isNull(), F.lit("missing_matchup"))
        .when(scoring_bad, F.lit("bad_scoring_input"))
        .when(unknown, F.lit("unknown_column"))
        .when(value_bad, F.lit("bad_value"))
    )


def screen(conformed: DataFrame) -> DataFrame:
    """Conformed records with ``reject_reason`` (NULL for records that load)."""
    return conformed.withColumn("reject_reason", reject_reason(conformed))
