"""Jobs over a data folder for the match-history load and its building blocks.

Each ``*_job(spark, source_dir)`` reads the stored input tables of
``source_dir`` and returns a DataFrame; jobs that write do so under a fresh
folder in the shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import captures, roster
from pitchside.operators.conform import RECORD_ID, attach_players as attach
from pitchside.operators.conform import conform_matches as conform
from pitchside.operators.conform import screen
from pitchside.functions.parsing import matchup, resolve_match_date
from pitchside.plans import load
from pitchside.plans.maintain import readjust, stored_copy
from pitchside.plans.snapshots import replace_snapshot
from pitchside.session import fresh_path, materialize
from pitchside.sinks.fact_table import (
    MATCHES,
    append_matches,
    open_fact_table,
    read_fact_table,
    stored_matches,
)
from pitchside.sinks.tables import Tables, part_name
from pitchside.sources import histories, pages
from pitchside.sources.tables import read_table
from pitchside.schema import FACT_COLUMNS


def _pages(spark, source_dir):
    return read_table(spark, source_dir, "roster_pages"), read_table(spark, source_dir, "profile_pages")


# Parsing -------------------------------------------------------------------------------

def extract_roster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.extract_roster(read_table(spark, source_dir, "roster_pages"))


def player_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.player_links(pages.extract_roster(read_table(spark, source_dir, "roster_pages")))


def extract_game_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.extract_game_log(read_table(spark, source_dir, "profile_pages"))


def flatten_game_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.flatten_game_logs(read_table(spark, source_dir, "history_dumps"))


# Captures ------------------------------------------------------------------------------

def first_complete_capture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    meta = captures.page_metadata(read_table(spark, source_dir, "profile_pages"))
    return captures.first_complete_capture(meta)


def capture_retry_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    meta = captures.page_metadata(read_table(spark, source_dir, "profile_pages"))
    return captures.capture_retry_report(meta)


def trim_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return captures.trim_history(read_table(spark, source_dir, "profile_pages"))


def _all_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged records of every attempt (newest page per season and panel)."""
    profile = read_table(spark, source_dir, "profile_pages")
    newest = captures.newest_pages(captures.page_metadata(profile))
    return load.merged_records(load.fragments_of(profile, newest))


def merge_game_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _all_merged(spark, source_dir).select(
        "player_id", "attempt", "season_idx", "season", "row_idx", "cells", "unpaired_row"
    )


def resolve_match_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = _all_merged(spark, source_dir)
    date_text = F.try_element_at(F.col("cells"), F.lit("date"))
    return merged.select(
        *RECORD_ID, "season", date_text.alias("date_text"),
        resolve_match_date(date_text, F.col("season")).alias("match_date"),
    )


def normalize_matchup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = _all_merged(spark, source_dir)
    team, opp, venue = matchup(F.try_element_at(F.col("cells"), F.lit("team")),
                               F.try_element_at(F.col("cells"), F.lit("opp")))
    return merged.select(*RECORD_ID, team.alias("team"), opp.alias("opp"), venue.alias("venue"))


# Load building blocks --------------------------------------------------------------------

def _attached(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    roster_df = load.roster_of(roster_pages)
    records = load.merged_records(load.chosen_pages(profile_pages, roster_df))
    return attach(records, roster_df)


def attach_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attached(spark, source_dir).select(*RECORD_ID, "player", "pos")


_CONFORMED = ["attempt", "season_idx", "row_idx", "player_id", "season", "player", "pos",
              "match_date", "team", "opp", "venue", "score", "minutes", "fpts", "ghost_fpts",
              *[c for c in FACT_COLUMNS[FACT_COLUMNS.index("goals"):]]]


def conform_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(_attached(spark, source_dir)).select(*_CONFORMED)


def split_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return screen(conform(_attached(spark, source_dir))).select(*RECORD_ID, "reject_reason")


def assign_match_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    screened = screen(conform(_attached(spark, source_dir)))
    # Stored first: dealing rows by range reads them twice, and the pages would be parsed twice.
    accepted = materialize(screened.where(F.col("reject_reason").isNull()).select(*load.ID_ORDER), "accepted")
    return load.assign_match_ids(accepted).select("player_id", "season_idx", "row_idx", "id")


def load_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    roster_df = load.roster_of(roster_pages)
    screened = screen(conform(attach(
        load.merged_records(load.chosen_pages(profile_pages, roster_df)), roster_df)))
    return load.load_audit(screened, roster_df)


def reject_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    screened = screen(conform(_attached(spark, source_dir)))
    return screened.where(F.col("reject_reason").isNotNull()).groupBy("season", "reject_reason").agg(
        F.count(F.lit(1)).alias("n")
    )


# Loads ---------------------------------------------------------------------------------

def _outputs(spark: SparkSession, label: str) -> load.LoadOutputs:
    base = fresh_path(spark, label)
    return load.LoadOutputs(table=f"{base}/player_match", rejects=f"{base}/rejects",
                            audit=f"{base}/load_audit", work=f"{base}/_work")


def load_match_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    out = _outputs(spark, "load_match_history")
    load.run_load(spark, roster_pages, profile_pages, out)
    return read_fact_table(spark, out.table)


def load_letter_range(spark: SparkSession, source_dir: str, begin: str = "A",
                      end: str = "Z") -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    out = _outputs(spark, f"load_{begin}_{end}")
    load.run_load(spark, roster_pages, profile_pages, out, begin=begin, end=end)
    return read_fact_table(spark, out.table)


def load_letter_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_letter_range(spark, source_dir, "A", "Z")


def refresh_season(tables: Tables, roster_pages: DataFrame, profile_pages: DataFrame, work: str) -> None:
    """The first listed season of every roster player's capture takes the place of the greatest stored season.

    The batch is staged and screened under ``work`` before the tables change.
    Ids continue above the stored maximum, which is noted there first. A
    refresh that was stopped is run again with the same ``work``; once its
    batch is in the table, running it again changes nothing.
    """
    spark = tables.spark
    if tables.has_batch(MATCHES, work):
        return
    top = load.durable_step(spark, f"{work}/stored", lambda: stored_matches(tables).agg(
        F.max("id").alias("max_id"), F.max("season").alias("latest"))).first()
    out = load.LoadOutputs(table="", rejects=f"{work}/rejects", audit=f"{work}/load_audit", work=f"{work}/_work")
    batch = load.stage_load(spark, roster_pages, profile_pages, out, max_seasons=1, start_id=(top["max_id"] or 0) + 1)
    if top["latest"] is not None:
        tables.drop_parts(MATCHES, [part_name(top["latest"])])
    tables.append(MATCHES, batch, "season", work)


def refresh_current_season(spark: SparkSession, roster_pages: DataFrame,
                           profile_pages: DataFrame, table: str, work: str) -> None:
    """Refresh the stored table at ``table`` (see ``refresh_season``); only new rows are written."""
    tables = open_fact_table(spark, table)
    refresh_season(tables, roster_pages, profile_pages, work)
    tables.commit()


def refresh_current_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    table = stored_copy(spark, source_dir, "player_match")
    refresh_current_season(spark, roster_pages, profile_pages, table, fresh_path(spark, "refresh"))
    return read_fact_table(spark, table)


def refresh_and_readjust_job(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages, profile_pages = _pages(spark, source_dir)
    tables = open_fact_table(spark, stored_copy(spark, source_dir, "player_match"))
    refresh_season(tables, roster_pages, profile_pages, fresh_path(spark, "refresh"))
    readjust(tables)
    tables.commit()
    return read_fact_table(spark, tables.path)


def nested_history_records(dumps: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Screened records of each player's newest history dump."""
    newest = dumps.groupBy("player_id").agg(F.max(F.struct("fetched_at", "dump_id")).alias("n"))
    chosen = dumps.join(newest.select(F.col("n.dump_id").alias("dump_id")), "dump_id", "left_semi")
    flat = histories.flatten_game_logs(chosen, flag_unknown_keys=True)
    records = flat.select(
        "player_id", F.lit(None).cast("int").alias("attempt"), "season_idx", "season", "row_idx",
        "cells", F.lit(False).alias("short_row"), F.lit(False).alias("unpaired_row"),
        "page_unknown_key",
    )
    return screen(conform(attach(records, roster_df)))


def content_digest(rows: DataFrame) -> str:
    """A name for what the rows hold, whatever their order."""
    whole = F.xxhash64(*rows.columns)
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(whole), F.sum(F.shiftright(whole, 24))).first()
    return "-".join(map(str, found))


def load_nested_histories(spark: SparkSession, dumps: DataFrame, roster_pages: DataFrame,
                          table: str, rejects_path: str) -> None:
    """Append accepted records of saved histories to the stored table at ``table``.

    The table remembers the dumps: appending the same ones again adds nothing.
    """
    roster_df = load.roster_of(roster_pages)
    screened = nested_history_records(dumps, roster_df)
    staged = materialize(screened, "nested_staged")
    replace_snapshot(load.rejects(staged), rejects_path)
    max_id = read_fact_table(spark, table).agg(F.max("id")).first()[0] or 0
    batch = load.fact_rows(load.assign_match_ids(
        staged.where(F.col("reject_reason").isNull()), max_id + 1))
    append_matches(batch, table, content_digest(dumps))


def load_nested_histories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table = stored_copy(spark, source_dir, "player_match")
    load_nested_histories(spark, read_table(spark, source_dir, "history_dumps"),
                          read_table(spark, source_dir, "roster_pages"), table,
                          fresh_path(spark, "nested_rejects"))
    return read_fact_table(spark, table)


# Directory dimension ---------------------------------------------------------------------

DIMENSION = "player_dimension"
_DIMENSION_SCHEMA = ("player_id string, player string, pos string, letter string, first_seen timestamp, last_seen timestamp, "
                     "n_listings bigint, _newest struct<fetched_at timestamp, page_id bigint, row_idx int>")
_MERGED_PAGES = "merged_pages"


def update_player_dimension(spark: SparkSession, roster_pages: DataFrame, path: str) -> None:
    """Merge directory pages into the dimension stored at ``path``.

    The ids of merged pages are stored and committed with it, so pages may come
    in any order, and more than once, without being counted twice.
    """
    tables = Tables(spark, path)
    new = roster_pages.join(tables.read(_MERGED_PAGES, "page_id bigint"), "page_id", "left_anti")
    listed = pages.extract_roster(new).where(F.col("player_id").isNotNull())
    stored = tables.read(DIMENSION, _DIMENSION_SCHEMA)
    merged = roster.merge_dimension(stored.unionByName(roster.dimension_rows(listed)))
    tables.replace(DIMENSION, merged)
    tables.append(_MERGED_PAGES, new.select("page_id"))
    tables.commit()


def read_player_dimension(spark: SparkSession, path: str) -> DataFrame:
    return Tables(spark, path).read(DIMENSION, _DIMENSION_SCHEMA).drop("_newest")


def player_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = fresh_path(spark, DIMENSION)
    update_player_dimension(spark, read_table(spark, source_dir, "roster_pages"), path)
    return read_player_dimension(spark, path)


def position_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.position_changes(pages.extract_roster(read_table(spark, source_dir, "roster_pages")))


def roster_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    roster_pages = read_table(spark, source_dir, "roster_pages")
    return roster.roster_changes(pages.extract_roster(roster_pages), roster_pages)
