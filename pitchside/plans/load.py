"""Loading match history: stored pages become the typed fact table.

Flow (every arrow is a DataFrame transformation; only parsing runs Python)::

    roster_pages  -> letter range -> parse listings -> linked outfielders -> newest per player
    profile_pages -> metadata -> first complete attempt -> newest page per season and panel
                  -> pages of roster players only -> parse game logs -> merge panels
                  -> attach roster -> conform -> screen -> ids -> fact table, rejects, audit

The screened records are written once to a staging folder and every output is
derived from that copy. Each step records its completion durably (Spark's
``_SUCCESS`` marker of its folder), so a restarted load skips finished steps,
overwrites partial ones and produces the same ids.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.captures import (
    RECORD_KEYS,
    first_complete_capture,
    merge_game_logs,
    newest_pages,
    page_metadata,
)
from pitchside.operators.conform import attach_players, conform_matches, screen
from pitchside.operators.roster import filter_letter_range, load_roster
from pitchside.operators.sequence import with_positions
from pitchside.plans.joins import small_side
from pitchside.schema import FACT_COLUMNS
from pitchside.sinks.fact_table import replace_fact_table
from pitchside.sources.pages import distinct_spread, extract_roster, page_fragments, parse_fragments, parse_tasks

ID_ORDER = ["player_id", "season_idx", "row_idx"]


def roster_of(roster_pages: DataFrame, begin: str = "A", end: str = "Z") -> DataFrame:
    """The load roster: newest linked non-goalkeeper listing per player id."""
    return load_roster(extract_roster(filter_letter_range(roster_pages, begin, end)))


PAGE_COLUMNS = ["capture_id", "player_id", "attempt", "panel", "season_idx", "season", "html"]


def fragments_of(profile_pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Game-log fragments of the pages whose capture id is in ``captures``.

    Pages are cut to their fragment before the semi-join, so if the capture
    list is too large to broadcast, the shuffle moves fragments, not pages.
    """
    fragments = page_fragments(profile_pages.select(*PAGE_COLUMNS))
    return fragments.join(small_side(captures.select("capture_id")), on="capture_id", how="left_semi")


def chosen_pages(profile_pages: DataFrame, roster: DataFrame,
                 max_seasons: int | None = None) -> DataFrame:
    """Fragments to parse: newest capture per season and panel of each roster player's
    first complete attempt (optionally only its first ``max_seasons`` seasons)."""
    meta = page_metadata(profile_pages)
    attempts = first_complete_capture(meta).join(roster.select("player_id"), "player_id", "left_semi")
    wanted = newest_pages(meta).join(attempts.select("player_id", "attempt"),
                                     on=["player_id", "attempt"], how="inner")
    if max_seasons:
        wanted = wanted.where(F.col("season_idx") < F.lit(max_seasons))
    return fragments_of(profile_pages, wanted)


def merged_records(fragments: DataFrame) -> DataFrame:
    """Fantasy-panel records of the given fragments with games-panel minutes and shots.

    Stored copies are dropped (combined map-side) before the fragments are
    spread for parsing, so no Python runs twice for one capture. Records are
    dealt over more tasks the more pages there are, and sorted only where they are merged.
    """
    tasks = parse_tasks(fragments)
    records = parse_fragments(distinct_spread(fragments, tasks))
    return merge_game_logs(records.repartition(tasks, *RECORD_KEYS))


def screened_records(roster_pages: DataFrame, profile_pages: DataFrame, begin: str = "A",
                     end: str = "Z", max_seasons: int | None = None) -> DataFrame:
    """Every record a load considers, conformed, with its reject reason (NULL if accepted)."""
    roster = roster_of(roster_pages, begin, end)
    records = merged_records(chosen_pages(profile_pages, roster, max_seasons))
    return screen(conform_matches(attach_players(records, roster)))


def assign_match_ids(accepted: DataFrame, start: int = 1) -> DataFrame:
    """Ids rising in load order (player id, season index, row index), from ``start``."""
    positioned = with_positions(accepted, ID_ORDER, "_pos")
    return positioned.withColumn("id", (F.col("_pos") + F.lit(start)).cast("bigint")).drop("_pos")


def fact_rows(with_ids: DataFrame) -> DataFrame:
    """Accepted records in stored fact-table shape; adjusted columns are NULL."""
    cols = []
    for c in FACT_COLUMNS:
        if c in ("adjusted_fpts", "adjusted_ghost_fpts"):
            cols.append(F.lit(None).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return with_ids.select(*cols)


def rejects(screened: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with their reason and raw cells."""
    return screened.where(F.col("reject_reason").isNotNull()).select(
        "player_id", "attempt", "season_idx", "row_idx", "season", "reject_reason", "cells"
    )


def load_audit(screened: DataFrame, roster: DataFrame) -> DataFrame:
    """Loaded out of total records per roster player and season; players without records get
    one row with NULL season and zero counts."""
    counts = screened.groupBy("player_id", "season_idx", "season").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("n_loaded"),
        F.count(F.lit(1)).alias("n_total"),
    )
    out = roster.select("player_id", "player").join(counts, on="player_id", how="left")
    return out.select(
        "player_id", "player", "season_idx", "season",
        F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
        F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
    )


# Durable steps -------------------------------------------------------------------------

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest attempt folder under ``folder`` whose Spark write committed, if any."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("attempt-") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    return f"{folder}/{max(done)}" if done else None


def step_done(spark: SparkSession, folder: str) -> bool:
    return committed_attempt(spark, folder) is not None


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """The committed output of a load step (rejects, audit, staged records)."""
    done = committed_attempt(spark, folder)
    if done is None:
        raise FileNotFoundError(f"no committed output under {folder}")
    return spark.read.parquet(done)


def durable_step(spark: SparkSession, folder: str, build) -> DataFrame:
    """Read a finished step's output, or build it into a new attempt folder.

    Each attempt writes to its own folder and counts only once Spark's commit
    marker is there, so a partial write from an interrupted run is simply
    never read; nothing is deleted.
    """
    done = committed_attempt(spark, folder)
    if done is None:
        done = f"{folder}/attempt-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(done)
    return spark.read.parquet(done)


@dataclass(frozen=True)
class LoadOutputs:
    """Where a load writes: the fact table, its rejects and audit, and its staging area."""

    table: str
    rejects: str
    audit: str
    work: str


def stage_load(spark: SparkSession, roster_pages: DataFrame, profile_pages: DataFrame, out: LoadOutputs,
               begin: str = "A", end: str = "Z", max_seasons: int | None = None, start_id: int = 1) -> DataFrame:
    """Screen a batch and write its rejects and audit; returns the accepted rows with ids, for the table.

    The table isn't touched, so a batch that fails leaves it as it was. Steps
    that an earlier attempt finished are read, not repeated.
    """
    roster = durable_step(spark, f"{out.work}/roster",
                          lambda: roster_of(roster_pages, begin, end))
    screened = durable_step(
        spark, f"{out.work}/screened",
        lambda: screen(conform_matches(attach_players(
            merged_records(chosen_pages(profile_pages, roster, max_seasons)), roster,
            roster_stored=True))),
    )
    accepted = durable_step(
        spark, f"{out.work}/accepted",
        lambda: fact_rows(assign_match_ids(
            screened.where(F.col("reject_reason").isNull()), start_id)),
    )
    durable_step(spark, out.rejects, lambda: rejects(screened))
    durable_step(spark, out.audit, lambda: load_audit(screened, roster))
    return accepted


def run_load(spark: SparkSession, roster_pages: DataFrame, profile_pages: DataFrame,
             out: LoadOutputs, begin: str = "A", end: str = "Z") -> DataFrame:
    """Full reload: the table becomes exactly the accepted rows, which are returned. A finished load isn't done again."""
    accepted = stage_load(spark, roster_pages, profile_pages, out, begin, end)
    marker = f"{out.work}/table_written"
    if not step_done(spark, marker):
        replace_fact_table(accepted, out.table)
        spark.createDataFrame([(out.table,)], "table string").write.json(
            f"{marker}/attempt-{uuid.uuid4().hex[:8]}")
    return accepted
