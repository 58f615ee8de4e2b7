"""Difficulty adjustment: season means, back-off baselines and adjusted points.

A match score is re-centred on the mean of the most specific group of
comparable matches that holds more than ``threshold`` rows:

=====  ============================  ==================
tier   group                         used when
=====  ============================  ==================
sq1    season, opp, pos, venue       n > threshold
sq2    season, opp, pos              n > threshold
sq3    season, opp                   n > threshold
sq4    opp, across all seasons       otherwise
=====  ============================  ==================

``adjusted = round2(value - group mean + season mean)`` for points and for
ghost points, with the same group for both.

Plan: the fact table is aggregated once, map-side combined, at the finest
grain (one "cell" per distinct situation). Every coarser tier and the season
means are sums over that small cell table, so no fact row is shuffled and a
dominant opponent causes no skew. The baselines are staged as a Parquet
table, measured and broadcast back to the fact rows in a second scan.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.scoring import round2_half_even
from pitchside.plans.joins import small_side
from pitchside.schema import FACT_COLUMNS, SITUATION_KEYS
from pitchside.session import ship_package
from pitchside.sources.tables import read_matches

DEFAULT_THRESHOLD = 50

# Tier name and the situation keys (by position in SITUATION_KEYS) it groups by.
TIERS = (
    ("sq1", (0, 1, 2, 3)),
    ("sq2", (0, 1, 2)),
    ("sq3", (0, 1)),
    ("sq4", (1,)),
)

_MEASURES = (("fpts", "fpts"), ("ghost_fpts", "ghost"))


CELL_SCHEMA = ("season string, opp string, pos string, venue string, n long, "
               "sum_fpts double, cnt_fpts long, sum_ghost double, cnt_ghost long")


def _mean(sum_col: Column, cnt_col: Column) -> Column:
    return F.when(cnt_col > 0, sum_col / cnt_col)


def situation_cells(matches: DataFrame) -> DataFrame:
    """Count, sums and non-null counts per distinct (season, opp, pos, venue)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for col, short in _MEASURES:
        aggs += [F.sum(col).alias(f"sum_{short}"), F.count(col).alias(f"cnt_{short}")]
    return matches.groupBy(*SITUATION_KEYS).agg(*aggs)


def season_averages(matches: DataFrame) -> DataFrame:
    """Mean points and ghost points per season (NULL season is a group)."""
    return matches.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("fpts").alias("avg_fpts"),
        F.avg("ghost_fpts").alias("avg_ghost_fpts"),
    )


def situation_stats(matches: DataFrame) -> DataFrame:
    """Count and means of every group at the four back-off grains.

    Columns outside a tier's grain are NULL. All four tiers are re-aggregations
    of the same cell table, whose shuffle Spark reuses.
    """
    cells = situation_cells(matches)
    parts = []
    for tier, idx in TIERS:
        keys = [SITUATION_KEYS[i] for i in idx]
        agg = cells.groupBy(*keys).agg(
            F.sum("n").alias("n"),
            *[F.sum(f"sum_{s}").alias(f"sum_{s}") for _, s in _MEASURES],
            *[F.sum(f"cnt_{s}").alias(f"cnt_{s}") for _, s in _MEASURES],
        )
        cols = [F.lit(tier).alias("tier")]
        for k in SITUATION_KEYS:
            cols.append(F.col(k) if k in keys else F.lit(None).cast("string").alias(k))
        cols += [
            F.col("n"),
            _mean(F.col("sum_fpts"), F.col("cnt_fpts")).alias("avg_fpts"),
            _mean(F.col("sum_ghost"), F.col("cnt_ghost")).alias("avg_ghost_fpts"),
        ]
        parts.append(agg.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tiered_cells(cells: DataFrame, group_keys: tuple[str, ...], threshold: int,
                  as_of_season: bool = False) -> DataFrame:
    """Attach the chosen tier, its size and means, and the season means, to each cell.

    ``group_keys`` name the four columns that decide group membership (the raw
    situation keys, or folded copies of them). With ``as_of_season`` a cell
    knows its own and earlier seasons only.
    """
    out = cells
    n_cols, fpts_cols, ghost_cols = [], [], []
    for tier, idx in TIERS:
        w = Window.partitionBy(*[group_keys[i] for i in idx])
        if as_of_season and 0 not in idx:
            w = w.orderBy(group_keys[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        out = (
            out.withColumn(f"{tier}_n", F.sum("n").over(w))
            .withColumn(
                f"{tier}_fpts",
                _mean(F.sum("sum_fpts").over(w), F.sum("cnt_fpts").over(w)),
            )
            .withColumn(
                f"{tier}_ghost",
                _mean(F.sum("sum_ghost").over(w), F.sum("cnt_ghost").over(w)),
            )
        )
        n_cols.append(F.col(f"{tier}_n"))
        fpts_cols.append(F.col(f"{tier}_fpts"))
        ghost_cols.append(F.col(f"{tier}_ghost"))

    season_w = Window.partitionBy(group_keys[0])
    out = out.withColumn(
        "season_avg_fpts", _mean(F.sum("sum_fpts").over(season_w), F.sum("cnt_fpts").over(season_w))
    ).withColumn(
        "season_avg_ghost_fpts",
        _mean(F.sum("sum_ghost").over(season_w), F.sum("cnt_ghost").over(season_w)),
    )

    def pick(values: list[Column]) -> Column:
        expr = values[-1]
        for i in range(len(TIERS) - 2, -1, -1):
            expr = F.when(n_cols[i] > F.lit(threshold), values[i]).otherwise(expr)
        return expr

    tier_names = [F.lit(t) for t, _ in TIERS]
    return out.select(
        *SITUATION_KEYS,
        pick(tier_names).alias("tier"),
        pick(n_cols).alias("group_n"),
        pick(fpts_cols).alias("group_avg_fpts"),
        pick(ghost_cols).alias("group_avg_ghost_fpts"),
        "season_avg_fpts",
        "season_avg_ghost_fpts",
    )


def tiered_cells(cells: DataFrame, threshold: int = DEFAULT_THRESHOLD, as_of_season: bool = False) -> DataFrame:
    """Baselines of every situation, from cells that may have been counted apart from each other.

    With ``as_of_season`` they are what was known when the situation's season ended.
    """
    return _tiered_cells(cells, SITUATION_KEYS, threshold, as_of_season)


def _fold_text(value: str | None) -> str | None:
    """Case-fold and drop combining marks from the canonical decomposition."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.casefold())
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Comparison key that ignores case and accents (a collation key)."""
    return values.map(_fold_text, na_action="ignore")


def baseline_cells(matches: DataFrame, threshold: int,
                   fold: Callable[[Column], Column] | None) -> DataFrame:
    """Every situation cell with its chosen tier, group size and means, and season means."""
    cells = situation_cells(matches)
    if fold is None:
        return _tiered_cells(cells, SITUATION_KEYS, threshold)
    ship_package(matches.sparkSession)
    folded = tuple(f"_k_{k}" for k in SITUATION_KEYS)
    # Only the distinct situations (a small table) pass through the fold.
    cells = cells.select("*", *[fold(F.col(k)).alias(f) for k, f in zip(SITUATION_KEYS, folded)])
    return _tiered_cells(cells, folded, threshold)


def situation_baselines(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Chosen tier, its size and means for each situation with season, opp and pos set."""
    base = baseline_cells(matches, threshold, None)
    return base.where(
        F.col("season").isNotNull() & F.col("opp").isNotNull() & F.col("pos").isNotNull()
    ).drop("season_avg_fpts", "season_avg_ghost_fpts")


def fully_keyed() -> Column:
    """True when season, opp, pos and venue are all set."""
    cond = F.lit(True)
    for k in SITUATION_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def _adjusted_rows(matches: DataFrame, threshold: int,
                   fold: Callable[[Column], Column] | None) -> DataFrame:
    """Fully keyed fact rows joined to their (measured, broadcast) baselines."""
    base = baseline_cells(matches, threshold, fold).where(fully_keyed())
    base = small_side(base)
    rows = matches.where(fully_keyed())
    joined = rows.join(base, on=list(SITUATION_KEYS), how="inner")
    return joined.withColumn(
        "new_adjusted_fpts",
        round2_half_even(F.col("fpts") - F.col("group_avg_fpts") + F.col("season_avg_fpts")),
    ).withColumn(
        "new_adjusted_ghost_fpts",
        round2_half_even(
            F.col("ghost_fpts") - F.col("group_avg_ghost_fpts") + F.col("season_avg_ghost_fpts")
        ),
    )


def adjusted_points(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    collated: bool = False) -> DataFrame:
    """Adjusted points and ghost points, with the tier used, of every fully keyed row.

    With ``collated=True`` the four keys compare ignoring case and accents.
    """
    rows = _adjusted_rows(matches.select("id", *SITUATION_KEYS, "fpts", "ghost_fpts"),
                          threshold, fold_key if collated else None)
    return rows.select(
        "id",
        "tier",
        F.col("new_adjusted_fpts").alias("adjusted_fpts"),
        F.col("new_adjusted_ghost_fpts").alias("adjusted_ghost_fpts"),
    )


def _fresh_values() -> dict[str, Column]:
    """Adjusted columns of rows joined to their baselines; rows missing a key keep their stored values."""
    fresh = {
        "adjusted_fpts": F.col("fpts") - F.col("group_avg_fpts") + F.col("season_avg_fpts"),
        "adjusted_ghost_fpts": F.col("ghost_fpts") - F.col("group_avg_ghost_fpts") + F.col("season_avg_ghost_fpts"),
    }
    return {name: F.when(fully_keyed(), round2_half_even(value)).otherwise(F.col(name)) for name, value in fresh.items()}


def changed_by_adjustment(matches: DataFrame, base: DataFrame) -> DataFrame:
    """Rows whose stored adjusted values differ from those that the baselines ``base`` give."""
    same = F.lit(True)
    for name, value in _fresh_values().items():
        same = same & value.eqNullSafe(F.col(name))
    return matches.join(base, on=list(SITUATION_KEYS), how="left").where(~same)


def adjust_table(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD, base: DataFrame | None = None) -> DataFrame:
    """The whole fact table with freshly adjusted columns.

    Rows missing a situation key find no baseline in the (broadcast) left join
    and keep their stored adjusted values; every other column is unchanged.
    Always computed over all seasons, because the opponent-wide tier spans
    them. One scan of the fact rows besides the one that builds the baselines,
    which ``base`` may pass in if ``matches`` are only some of the rows.
    """
    if base is None:
        base = small_side(baseline_cells(matches, threshold, None).where(fully_keyed()))
    joined = matches.join(base, on=list(SITUATION_KEYS), how="left")
    fresh = _fresh_values()
    return joined.select(*[fresh[c].alias(c) if c in fresh else F.col(c) for c in FACT_COLUMNS])


def tier_usage_report(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Situations and fact rows served by each tier, per season.

    Computed from the cell table alone: each fully keyed cell is one situation
    and carries its row count.
    """
    base = baseline_cells(matches, threshold, None).where(fully_keyed())
    cells = situation_cells(matches).where(fully_keyed())
    joined = base.join(cells.select(*SITUATION_KEYS, "n"), on=list(SITUATION_KEYS))
    return joined.groupBy("season", "tier").agg(
        F.count(F.lit(1)).alias("n_situations"), F.sum("n").alias("n_rows")
    )


# Jobs over a data folder -------------------------------------------------------

def season_averages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_averages(read_matches(spark, source_dir))


def situation_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return situation_stats(read_matches(spark, source_dir))


def situation_baselines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return situation_baselines(read_matches(spark, source_dir))


def adjusted_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return adjusted_points(read_matches(spark, source_dir))


def adjusted_points_collated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return adjusted_points(read_matches(spark, source_dir), collated=True)


def tier_usage_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tier_usage_report(read_matches(spark, source_dir))
