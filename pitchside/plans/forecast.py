"""Forecast of each player's points over all remaining fixtures, with a low and a high outcome."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.adjust import DEFAULT_THRESHOLD
from pitchside.operators.reports import keyed_baselines, latest_season, with_fresh_adjustment
from pitchside.plans.snapshots import outlook_by_position, schedule_rows_of
from pitchside.session import ship_package
from pitchside.sources.tables import read_matches

# With so many simulated totals, each quantile is within 0.02 in probability but for one player in 10^10.
_TOTALS = 30_000
_LEVELS = (0.1, 0.5, 0.9)


def simulated_quantiles(seed: int, values: np.ndarray, counts: np.ndarray, draws: int) -> np.ndarray:
    """Quantiles of the sum of ``draws`` independent values, each as likely as its count says."""
    random = np.random.default_rng(seed)
    upto = np.cumsum(counts)
    totals = np.zeros(_TOTALS)
    for _ in range(draws):
        totals += values[np.searchsorted(upto, random.integers(0, upto[-1], _TOTALS), "right")]
    return np.quantile(totals, _LEVELS, method="inverted_cdf")


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in ("p10", "p50", "p90")]))
def _outcomes(player: pd.Series, values: pd.Series, counts: pd.Series, draws: pd.Series) -> pd.DataFrame:
    found = [simulated_quantiles(zlib.crc32(name.encode()), np.asarray(v, float), np.asarray(n), int(k))
             for name, v, n, k in zip(player, values, counts, draws)]
    return pd.DataFrame(np.reshape(found, (-1, len(_LEVELS))), columns=["p10", "p50", "p90"])


def season_total_forecast(schedule_rows: DataFrame, matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``player_id, n_fixtures, mean_total, p10, p50, p90`` of every player with a fixture to come.

    In each fixture a player scores what is expected there, moved by how far one
    of the player's matches of the latest season, picked at random, was from
    their mean. The mean of the total is exact. Its quantiles are simulated, from
    a seed that depends on the player only, so runs agree.

    A fixture repeated in a feed is one match. Equal scores of a player are
    counted before they are gathered, so stored copies don't make a row longer.
    """
    ship_package(matches.sparkSession)
    base = keyed_baselines(matches, threshold)
    outlook = outlook_by_position(schedule_rows, matches, threshold, base).drop("pos").where("expected_fpts is not null")
    totals = outlook.distinct().groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_fixtures"), F.sum("expected_fpts").alias("mean_total"))
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    scores = with_fresh_adjustment(matches, threshold, base).join(latest, "season", "left_semi").where(
        "fresh_adjusted_fpts is not null").groupBy("player_id", F.col("fresh_adjusted_fpts").alias("score")).agg(
        F.count(F.lit(1)).alias("n"))
    forms = scores.groupBy("player_id").agg(
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("form"), F.sort_array(F.collect_list(F.struct("score", "n"))).alias("scores"))
    # A few bytes a player, but much work: spread over all partitions, however small they are.
    partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    players = totals.join(forms, "player_id").repartition(partitions, "player_id")
    drawn = players.withColumn("drawn", _outcomes("player_id", "scores.score", "scores.n", "n_fixtures"))
    fixed = F.col("mean_total") - F.col("n_fixtures") * F.col("form")
    return drawn.select("player_id", "n_fixtures", "mean_total", *[(fixed + F.col(f"drawn.{p}")).alias(p) for p in ("p10", "p50", "p90")])


def season_total_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_total_forecast(schedule_rows_of(spark, source_dir), read_matches(spark, source_dir))
