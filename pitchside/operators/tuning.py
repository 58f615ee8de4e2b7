"""How large must a group of comparable matches be before its mean predicts points well?

The difficulty adjustment takes the most specific group that holds more than a
threshold of rows. Here each match is predicted by that rule from the matches
of all other players, for several thresholds, and the errors are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.adjust import TIERS, fully_keyed
from pitchside.plans.joins import small_side
from pitchside.schema import SITUATION_KEYS
from pitchside.session import materialize
from pitchside.sources.tables import read_matches

DEFAULT_THRESHOLDS = (0, 10, 25, 50, 100, 200)
_SUMS = ("n", "total", "scored")


def _group_sums(cells: DataFrame, within: tuple[str, ...], label: str) -> DataFrame:
    """Add the sums of every tier's group, among cells that agree on ``within``, as ``<label>_<tier>``."""
    groups = []
    for tier, places in TIERS:
        group = Window.partitionBy(*within, *[SITUATION_KEYS[k] for k in places])
        groups.append(F.struct(*[F.sum(name).over(group).alias(name) for name in _SUMS]).alias(f"{label}_{tier}"))
    return cells.select("*", *groups)


def _prediction(threshold: int) -> Column:
    """Mean points of other players in the group that the threshold chooses; null if nobody scored there."""
    chosen = None
    for tier, _ in reversed(TIERS):
        n, total, scored = (F.col(f"all_{tier}.{name}") - F.col(f"own_{tier}.{name}") for name in _SUMS)
        mean = F.when(scored > 0, total / scored)
        chosen = mean if chosen is None else F.when(n > threshold, mean).otherwise(chosen)
    return chosen


def threshold_errors(matches: DataFrame, thresholds: tuple[int, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    """``season, threshold, n_matches, rmse``: how well each threshold predicts the matches of a season.

    Matches without points, season, opponent, position or venue aren't
    predicted, nor are those that some threshold can't predict, so that all
    thresholds of a season are judged on the same matches.

    A player's matches of one situation share their prediction. They are
    reduced to counts, sums and squared deviations once; everything after that
    works on situations, and no match is joined to others.
    """
    played = materialize(matches.groupBy("player_id", *SITUATION_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fpts"), F.lit(0.0)).alias("total"), F.count("fpts").alias("scored"),
        F.avg("fpts").alias("mean"), (F.var_pop("fpts") * F.count("fpts")).alias("spread")), "situations")
    everyone = _group_sums(played.groupBy(*SITUATION_KEYS).agg(*[F.sum(name).alias(name) for name in _SUMS]), (), "all")
    everyone = small_side(everyone.where(fully_keyed()).drop(*_SUMS))
    # Partitioned by player once; every window below finds its rows together.
    own = _group_sums(played.repartition("player_id"), ("player_id",), "own").where(fully_keyed() & (F.col("scored") > 0))
    predicted = own.join(everyone, list(SITUATION_KEYS)).select(
        "season", "scored", "mean", "spread",
        F.array(*[F.struct(F.lit(t).alias("threshold"), _prediction(t).alias("predicted")) for t in thresholds]).alias("tries"))
    complete = predicted.where(F.forall("tries", lambda one: one["predicted"].isNotNull()))
    return complete.select("season", "scored", "mean", "spread", F.inline("tries")).groupBy("season", "threshold").agg(
        F.sum("scored").alias("n_matches"),
        F.sqrt(F.sum(F.col("spread") + F.col("scored") * F.pow(F.col("mean") - F.col("predicted"), 2)) / F.sum("scored")).alias("rmse"))


def threshold_errors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return threshold_errors(read_matches(spark, source_dir))
