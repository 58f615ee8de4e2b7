"""Approximate summaries and a repeatable stratified sample of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.joins import small_side
from pitchside.sources.tables import read_matches

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
# Rank error of the quantile sketch is n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
SAMPLE_BUCKETS = 1 << 16


def approx_points_quantiles(matches: DataFrame) -> DataFrame:
    """Points quantiles per season and position from a mergeable sketch (no sort)."""
    rows = matches.where(F.col("season").isNotNull() & F.col("pos").isNotNull()
                         & F.col("fpts").isNotNull())
    agg = rows.groupBy("season", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fpts", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"q{int(round(p * 100))}" for p in QUANTILES]
    return agg.select("season", "pos", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_players(matches: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season."""
    return matches.groupBy("season").agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).alias("approx_players")
    )


def approx_top_opponents(matches: DataFrame, share: float = 0.05) -> DataFrame:
    """Opponents faced in at least ``share`` of all matches that name one.

    Counts are map-side combined per opponent, so even an opponent holding most
    rows costs one partial count per task; the reported counts are exact,
    which meets any approximation bound.
    """
    rows = matches.where(F.col("opp").isNotNull())
    counts = rows.groupBy("opp").agg(F.count(F.lit(1)).alias("approx_rows"))
    # The total is a sum over the per-opponent table (one row per opponent).
    total = F.sum("approx_rows").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(
        F.col("approx_rows") >= F.lit(share) * F.col("_n")).select("opp", "approx_rows")


def stratified_sample(matches: DataFrame, fraction: float = 0.1, seed: int = 42,
                      strata: tuple[str, ...] = ("season", "pos")) -> DataFrame:
    """About ``fraction`` of the rows of every stratum, the same for the same seed.

    Each row gets a uniform pseudo-random key from a hash of (seed, id). Exact
    per-stratum counts of keys in 2^16 buckets give, per stratum, the bucket
    where the running count reaches ``fraction`` of the stratum. Rows keyed
    below it are kept, and as many of its own, by their keys, as are missing. Every row of a stratum has the same chance, and the
    result depends only on the seed and the data, not on partitioning.
    """
    positive = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    key = positive.cast("double") / F.lit(float(1 << 63))
    keyed = matches.withColumn("_bucket", F.floor(key * F.lit(SAMPLE_BUCKETS)).cast("int"))
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*strata).orderBy("_bucket")
    running = counts.withColumn("_before", F.sum("_c").over(w) - F.col("_c")).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*strata)))
    wanted = F.ceil(F.lit(fraction) * F.col("_n"))
    last = running.where(F.col("_before") < wanted).groupBy(*strata).agg(
        F.max(F.struct("_bucket", (wanted - F.col("_before")).alias("missing"))).alias("_last"))
    cuts = small_side(last.select(*[F.col(s).alias(f"_of_{s}") for s in strata], "_last"))
    cond = [keyed[s].eqNullSafe(cuts[f"_of_{s}"]) for s in strata]
    joined = keyed.join(cuts, on=cond, how="inner")
    below = joined.where(F.col("_bucket") < F.col("_last._bucket"))
    # One bucket of each stratum is ordered, a 65,536th of the rows.
    order = Window.partitionBy(*strata).orderBy(positive, "id")
    edge = joined.where(F.col("_bucket") == F.col("_last._bucket")).withColumn("_place", F.row_number().over(order))
    edge = edge.where(F.col("_place") <= F.col("_last.missing"))
    return below.select(*matches.columns).union(edge.select(*matches.columns))


def approx_points_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_points_quantiles(read_matches(spark, source_dir))


def approx_distinct_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_players(read_matches(spark, source_dir))


def approx_top_opponents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_opponents(read_matches(spark, source_dir))


def stratified_match_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_sample(read_matches(spark, source_dir))
