"""Models over the fact table: opponent strength, playing styles, next-match points, positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.reports import latest_season, latest_season_value
from pitchside.plans.joins import small_side
from pitchside.schema import COUNTER_COLUMNS
from pitchside.session import materialize, ship_package
from pitchside.sources.tables import read_matches


def _latest_rows(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = F.broadcast(latest_season(matches).where(F.col("season").isNotNull()))
    return matches.join(latest, on="season", how="left_semi"), latest


# Opponent strength -----------------------------------------------------------------------

def _player_blocks(index: dict, lam: float):
    """mapInPandas body: per partition, sum each player's c cᵀ/(n+λ) and c·S/(n+λ)."""
    m = len(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((m, m))
        rhs = np.zeros(m)
        for batch in batches:
            for cells in batch["cells"]:
                c = np.zeros(m)
                n_i = 0.0
                s_i = 0.0
                for cell in cells:
                    n, s = float(cell["n"]), float(cell["s"])
                    c[0] += n
                    c[index[("o", cell["opp"])]] += n
                    c[index[("h", cell["venue"])]] += n
                    n_i += n
                    s_i += s
                gram += np.outer(c, c) / (n_i + lam)
                rhs += c * s_i / (n_i + lam)
        yield pd.DataFrame({"gram": [gram.ravel().tolist()], "rhs": [rhs.tolist()]})

    return run


def opponent_strength_ratings(matches: DataFrame, lam: float = 1.0) -> DataFrame:
    """Opponent effects of the ridge model fpts ~ μ + player + opponent + venue (latest season).

    The minimiser is found exactly. Rows are reduced to (player, opp, venue)
    cells; the player effects, whose normal block is diagonal, are eliminated
    in closed form, leaving a system the size of opponents plus venues. Its
    matrix is summed per partition (mapInPandas) and per opponent-venue
    (groupBy), then solved on the driver.
    """
    spark = matches.sparkSession
    ship_package(spark)
    rows, _ = _latest_rows(matches)
    rows = rows.where(F.col("player_id").isNotNull() & F.col("opp").isNotNull()
                      & F.col("venue").isNotNull() & F.col("fpts").isNotNull())
    cells = rows.groupBy("player_id", "opp", "venue").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("fpts").alias("s"))
    small = cells.groupBy("opp", "venue").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()
    opps = sorted({r.opp for r in small})
    venues = sorted({r.venue for r in small})
    if not opps:
        return spark.createDataFrame([], "opp string, strength double")
    index = {("mu", None): 0}
    for o in opps:
        index[("o", o)] = len(index)
    for h in venues:
        index[("h", h)] = len(index)
    m = len(index)
    a = np.zeros((m, m))
    b = np.zeros(m)
    for r in small:
        x = np.zeros(m)
        x[0] = 1.0
        x[index[("o", r.opp)]] = 1.0
        x[index[("h", r.venue)]] = 1.0
        a += r.n * np.outer(x, x)
        b += r.s * x
    a += lam * np.diag([0.0] + [1.0] * (m - 1))
    per_player = cells.groupBy("player_id").agg(
        F.collect_list(F.struct("opp", "venue", "n", "s")).alias("cells"))
    partial_schema = "gram array<double>, rhs array<double>"
    partials = per_player.select("cells").mapInPandas(_player_blocks(index, lam), partial_schema)
    gram_sum = partials.select(F.posexplode("gram").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    rhs_sum = partials.select(F.posexplode("rhs").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    g = np.zeros(m * m)
    for r in gram_sum.collect():
        g[r.i] = r.v
    rv = np.zeros(m)
    for r in rhs_sum.collect():
        rv[r.i] = r.v
    theta = np.linalg.solve(a - g.reshape(m, m), b - rv)
    out = [(o, float(theta[index[("o", o)]])) for o in opps]
    return spark.createDataFrame(out, "opp string, strength double")


# Playing styles ----------------------------------------------------------------------------

STYLE_FEATURES = ("sot", "kp", "tkw", "interceptions", "clr", "aer", "dis")


def _per90_features(rows: DataFrame, features, group: list[str]) -> DataFrame:
    agg = rows.groupBy(*group).agg(
        F.sum("minutes").alias("minutes"), *[F.sum(c).alias(f"_sum_{c}") for c in features])
    return agg.select(*group, "minutes", *[
        (F.lit(90.0) * F.coalesce(F.col(f"_sum_{c}"), F.lit(0)) / F.col("minutes")).alias(c)
        for c in features])


def player_style_clusters(matches: DataFrame, k: int = 8, seed: int = 7,
                          min_minutes: int = 900) -> DataFrame:
    """Playing styles from standardised per-90 statistics, as a stable k-means assignment.

    There are ``k`` clusters, or as many as there are different players' figures.
    MLlib's k-means gives the starting centroids; steps then move them to the
    mean of their players until they stay, so every player sits in the nearest
    cluster (of equal ones the lower number) and none is empty.
    """
    rows, _ = _latest_rows(matches)
    feats = _per90_features(rows.where(F.col("player_id").isNotNull()), STYLE_FEATURES, ["player_id"])
    feats = materialize(feats.where(F.col("minutes") >= min_minutes))
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in STYLE_FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in STYLE_FEATURES],
                      *[F.count_distinct(c).alias(f"n_{c}") for c in STYLE_FEATURES]).first()

    def standardised(c: str) -> Column:
        if stats[f"n_{c}"] < 2:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(c)

    players = feats.select("player_id", *[standardised(c) for c in STYLE_FEATURES])
    points = materialize(players.groupBy(*STYLE_FEATURES).agg(F.count(F.lit(1)).alias("n")))
    k = min(k, points.count())
    if k == 0:
        return players.select("player_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vectors = VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="features").transform(points)
    # MLlib may find fewer centres; the missing ones start out empty and are placed below.
    centres = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, weightCol="n").fit(vectors).clusterCenters() if k > 1 else []
    centres = [list(map(float, c)) for c in centres]
    while True:
        found = {} if not centres else {r["cluster"]: [r[c] for c in STYLE_FEATURES] for r in _nearest_centre(
            points, centres).groupBy("cluster").agg(
            *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in STYLE_FEATURES]).collect()}
        moved = [found[j] for j in sorted(found)]
        if len(moved) < k:
            # The figures farthest from every centre become centres: this always lowers the distances.
            far = _nearest_centre(points, moved) if moved else points.withColumn("distance", F.lit(0.0))
            moved += [[r[c] for c in STYLE_FEATURES] for r in
                      far.orderBy(F.desc("distance"), *STYLE_FEATURES).limit(k - len(moved)).collect()]
        elif np.abs(np.array(moved) - np.array(centres)).max() <= 1e-12:
            return _nearest_centre(players, moved).select("player_id", "cluster", "distance")
        centres = moved


def _nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Adds ``cluster`` and ``distance`` of the nearest centre, of equal ones the first."""
    distances = [F.sqrt(sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(STYLE_FEATURES, centre))) for centre in centres]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(distances)]))
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.j").alias("cluster"), F.col("_best.d").alias("distance"))


# Next-match points ---------------------------------------------------------------------------

def _split_by_latest(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scored rows of earlier seasons (training) and of the latest season (targets).

    The latest season is fetched as a value, so both filters are plain
    comparisons that reach the Parquet scan.
    """
    season = latest_season_value(matches)
    scored = matches.where(F.col("fpts").isNotNull())
    return (scored.where(F.col("season") < F.lit(season)),
            scored.where(F.col("season") == F.lit(season)))


def next_match_points_model(matches: DataFrame, shrink: float = 5.0) -> DataFrame:
    """Predict each latest-season score from earlier seasons only.

    Prediction = the player's earlier median points, shrunk toward the
    position's median by ``shrink`` pseudo-matches, plus the median residual of
    earlier matches against the same opponent at the same venue for that
    position. Medians (not means) because the error measure is absolute.
    """
    train, target = _split_by_latest(matches)
    overall_med = train.agg(F.percentile_approx("fpts", 0.5, 10000)).first()[0]
    by_pos = train.groupBy("pos").agg(F.percentile_approx("fpts", 0.5, 10000).alias("pos_med"))
    by_player = train.groupBy("player_id").agg(
        F.percentile_approx("fpts", 0.5, 10000).alias("player_med"),
        F.count(F.lit(1)).alias("player_n"))
    base = train.join(by_player, "player_id").select(
        "pos", "opp", "venue", (F.col("fpts") - F.col("player_med")).alias("resid"))
    by_situation = base.groupBy("pos", "opp", "venue").agg(
        F.percentile_approx("resid", 0.5, 10000).alias("sit_resid"),
        F.count(F.lit(1)).alias("sit_n"))
    pred = (
        target.select("id", "player_id", "pos", "opp", "venue")
        .join(by_player, "player_id", "left")
        .join(small_side(by_pos), ["pos"], "left")
        .join(small_side(by_situation), ["pos", "opp", "venue"], "left")
    )
    prior = F.coalesce(F.col("pos_med"), F.lit(overall_med).cast("double"))
    n = F.coalesce(F.col("player_n"), F.lit(0)).cast("double")
    level = (F.coalesce(F.col("player_med"), prior) * n + prior * F.lit(shrink)) / (n + F.lit(shrink))
    sit_weight = F.coalesce(F.col("sit_n"), F.lit(0)) / (F.coalesce(F.col("sit_n"), F.lit(0)) + F.lit(20.0))
    adjust = F.coalesce(F.col("sit_resid"), F.lit(0.0)) * sit_weight
    return pred.select("id", (level + adjust).alias("predicted_fpts"))


def player_history_baseline(matches: DataFrame) -> DataFrame:
    """The baseline prediction: a player's mean in earlier seasons (overall mean if none)."""
    train, target = _split_by_latest(matches)
    means = train.groupBy("player_id").agg(F.avg("fpts").alias("m"))
    overall = train.agg(F.avg("fpts")).first()[0]
    return target.join(means, "player_id", "left").select(
        "id", "fpts", F.coalesce(F.col("m"), F.lit(overall).cast("double")).alias("baseline_fpts"))


# Position classifier ------------------------------------------------------------------------

POSITIONS = ("D", "M", "F")


def position_examples(matches: DataFrame) -> DataFrame:
    """(player, season) groups with one outfield position in all rows, with per-90 features."""
    rows = matches.where(F.col("season").isNotNull() & F.col("player_id").isNotNull())
    groups = rows.groupBy("player_id", "season").agg(
        F.min("pos").alias("pos_min"), F.max("pos").alias("pos_max"),
        F.count_if(F.col("pos").isNull()).alias("_nulls"),
        F.sum("minutes").alias("minutes"),
        *[F.sum(c).alias(f"_sum_{c}") for c in COUNTER_COLUMNS])
    clean = groups.where((F.col("pos_min") == F.col("pos_max")) & (F.col("_nulls") == 0)
                         & F.col("pos_min").isin(*POSITIONS))
    # Without minutes there is no rate; such players are judged as having done nothing.
    rate = F.when(F.col("minutes") > 0, F.lit(90.0) / F.col("minutes")).otherwise(0.0)
    return clean.select(
        "player_id", "season", F.col("pos_min").alias("pos"),
        *[(rate * F.coalesce(F.col(f"_sum_{c}"), F.lit(0))).alias(c) for c in COUNTER_COLUMNS])


def position_classifier(matches: DataFrame) -> DataFrame:
    """Infer positions of the latest season's players from earlier seasons' statistics.

    Multinomial logistic regression (MLlib) on standardised per-90 counters.
    """
    examples = position_examples(matches)
    season = latest_season_value(matches)
    train = examples.where(F.col("season") < F.lit(season))
    test = examples.where(F.col("season") == F.lit(season))
    if season is None or train.select("pos").distinct().count() < 2:
        # Nothing to learn from: no earlier season, or a single position in it.
        fallback = train.groupBy("pos").count().orderBy(F.desc("count"), "pos").first()
        guess = fallback["pos"] if fallback else None
        return test.select("player_id", F.lit(guess).cast("string").alias("predicted_pos"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="pos", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=list(COUNTER_COLUMNS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", maxIter=200, regParam=0.001),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    scored = model.stages[-1].transform(model.stages[2].transform(model.stages[1].transform(test)))
    mapping = F.array(*[F.lit(x) for x in labels])
    return scored.select("player_id", mapping[F.col("prediction").cast("int")].alias("predicted_pos"))


# Jobs over a data folder -----------------------------------------------------------------------

def opponent_strength_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return opponent_strength_ratings(read_matches(spark, source_dir))


def player_style_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_style_clusters(read_matches(spark, source_dir))


def next_match_points_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_match_points_model(read_matches(spark, source_dir))


def position_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_classifier(read_matches(spark, source_dir))
