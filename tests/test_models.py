"""Models checked against exact solutions or held-out accuracy on the stored tables."""

import numpy as np
from pyspark.sql import functions as F

from pitchside.operators import models
from pitchside.sources.tables import read_matches


def test_opponent_strength_equals_dense_ridge_solution(spark, sf001):
    matches = read_matches(spark, sf001)
    got = {r.opp: r.strength for r in models.opponent_strength_ratings(matches).collect()}
    pdf = matches.toPandas()
    season = pdf.season.dropna().max()
    rows = pdf[(pdf.season == season) & pdf.player_id.notna() & pdf.opp.notna()
               & pdf.venue.notna() & pdf.fpts.notna()]
    players, opps, venues = (sorted(rows[c].unique()) for c in ("player_id", "opp", "venue"))
    n = 1 + len(players) + len(opps) + len(venues)
    x = np.zeros((len(rows), n))
    x[:, 0] = 1.0
    for i, (p, o, h) in enumerate(zip(rows.player_id, rows.opp, rows.venue)):
        x[i, 1 + players.index(p)] = 1.0
        x[i, 1 + len(players) + opps.index(o)] = 1.0
        x[i, 1 + len(players) + len(opps) + venues.index(h)] = 1.0
    penalty = np.eye(n)
    penalty[0, 0] = 0.0
    theta = np.linalg.solve(x.T @ x + penalty, x.T @ rows.fpts.to_numpy())
    assert set(got) == set(opps)
    for j, o in enumerate(opps):
        assert abs(got[o] - theta[1 + len(players) + j]) < 1e-6


def test_style_clusters_are_a_stable_assignment(spark, sf001):
    matches = read_matches(spark, sf001)
    out = {r.player_id: (r.cluster, r.distance) for r in models.player_style_clusters(matches).collect()}
    latest = matches.agg(F.max("season")).first()[0]
    rows = matches.where(F.col("season") == latest).where("player_id IS NOT NULL").toPandas()
    agg = rows.groupby("player_id").agg({c: "sum" for c in ("minutes",) + models.STYLE_FEATURES})
    agg = agg[agg.minutes >= 900]
    feats = np.array([[90.0 * agg.loc[p, c] / agg.loc[p, "minutes"] for c in models.STYLE_FEATURES]
                      for p in agg.index])
    std = feats.std(axis=0)
    z = np.where(std > 0, (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    assert set(out) == set(agg.index)
    labels = np.array([out[p][0] for p in agg.index])
    k = min(8, len(labels))
    assert sorted(set(labels)) == list(range(k))
    cents = np.array([z[labels == j].mean(axis=0) for j in range(k)])
    d = np.sqrt(((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    nearest = d.min(axis=1)
    for i, p in enumerate(agg.index):
        assert d[i, labels[i]] <= nearest[i] + 1e-9
        assert abs(out[p][1] - nearest[i]) < 1e-6


def test_points_model_beats_history_baseline(spark, sf001):
    matches = read_matches(spark, sf001)
    pred = models.next_match_points_model(matches)
    base = models.player_history_baseline(matches)
    joined = pred.join(base, "id")
    assert joined.count() == base.count() == pred.count()
    r = joined.agg(F.avg(F.abs(F.col("fpts") - F.col("predicted_fpts"))).alias("m"),
                   F.avg(F.abs(F.col("fpts") - F.col("baseline_fpts"))).alias("b")).first()
    assert r.m < r.b


def test_position_classifier_beats_majority(spark, sf001):
    matches = read_matches(spark, sf001)
    pred = models.position_classifier(matches)
    latest = matches.agg(F.max("season")).first()[0]
    truth = models.position_examples(matches).where(F.col("season") == latest).select("player_id", "pos")
    joined = pred.join(truth, "player_id")
    assert joined.count() == truth.count() == pred.count()
    acc = joined.where(F.col("predicted_pos") == F.col("pos")).count() / joined.count()
    majority = truth.groupBy("pos").count().agg(F.max("count")).first()[0] / truth.count()
    assert acc >= majority + 0.05
