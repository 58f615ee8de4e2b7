"""Approximate summaries checked against exact answers computed the slow way."""


from pyspark.sql import functions as F

from pitchside.operators import approx
from pitchside.sources.tables import read_matches


def test_quantiles_within_rank_bound(spark, sf001):
    matches = read_matches(spark, sf001)
    got = approx.approx_points_quantiles(matches).collect()
    rows = matches.where("season IS NOT NULL AND pos IS NOT NULL AND fpts IS NOT NULL") \
        .select("season", "pos", "fpts").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.season, r.pos), []).append(r.fpts)
    assert len(got) == len(groups)
    for g in got:
        values = sorted(groups[(g.season, g.pos)])
        n = len(values)
        assert g.n == n
        for p, name in zip(approx.QUANTILES, ["q10", "q25", "q50", "q75", "q90"]):
            q = g[name]
            slack = max(1.0, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (g, name)
            assert any(abs(rk - p * n) <= slack for rk in range(ranks[0], ranks[-1] + 1)), (g, name)


def test_distinct_players_within_five_percent(spark, odd_dir):
    matches = read_matches(spark, odd_dir)
    got = {r.season: r.approx_players for r in approx.approx_distinct_players(matches).collect()}
    exact = {r.season: r.n for r in matches.groupBy("season").agg(
        F.count_distinct("player_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n + 1e-9, (season, got[season], n)


def test_top_opponents_bounds(spark, odd_dir):
    matches = read_matches(spark, odd_dir)
    got = {r.opp: r.approx_rows for r in approx.approx_top_opponents(matches).collect()}
    rows = matches.where("opp IS NOT NULL")
    total = rows.count()
    exact = {r.opp: r["count"] for r in rows.groupBy("opp").count().collect()}
    for opp, n in exact.items():
        if n >= 0.05 * total:
            assert opp in got
        if n < 0.045 * total:
            assert opp not in got
        if opp in got:
            assert abs(got[opp] - n) <= 0.005 * total


def test_stratified_sample_sizes_and_repeatability(spark, odd_dir):
    matches = read_matches(spark, odd_dir)
    sample = approx.stratified_sample(matches, 0.1, seed=7)
    again = approx.stratified_sample(matches.repartition(5), 0.1, seed=7)
    ids = sorted(r.id for r in sample.select("id").collect())
    assert ids == sorted(r.id for r in again.select("id").collect())
    assert len(ids) == len(set(ids))
    sizes = {(r.season, r.pos): r["count"] for r in sample.groupBy("season", "pos").count().collect()}
    strata = {(r.season, r.pos): r["count"] for r in matches.groupBy("season", "pos").count().collect()}
    for key, n in strata.items():
        k = sizes.get(key, 0)
        assert abs(k - 0.1 * n) <= max(3, 0.2 * 0.1 * n), (key, k, n)
    other = approx.stratified_sample(matches, 0.1, seed=8).select("id").collect()
    assert sorted(r.id for r in other) != ids


def test_small_fractions_are_met_exactly(spark):
    rows = spark.range(1_000_000).selectExpr("id", "if(id % 2 = 0, '2026-2027', null) as season", "'D' as pos")
    for fraction, wanted in ((1e-5, 5), (3e-6, 2)):
        found = approx.stratified_sample(rows, fraction).groupBy("season").count().collect()
        assert {r["season"]: r["count"] for r in found} == {"2026-2027": wanted, None: wanted}
