"""Backtest, free-agent swaps and style clusters against plain calculations."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.operators import models
from pitchside.operators.adjust import adjust_table, situation_baselines
from pitchside.plans.backtest import outlook_backtest
from pitchside.sources.tables import read_matches
from tests.fixtures import fact_rows


def test_backtest_uses_earlier_seasons_only(spark, sf0001):
    threshold = 5
    matches = read_matches(spark, sf0001)
    found = {r["season"]: tuple(r)[1:] for r in outlook_backtest(matches, threshold).collect()}
    rows = [r.asDict() for r in matches.where("season is not null").collect()]
    seasons = sorted({r["season"] for r in rows})
    expected = {}
    for before, season in zip(seasons[-4:], seasons[-3:]):  # each from a table that ends with the season before
        known = matches.where(F.col("season") <= before)
        form, plain = defaultdict(list), defaultdict(list)
        for r in adjust_table(known, threshold).where(F.col("season") == before).collect():
            if None not in (r["fpts"], r["opp"], r["pos"], r["venue"]):
                form[r["player_id"]].append(r["adjusted_fpts"])
            if r["fpts"] is not None:
                plain[r["player_id"]].append(r["fpts"])
        base = {(r["opp"], r["pos"], r["venue"]): r["group_avg_fpts"]
                for r in situation_baselines(known, threshold).where(F.col("season") == before).collect()}
        mean = np.mean([r["fpts"] for r in rows if r["season"] == before and r["fpts"] is not None])
        errors = []
        for r in rows:
            group = base.get((r["opp"], r["pos"], r["venue"]))
            if r["season"] == season and None not in (r["fpts"], r["venue"], group) and r["player_id"] in form:
                errors.append((abs(r["fpts"] - np.mean(form[r["player_id"]]) - group + mean),
                               abs(r["fpts"] - np.mean(plain[r["player_id"]]))))
        if errors:
            expected[season] = (len(errors), *map(pytest.approx, np.mean(errors, axis=0)))
    assert expected and {s: found.get(s) for s in expected} == expected


@pytest.mark.parametrize("kinds,clusters", [(3, 3), (1, 1), (9, 8)])
def test_clusters_of_players_with_equal_figures(spark, kinds, clusters):
    matches = fact_rows(spark, [dict(id=k, player_id=f"p{k}", season="2026-2027", match_date=dt.date(2026, 9, 1), minutes=900,
                                     sot=(k % kinds) ** 2, kp=k % kinds) for k in range(18)])
    found = {r["player_id"]: r for r in models.player_style_clusters(matches).collect()}
    assert {r["cluster"] for r in found.values()} == set(range(clusters)) and len(found) == 18
    assert all(found[f"p{k}"]["cluster"] == found[f"p{k % kinds}"]["cluster"] for k in range(18))
    assert models.player_style_clusters(matches.limit(0)).count() == 0
