"""Threshold errors, recovered scoring weights and season totals against plain calculations."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from pitchside.operators.scoring_fit import scoring_rule_fit
from pitchside.operators.tuning import threshold_errors
from pitchside.plans.forecast import season_total_forecast
from pitchside.schema import COUNTER_COLUMNS
from pitchside.sources.tables import read_matches
from tests.fixtures import fact_rows


def _matches(spark, n=160):
    """Made-up matches of six players, with nulls, repeated rows and unequal groups."""
    random = np.random.default_rng(3)

    def pick(*values):
        return values[random.integers(0, len(values))]

    rows = [dict(player_id=f"p{int(random.integers(0, 6) ** 2 / 6)}", season=pick("2024-2025", "2025-2026", "2026-2027", None),
                 opp=pick("ABC", "ABC", "XYZ", "LMN", None), pos=pick("D", "M", "F", None), venue=pick("H", "A", None),
                 match_date=dt.date(2026, 9, 1), fpts=pick(None, -1.5, 0.0, 2.25, 4.0, 7.5, 11.0, 19.75)) for _ in range(n)]
    rows.append(dict(player_id="p9", season="2026-2027", opp="ONE", pos="D", venue="H", fpts=3.0))
    return rows + rows[:20]


def test_threshold_errors_leave_out_the_players_own_matches(spark):
    rows, thresholds = _matches(spark), (0, 2, 7, 30)
    keys, errors = ("season", "opp", "pos", "venue"), defaultdict(list)
    for r in rows:
        if None in (*[r[k] for k in keys], r["fpts"]):
            continue
        others, found = [o for o in rows if o["player_id"] != r["player_id"]], []
        for t in thresholds:
            for same in (keys, keys[:3], keys[:2], ("opp",)):
                group = [o["fpts"] for o in others if all(o[k] == r[k] for k in same)]
                if len(group) > t:
                    break
            scored = [f for f in group if f is not None]
            found.append(np.mean(scored) - r["fpts"] if scored else None)
        if None not in found:
            for t, error in zip(thresholds, found):
                errors[r["season"], t].append(error)
    expected = {k: (len(v), pytest.approx(np.sqrt(np.mean(np.square(v))))) for k, v in errors.items()}
    table = fact_rows(spark, rows)
    found = {(r["season"], r["threshold"]): (r["n_matches"], r["rmse"]) for r in threshold_errors(table, thresholds).collect()}
    assert len(expected) == 12 and found == expected
    assert threshold_errors(table.limit(0)).count() == 0


def test_scoring_weights_are_a_least_squares_fit(spark, sf0001):
    matches = read_matches(spark, sf0001)
    found = defaultdict(dict)
    for r in scoring_rule_fit(matches).collect():
        found[r["pos"]][r["stat"]] = r
    rows = matches.select("pos", "fpts", *COUNTER_COLUMNS).dropna().toPandas()
    assert set(found) == set(rows["pos"])
    for pos, group in rows.groupby("pos"):
        table = np.column_stack([np.ones(len(group)), group[list(COUNTER_COLUMNS)]])
        points = group["fpts"].to_numpy()
        best = np.linalg.lstsq(table, points)[0]
        weights = np.array([found[pos][stat]["weight"] for stat in ("constant", *COUNTER_COLUMNS)])
        least, error = np.square(points - table @ best).sum(), np.square(points - table @ weights).sum()
        assert error <= least + 1e-9 * np.square(points).sum()
        assert all(r["n_matches"] == len(group) for r in found[pos].values())


def test_scoring_weights_of_known_rules(spark):
    random = np.random.default_rng(5)
    rows = []
    for k in range(120):  # made-up rules: a goal is worth 9 and a shot 1.5; assists always come with a goal each
        counts = dict.fromkeys(COUNTER_COLUMNS, 0) | {"goals": int(random.integers(0, 3)), "s": int(random.integers(0, 6))}
        counts["assists"] = counts["goals"]
        rows.append(dict(pos="D" if k % 2 else "X", fpts=2 + 9.0 * counts["goals"] + 1.5 * counts["s"], **counts))
    rows += [dict(rows[0], pos=None), dict(rows[0], s=None), dict(rows[0], fpts=None)]
    found = {(r["pos"], r["stat"]): r for r in scoring_rule_fit(fact_rows(spark, rows)).collect()}
    for pos, assumed in (("D", 10), ("X", 9)):
        assert found[pos, "constant"]["weight"] == pytest.approx(2) and found[pos, "s"]["weight"] == pytest.approx(1.5)
        assert found[pos, "goals"]["weight"] + found[pos, "assists"]["weight"] == pytest.approx(9)
        assert found[pos, "goals"]["assumed_weight"] == assumed and found[pos, "s"]["assumed_weight"] is None
        assert found[pos, "gao"]["weight"] == 0 and found[pos, "gao"]["n_matches"] == 60


def test_season_totals_against_all_outcomes(spark):
    rows = [dict(player_id=p, season="2026-2027", team="AAA", opp="BBB", pos="D", venue="H", match_date=dt.date(2026, 9, k + 1),
                 fpts=float(f)) for p, points in (("p", (1, 1, 1, 10)), ("q", (5, 5))) for k, f in enumerate(points)]
    # Two fixtures in one week, one of them listed twice, and one without a week.
    schedule = spark.createDataFrame([(1, "AAA", "BBB", "H"), (1, "AAA", "BBB", "H"), (None, "AAA", "BBB", "H"),
                                      (2, "AAA", "ZZZ", "H")], "gameweek int, team string, opp string, venue string")
    found = {r["player_id"]: tuple(r)[1:] for r in season_total_forecast(schedule, fact_rows(spark, rows), threshold=0).collect()}
    # Sums of two of 1, 1, 1, 10: 2 (9 of 16), 11 (6), 20 (1).
    assert found == {"p": (2, *map(pytest.approx, (6.5, 2, 2, 11))), "q": (2, *map(pytest.approx, (10, 10, 10, 10)))}
