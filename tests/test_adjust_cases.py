"""Back-off tiers and adjusted points on hand-built situations."""

import pytest

from pitchside.operators import adjust
from tests.fixtures import fact_rows, repeat


def _base_rows():
    return (
        repeat(51, season="2021-2022", opp="AAA", pos="F", venue="H", fpts=10.0, ghost_fpts=1.0)
        + repeat(50, season="2021-2022", opp="AAA", pos="F", venue="A", fpts=4.0, ghost_fpts=1.0)
        + repeat(9, season="2021-2022", opp="AAA", pos="D", venue="H", fpts=2.0, ghost_fpts=1.0)
        + repeat(10, season="2021-2022", opp="BBB", pos="M", venue="H", fpts=6.0, ghost_fpts=1.0)
        + repeat(10, season="2020-2021", opp="BBB", pos="M", venue="A", fpts=1.0, ghost_fpts=1.0)
    )


def _by_situation(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.season, r.opp, r.pos, r.venue), set()).add((r.tier, r.adjusted_fpts))
    return out


def _adjusted(spark, rows):
    matches = fact_rows(spark, rows)
    got = adjust.adjusted_points(matches).join(matches.select("id", *adjust.SITUATION_KEYS), "id")
    return _by_situation(got)


def test_tiers_and_values(spark):
    got = _adjusted(spark, _base_rows())
    assert got[("2021-2022", "AAA", "F", "H")] == {("sq1", 6.57)}
    assert got[("2021-2022", "AAA", "F", "A")] == {("sq2", 3.54)}
    assert got[("2021-2022", "AAA", "D", "H")] == {("sq3", 1.95)}
    assert got[("2021-2022", "BBB", "M", "H")] == {("sq4", 9.07)}
    assert got[("2020-2021", "BBB", "M", "A")] == {("sq4", -1.5)}


def test_null_measure_counts_toward_size_not_mean(spark):
    rows = _base_rows() + [dict(season="2021-2022", opp="AAA", pos="F", venue="A", fpts=None,
                                ghost_fpts=None)]
    got = _adjusted(spark, rows)
    assert got[("2021-2022", "AAA", "F", "A")] == {("sq1", 6.57), ("sq1", None)}


def test_unkeyed_row_counts_in_coarser_groups(spark):
    rows = _base_rows() + [dict(season="2021-2022", opp="AAA", pos="F", venue=None, fpts=4.0,
                                ghost_fpts=1.0)]
    matches = fact_rows(spark, rows)
    base = {(r.season, r.opp, r.pos, r.venue): r for r in adjust.situation_baselines(matches).collect()}
    assert base[("2021-2022", "AAA", "F", "A")].group_avg_fpts == pytest.approx(714 / 102)
    ids = {r.id for r in adjust.adjusted_points(matches).collect()}
    assert len(rows) not in ids


def test_older_season_depends_on_opponent_tier(spark):
    rows = _base_rows()
    for r in rows:
        if r["opp"] == "BBB" and r["season"] == "2021-2022":
            r["fpts"] = 8.0
    got = _adjusted(spark, rows)
    assert got[("2020-2021", "BBB", "M", "A")] == {("sq4", -2.5)}


def test_rounding_half_even_and_negative_zero(spark):
    from pyspark.sql import functions as F
    from pitchside.functions.scoring import round2_half_even

    df = spark.createDataFrame([(0.125,), (-0.125,), (1.015,), (-0.001,)], "x double")
    got = [r.y for r in df.select(round2_half_even(F.col("x")).alias("y")).collect()]
    assert got == [0.12, -0.12, 1.01, 0.0]
    assert str(got[3]) == "0.0"


def test_collated_keys_group_case_and_accents(spark):
    rows = (repeat(30, season="2021-2022", opp="kvr", pos="d", venue="H", fpts=2.0, ghost_fpts=0.0)
            + repeat(30, season="2021-2022", opp="KVR", pos="D", venue="H", fpts=4.0, ghost_fpts=0.0)
            + repeat(1, season="2021-2022", opp="KVŘ", pos="D", venue="H", fpts=6.0, ghost_fpts=0.0))
    matches = fact_rows(spark, rows)
    exact = {r.tier for r in adjust.adjusted_points(matches).collect()}
    folded = adjust.adjusted_points(matches, collated=True).collect()
    assert exact == {"sq4"}
    assert {r.tier for r in folded} == {"sq1"}
    # One group of 61 rows whose mean is the season mean: every score keeps its value.
    assert sorted({r.adjusted_fpts for r in folded}) == [2.0, 4.0, 6.0]


def test_result_ignores_partitioning(spark):
    matches = fact_rows(spark, _base_rows())
    a = sorted(tuple(r) for r in adjust.adjusted_points(matches).collect())
    b = sorted(tuple(r) for r in adjust.adjusted_points(matches.repartition(7)).collect())
    assert a == b
