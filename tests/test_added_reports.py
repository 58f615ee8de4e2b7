"""Captaincy picks derived from the fixture outlook, checked against pandas."""

from pitchside.plans import snapshots


def test_captaincy_picks_match_pandas(spark, sf001):
    outlook = snapshots.player_fixture_outlook_job(spark, sf001)
    got = [tuple(r) for r in snapshots.captaincy_picks(outlook).orderBy("gameweek", "rank").collect()]
    pdf = outlook.toPandas().dropna(subset=["gameweek", "expected_fpts"])
    weekly = pdf.groupby(["gameweek", "player_id"]).agg(
        team=("team", "max"), n_fixtures=("team", "size"), expected_fpts=("expected_fpts", "sum")
    ).reset_index()
    want = []
    for gw, g in weekly.groupby("gameweek"):
        g = g.sort_values(["expected_fpts", "player_id"], ascending=[False, True]).head(3)
        for rank, r in enumerate(g.itertuples(), start=1):
            want.append((int(gw), rank, r.player_id, r.team, int(r.n_fixtures), r.expected_fpts))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5]
        assert abs(a[5] - b[5]) < 1e-9
