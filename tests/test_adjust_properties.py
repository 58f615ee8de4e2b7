"""Adjusted points on random tables against a direct implementation of the rules."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchside.operators import adjust
from tests.fixtures import fact_rows

KEYS = ("season", "opp", "pos", "venue")


def brute_adjusted(rows, threshold=50):
    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    groups = defaultdict(list)
    for r in rows:
        s, o, p, v = (r[k] for k in KEYS)
        for tier, key in (("sq1", (s, o, p, v)), ("sq2", (s, o, p)), ("sq3", (s, o)), ("sq4", (o,))):
            groups[(tier, key)].append(r)
    seasons = defaultdict(list)
    for r in rows:
        seasons[r["season"]].append(r)
    out = {}
    for r in rows:
        if any(r[k] is None for k in KEYS):
            continue
        s, o, p, v = (r[k] for k in KEYS)
        chosen = ("sq4", (o,))
        for tier, key in (("sq1", (s, o, p, v)), ("sq2", (s, o, p)), ("sq3", (s, o))):
            if len(groups[(tier, key)]) > threshold:
                chosen = (tier, key)
                break
        g = groups[chosen]
        vals = []
        for m in ("fpts", "ghost_fpts"):
            gm, sm = mean([x[m] for x in g]), mean([x[m] for x in seasons[s]])
            if None in (r[m], gm, sm):
                vals.append(None)
            else:
                x = round((r[m] - gm + sm) * 100) / 100 + 0.0
                vals.append(x)
        out[r["id"]] = (chosen[0], *vals)
    return out


row = st.fixed_dictionaries({
    "season": st.sampled_from(["2020-2021", "2021-2022", None]),
    "opp": st.sampled_from(["AAA", "BBB", "aaa", None]),
    "pos": st.sampled_from(["D", "M", "F", None]),
    "venue": st.sampled_from(["H", "A", None]),
    "fpts": st.one_of(st.none(), st.integers(-20, 60).map(lambda q: q * 0.25)),
    "ghost_fpts": st.one_of(st.none(), st.integers(-20, 60).map(lambda q: q * 0.25)),
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60), threshold=st.sampled_from([0, 2, 5]),
       parts=st.integers(1, 5))
def test_matches_direct_rules(spark, rows, threshold, parts):
    for i, r in enumerate(rows, start=1):
        r["id"] = i
    want = brute_adjusted(rows, threshold)
    df = fact_rows(spark, rows).repartition(parts)
    got = {r.id: (r.tier, r.adjusted_fpts, r.adjusted_ghost_fpts)
           for r in adjust.adjusted_points(df, threshold).collect()}
    assert got.keys() == want.keys()
    for k, (tier, a, b) in want.items():
        gt, ga, gb = got[k]
        assert gt == tier
        for x, y in ((ga, a), (gb, b)):
            assert (x is None and y is None) or abs(x - y) < 1e-9
