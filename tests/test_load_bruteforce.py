"""The Spark load against the single-process version on the stored test tables."""

import pytest

from pitchside.plans import history
from tests import brute_load


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_load_match_history_matches_bruteforce(spark, folder):
    expected, reasons, audit = brute_load.load(folder)
    got = {r.id: r.asDict() for r in history.load_match_history_job(spark, folder).collect()}
    assert set(got) == set(expected)
    for i, row in expected.items():
        g = got[i]
        for k, v in row.items():
            if isinstance(v, float) or isinstance(g[k], float):
                assert brute_load.same_float(g[k], v), (i, k, g[k], v)
            else:
                assert g[k] == v, (i, k, g[k], v)


def test_split_rejects_matches_bruteforce(spark, folder):
    _, reasons, _ = brute_load.load(folder)
    got = {(r.player_id, r.season_idx, r.row_idx): r.reject_reason
           for r in history.split_rejects_job(spark, folder).collect()}
    assert got == reasons


def test_load_audit_matches_bruteforce(spark, folder):
    _, _, audit = brute_load.load(folder)
    got = {(r.player_id, r.season_idx, r.season): [r.n_loaded, r.n_total]
           for r in history.load_audit_job(spark, folder).collect()}
    assert got == audit
