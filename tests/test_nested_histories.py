"""Nested history loads against a single-process version of the same rules."""

import json
import os

import pyarrow.parquet as pq
import pytest

from pitchside.plans import history
from tests import brute_load
from tests.brute_load import COUNTERS, SOURCE, decimal, ghost, integer, match_date


def _expected(folder):
    dumps = pq.read_table(os.path.join(folder, "history_dumps.parquet")).to_pylist()
    newest = {}
    for d in dumps:
        key = (d["fetched_at"], d["dump_id"])
        if d["player_id"] not in newest or key > newest[d["player_id"]][0]:
            newest[d["player_id"]] = (key, d)
    roster = _roster(folder)
    accepted = []
    for pid, (_, d) in newest.items():
        if pid not in roster:
            continue
        try:
            seasons = json.loads(d["body"])
        except ValueError:
            continue
        player, pos = roster[pid]
        for sidx, season in enumerate(seasons or []):
            matches = season.get("matches") or []
            unknown = any(k not in brute_load.LOG_KEYS for m in matches for k in m)
            for ridx, cells in enumerate(matches):
                cells = {k: (None if v is None else str(v)) for k, v in cells.items()}
                vals = {c: integer(cells.get(SOURCE.get(c, c))) for c in ["minutes"] + COUNTERS}
                fpts = decimal(cells.get("fpts"))
                md = match_date(cells.get("date"), season.get("season"))
                team, opp = cells.get("team"), cells.get("opp")
                bad_value = any(cells.get(SOURCE.get(c, c)) is not None and vals[c] is None
                                for c in ["minutes"] + COUNTERS
                                if c not in ("goals", "assists", "clean_sheets"))
                bad_value = bad_value or len(cells.get("score") or "") > 5 or len(pos or "") > 1 \
                    or len(player or "") > 250
                scoring_bad = any(cells.get(k) is None for k in ("fpts", "g", "at", "cs")) or None in (
                    fpts, vals["goals"], vals["assists"], vals["clean_sheets"])
                if md is None or team is None or opp is None or scoring_bad or unknown or bad_value:
                    continue
                accepted.append(((pid, sidx, ridx), dict(
                    player_id=pid, season=season.get("season"), player=player, pos=pos,
                    match_date=md, team=team[:3], opp=opp[-3:],
                    venue="A" if opp.startswith("@") else "H", score=cells.get("score"),
                    minutes=vals["minutes"], fpts=fpts,
                    ghost_fpts=ghost(pos, fpts, vals["goals"], vals["assists"], vals["clean_sheets"]),
                    **{c: vals[c] for c in COUNTERS})))
    accepted.sort(key=lambda x: (x[0][0].encode(), x[0][1], x[0][2]))
    return [row for _, row in accepted]


def _roster(folder):
    rp = pq.read_table(os.path.join(folder, "roster_pages.parquet")).to_pylist()
    best = {}
    for page in rp:
        for i, player, pos, pid in brute_load.roster_rows(page["html"]):
            if pid is None or pos == "G":
                continue
            key = (page["fetched_at"], page["page_id"], i)
            if pid not in best or key > best[pid][0]:
                best[pid] = (key, player, pos)
    return {pid: (player, pos) for pid, (_, player, pos) in best.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_nested_histories_append(spark, sf001, odd_dir, name):
    folder = sf001 if name == "sf0.01" else odd_dir
    stored = pq.read_table(os.path.join(folder, "player_match.parquet"), columns=["id"]).column("id").to_pylist()
    start = max(stored) + 1
    got = history.load_nested_histories_job(spark, folder)
    new = sorted((r.asDict() for r in got.where(f"id >= {start}").collect()), key=lambda r: r["id"])
    want = _expected(folder)
    assert got.count() == len(stored) + len(want)
    assert [r["id"] for r in new] == list(range(start, start + len(want)))
    for g, w in zip(new, want):
        for k, v in w.items():
            if isinstance(v, float):
                assert brute_load.same_float(g[k], v), (k, g, w)
            else:
                assert g[k] == v, (k, g[k], v)
        assert g["adjusted_fpts"] is None and g["adjusted_ghost_fpts"] is None
