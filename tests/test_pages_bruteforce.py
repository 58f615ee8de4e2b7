"""Directory and capture jobs against single-process versions on the stored tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from pitchside.operators.roster import roster_changes
from pitchside.plans import history
from pitchside.sources.pages import extract_roster
from tests import brute_load

TS1 = dt.datetime(2026, 8, 1)
TS2 = dt.datetime(2026, 12, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_extract_roster(spark, folder):
    pages = pq.read_table(os.path.join(folder, "roster_pages.parquet")).to_pylist()
    want = sorted((p["page_id"], i, player, pos, pid)
                  for p in pages for i, player, pos, pid in brute_load.roster_rows(p["html"]))
    got = sorted((r.page_id, r.row_idx, r.player, r.pos, r.player_id)
                 for r in history.extract_roster_job(spark, folder).collect())
    assert got == want


def test_trim_history(spark, folder):
    pages = {}
    for p in pq.read_table(os.path.join(folder, "profile_pages.parquet")).to_pylist():
        if p["panel"] == "fantasy":
            pages[p["capture_id"]] = p
    newest = {}
    for p in pages.values():
        k = (p["player_id"], p["attempt"], p["season_idx"])
        if k not in newest or p["capture_id"] > newest[k]["capture_id"]:
            newest[k] = p
    counts = {k: (p["season"], len(brute_load.log_rows(p["html"]))) for k, p in newest.items()}
    last = {}
    for (pid, att, sidx), (_, n) in counts.items():
        if n > 0:
            last[(pid, att)] = max(last.get((pid, att), -1), sidx)
    want = sorted((pid, att, sidx, season, n) for (pid, att, sidx), (season, n) in counts.items()
                  if (pid, att) in last and sidx <= last[(pid, att)])
    got = sorted(tuple(r) for r in history.trim_history_job(spark, folder).collect())
    assert got == want


def test_letter_range_load(spark, sf001):
    expected, _, _ = brute_load.load(sf001, "A", "K")
    got = {r.id: r for r in history.load_letter_range(spark, sf001, "A", "K").collect()}
    assert set(got) == set(expected)
    for i, row in expected.items():
        assert (got[i].player_id, got[i].match_date, got[i].opp) == (
            row["player_id"], row["match_date"], row["opp"])


def _page(pid_rows):
    rows = "".join(
        f'<tr><td><a onclick="show(\'{pid}\',\'x\')">{name}</a></td><td>{pos}</td></tr>'
        for pid, name, pos in pid_rows)
    return f'<table class="sportsTable"><tr><th>Name</th><th>Pos</th></tr>{rows}</table>'


def test_roster_changes_between_fetches(spark):
    # Made-up directory fetches: one letter fetched twice.
    pages = spark.createDataFrame([
        (1, "K", 0, TS1, _page([("k1", "Kit", "D"), ("k2", "Kay", "M")])),
        (2, "K", 0, TS2, _page([("k1", "Kit", "M"), ("k3", "Kim", "F")])),
    ], "page_id bigint, letter string, page_no int, fetched_at timestamp, html string")
    got = sorted((r.player_id, r.change, r.old_pos, r.new_pos, r.changed_at)
                 for r in roster_changes(extract_roster(pages), pages).collect())
    assert got == [("k1", "moved", "D", "M", TS2), ("k2", "removed", "M", None, TS2),
                   ("k3", "added", None, "F", TS2)]


def test_merge_game_logs_all_attempts(spark, folder):
    pages = {}
    for p in pq.read_table(os.path.join(folder, "profile_pages.parquet")).to_pylist():
        pages[p["capture_id"]] = p
    newest = {}
    for p in pages.values():
        k = (p["player_id"], p["attempt"], p["season_idx"], p["panel"])
        if k not in newest or p["capture_id"] > newest[k]["capture_id"]:
            newest[k] = p
    want = set()
    for (pid, att, sidx, panel), p in newest.items():
        if panel != "fantasy":
            continue
        g = newest.get((pid, att, sidx, "games"))
        games = {i: rec for i, rec, _ in brute_load.log_rows(g["html"])} if g else {}
        for i, rec, _ in brute_load.log_rows(p["html"]):
            other = games.get(i)
            paired = other is not None and "min" in other and "s" in other
            cells = dict(rec)
            if paired:
                cells["min"], cells["s"] = other["min"], other["s"]
            want.add((pid, att, sidx, p["season"], i, tuple(sorted(cells.items())), not paired))
    got = {(r.player_id, r.attempt, r.season_idx, r.season, r.row_idx,
            tuple(sorted(r.cells.items())), r.unpaired_row)
           for r in history.merge_game_logs_job(spark, folder).collect()}
    assert got == want
