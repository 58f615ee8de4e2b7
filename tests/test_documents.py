"""Parsing stored pages, feeds and exports, and the load built on them (hand-built inputs).

All pages, names, ids and codes below are made up for the tests.
"""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.functions.parsing import matchup, resolve_match_date
from pitchside.functions.scoring import ghost_points
from pitchside.operators.roster import player_links
from pitchside.plans import history, load
from pitchside.sources import pages
from pitchside.sources.pages import extract_game_log, extract_roster

TS = dt.datetime(2026, 9, 1, 12, 0, 0)

ROSTER_PAGE = """<table class="wide sportsTable">
<tr><th>Name</th><th>Pos</th></tr>
<tr><td><a onclick="show('p01','x')">Zoë O&#39;Day</a></td><td>M</td></tr>
<tr><td>Kit Oak</td><td>G</td></tr>
</table>"""

FANTASY_PAGE = """<player-profile-table><table>
<tr><th> Date </th><th>Team</th><th>Opp</th><th>FPts</th><th>G</th><th>AT</th><th>CS</th></tr>
<tr><td>skipped</td></tr>
<tr><td>Aug 14</td><td>AAA</td><td><a>@BBB</a></td><td>18.5</td><td>1</td><td>0</td><td>1</td></tr>
<tr><td>Jan 2</td><td>AAA</td><td>CCC</td><td></td><td>0</td><td>0</td><td>0</td></tr>
</table></player-profile-table>"""

GAMES_PAGE = """<player-profile-table><table>
<tr><th>Min</th><th>S</th></tr>
<tr><td>skipped</td></tr>
<tr><td>90</td><td>3</td></tr>
<tr><td>12</td><td>0</td></tr>
</table></player-profile-table>"""


def _roster_pages(spark, html=ROSTER_PAGE):
    return spark.createDataFrame([(1, "O", 0, TS, html)],
                                 "page_id bigint, letter string, page_no int, fetched_at timestamp, html string")


def _profile_pages(spark, rows):
    return spark.createDataFrame(
        rows, "capture_id bigint, player_id string, attempt int, panel string, season_idx int, "
              "season string, fetched_at timestamp, html string")


def test_roster_page(spark):
    rows = extract_roster(_roster_pages(spark)).orderBy("row_idx").collect()
    assert [(r.player, r.pos, r.player_id) for r in rows] == [
        ("Zoë O'Day", "M", "p01"), ("Kit Oak", "G", None)]
    links = player_links(extract_roster(_roster_pages(spark))).collect()
    assert [(r.player_id, r.slug) for r in links] == [("p01", "zoë-o'day")]
    assert links[0].url == "https://players.example.com/player/p01/zoë-o'day"


def test_page_without_listing_or_log_gives_no_rows(spark):
    maintenance = "<html><body><h1>Down for maintenance</h1></body></html>"
    assert extract_roster(_roster_pages(spark, maintenance)).count() == 0
    pages = _profile_pages(spark, [(9, "p01", 0, "fantasy", 0, "2021-2022", TS, maintenance),
                                   (10, "p01", 0, "fantasy", 1, "2020-2021", TS, "<player-profile-table")])
    assert extract_game_log(pages).count() == 0


def test_game_log_cells_and_short_rows(spark):
    page = """<div><player-profile-table><table>
<tr><th> Date&nbsp;</th><th>Opp </th><th>X</th><th>x</th></tr><tr><td>Totals</td></tr>
<tr><td>Aug 1</td><td><a>@B<b>B</b>B</a></td><td>1</td><td>2</td><td>extra</td></tr>
<tr><td>Aug 9</td></tr></table></player-profile-table>
<player-profile-table><table><tr><th>ignored</th></tr></table></player-profile-table></div>"""
    rows = extract_game_log(_profile_pages(spark, [(1, "p", 0, "fantasy", 0, "s", TS, page)] * 2)) \
        .orderBy("row_idx").collect()
    assert [r.row_idx for r in rows] == [0, 1]
    assert rows[0].cells == {"date": "Aug 1", "opp": "@BBB", "x": "2"}
    assert rows[0].short_row is False
    assert rows[1].cells == {"date": "Aug 9"} and rows[1].short_row is True




@pytest.mark.parametrize("text,season,expected", [
    ("Aug 1", "2021-2022", dt.date(2021, 8, 1)),
    ("dec 26", "2021-2022", dt.date(2021, 12, 26)),
    ("Jan 02", "2021-2022", dt.date(2022, 1, 2)),
    ("Jul 31", "2019-2020", dt.date(2020, 7, 31)),
    ("Feb 29", "2019-2020", dt.date(2020, 2, 29)),
    ("Feb 29", "2020-2021", None),
    ("Total", "2021-2022", None),
    (" Sep  3 ", "2021-2022", dt.date(2021, 9, 3)),
    ("Apr 31", "2021-2022", None),
    ("Aug 1", "2021-22", dt.date(2021, 8, 1)),
    ("Aug 1", "2021/2022", None),
    ("Aug 1", "", None),
])
def test_resolve_match_date(spark, text, season, expected):
    df = spark.createDataFrame([(text, season)], "d string, s string")
    got = df.select(resolve_match_date(F.col("d"), F.col("s")).alias("m")).first().m
    assert got == expected


@pytest.mark.parametrize("team,opp,expected", [
    ("AAA", "@BBB", ("AAA", "BBB", "A")),
    ("AAA/CCC", "BBB", ("AAA", "BBB", "H")),
    ("AAA", "@BB", ("AAA", "@BB", "A")),
    (None, "BBB", (None, None, None)),
])
def test_matchup(spark, team, opp, expected):
    df = spark.createDataFrame([(team, opp)], "t string, o string")
    t, o, v = matchup(F.col("t"), F.col("o"))
    r = df.select(t.alias("t"), o.alias("o"), v.alias("v")).first()
    assert (r.t, r.o, r.v) == expected


@pytest.mark.parametrize("pos,fpts,g,a,c,expected", [
    ("D", 30.0, 1, 1, 1, 6.0), ("M", 30.0, 1, 1, 1, 14.0), ("F", 30.0, 1, 1, 1, 15.0),
    ("d", 30.0, 1, 1, 1, 15.0), ("F", 5.5, 1, 0, 0, -3.5), (None, 30.0, 1, 1, 1, 15.0),
    ("D", None, 1, 1, 1, None),
])
def test_ghost_points(spark, pos, fpts, g, a, c, expected):
    df = spark.createDataFrame([(pos, fpts, g, a, c)], "pos string, f double, g int, a int, c int")
    got = df.select(ghost_points(F.col("f"), F.col("g"), F.col("a"), F.col("c"), F.col("pos"))
                    .alias("x")).first().x
    assert got == expected


def test_profile_pages_load(spark, tmp_path):
    roster_pages = _roster_pages(spark)
    profile = _profile_pages(spark, [
        (1, "p01", 0, "fantasy", 0, "2021-2022", TS, FANTASY_PAGE),
        (2, "p01", 0, "games", 0, "2021-2022", TS, GAMES_PAGE),
    ])
    out = load.LoadOutputs(table=str(tmp_path / "t"), rejects=str(tmp_path / "r"),
                           audit=str(tmp_path / "a"), work=str(tmp_path / "w"))
    accepted = load.run_load(spark, roster_pages, profile, out).collect()
    assert len(accepted) == 1
    r = accepted[0]
    assert (r.id, r.match_date, r.team, r.opp, r.venue, r.minutes, r.s, r.ghost_fpts) == (
        1, dt.date(2021, 8, 14), "AAA", "BBB", "A", 90, 3, 8.5)
    assert (r.player, r.pos) == ("Zoë O'Day", "M")
    rejected = load.read_output(spark, out.rejects).collect()
    assert [(x.row_idx, x.reject_reason) for x in rejected] == [(1, "bad_scoring_input")]
    audit = load.read_output(spark, out.audit).collect()
    assert [(x.player_id, x.n_loaded, x.n_total) for x in audit] == [("p01", 1, 2)]


def test_unpaired_and_unknown_column(spark, tmp_path):
    odd_header = (FANTASY_PAGE.replace("<th>CS</th>", "<th>CS</th><th>xGC</th>")
                  .replace("<td>1</td></tr>", "<td>1</td><td>0</td></tr>")
                  .replace("<td>0</td></tr>", "<td>0</td><td>0</td></tr>"))
    profile = _profile_pages(spark, [
        (1, "p01", 0, "fantasy", 0, "2021-2022", TS, FANTASY_PAGE),
        (3, "p01", 0, "fantasy", 1, "2020-2021", TS, odd_header),
        (4, "p01", 0, "games", 1, "2020-2021", TS, GAMES_PAGE),
    ])
    screened = load.screened_records(_roster_pages(spark), profile)
    got = {(r.season_idx, r.row_idx): r.reject_reason for r in screened.collect()}
    assert got == {(0, 0): "unpaired_row", (0, 1): "unpaired_row",
                   (1, 0): "unknown_column", (1, 1): "bad_scoring_input"}


def test_first_complete_attempt_is_used(spark):
    blank = _profile_pages(spark, [
        (1, "p01", 0, "fantasy", 0, "", TS, FANTASY_PAGE),
        (2, "p01", 1, "fantasy", 0, "2021-2022", TS, FANTASY_PAGE),
        (3, "p01", 1, "games", 0, "2021-2022", TS, GAMES_PAGE),
        (4, "p01", 2, "fantasy", 0, "2021-2022", TS, FANTASY_PAGE),
    ])
    screened = load.screened_records(_roster_pages(spark), blank).collect()
    assert {r.attempt for r in screened} == {1}


def test_parsed_records_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(pages, "_BATCH_PAGES", 7)
    found = list(pages.log_batches(iter([pd.Series([FANTASY_PAGE] * 30 + [None]), pd.Series([FANTASY_PAGE])])))
    assert [len(batch) for batch in found] == [7, 7, 7, 7, 3, 1]
    rows = pages.game_log_rows(FANTASY_PAGE)
    assert [row for batch in found for row in batch] == [rows] * 30 + [[], rows]


def test_more_pages_are_parsed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(pages, "PAGES_PER_TASK", 3)
    captures = spark.range(100).select(F.col("id").alias("capture_id"))
    assert pages.parse_tasks(captures) == 34
    assert pages.parse_tasks(captures.limit(2)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ids_are_given_to_stored_records(spark, sf0001, monkeypatch):
    """Dealing rows by range reads them twice, so what it reads must not parse pages."""
    plans = []
    assign = load.assign_match_ids
    monkeypatch.setattr(load, "assign_match_ids", lambda rows, *start: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or assign(rows, *start))
    assert history.assign_match_ids_job(spark, sf0001).count() > 0
    assert len(plans) == 1 and "Python" not in plans[0]
