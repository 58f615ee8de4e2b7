"""A slow, single-process version of the match-history load, written from its rules.

Used only by tests to check the Spark jobs on the stored test tables. Pages
are read with regular expressions, independently of the library's parser.
"""

from __future__ import annotations

import calendar
import html
import math
import re

import pyarrow.parquet as pq

LOG_KEYS = set("date team opp score min fpts g at cs s sot kp cos acnc tkw int bs clr aer dis "
               "erg yc rc pkm pkd og gao".split())
COUNTERS = ["goals", "assists", "clean_sheets", "s", "sot", "kp", "cos", "acnc", "tkw",
            "interceptions", "bs", "clr", "aer", "dis", "erg", "yc", "rc", "pkm", "pkd", "og", "gao"]
SOURCE = {"minutes": "min", "goals": "g", "assists": "at", "clean_sheets": "cs", "interceptions": "int"}


def _text(fragment: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", fragment))


def _rows(table: str) -> list[str]:
    return re.findall(r"<tr[^>]*>(.*?)</tr>", table, re.S)


def roster_rows(page: str) -> list[tuple]:
    for m in re.finditer(r"<table([^>]*)>(.*?)</table>", page, re.S):
        cls = re.search(r'class="([^"]*)"', m.group(1))
        if cls and "sportsTable" in cls.group(1).split():
            out = []
            for i, row in enumerate(_rows(m.group(2))[1:]):
                cells = re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)
                player = _text(cells[0]) if cells else None
                pos = _text(cells[1]) if len(cells) > 1 else None
                pid = None
                if cells:
                    a = re.search(r"<a([^>]*)>", cells[0])
                    if a:
                        oc = re.search(r'onclick="([^"]*)"', a.group(1))
                        if oc:
                            q = html.unescape(oc.group(1)).split("'")
                            pid = q[1] if len(q) >= 3 else None
                out.append((i, player, pos, pid))
            return out
    return []


def log_rows(page: str) -> list[tuple[int, dict, bool]]:
    start = page.find("<player-profile-table")
    if start < 0:
        return []
    t = re.search(r"<table[^>]*>(.*?)</table>", page[start:], re.S)
    if not t:
        return []
    rows = _rows(t.group(1))
    if len(rows) < 3:
        return []
    heads = [_text(h).lower().strip() for h in re.findall(r"<th[^>]*>(.*?)</th>", rows[0], re.S)]
    out = []
    for i, row in enumerate(rows[2:]):
        cells = [_text(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)]
        rec = {}
        for h, c in zip(heads, cells):
            rec[h] = c
        out.append((i, rec, len(cells) < len(heads)))
    return out


_WS = " \t\n\r\f\v "


def decimal(v):
    if v is None:
        return None
    s = v.strip(_WS)
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s) else None


def integer(v):
    if v is None:
        return None
    s = v.strip(_WS)
    if not re.fullmatch(r"[+-]?\d+", s):
        return None
    n = int(s)
    return n if -2**31 <= n < 2**31 else None


def match_date(text, season):
    import datetime as dt
    if text is None or season is None:
        return None
    m = re.fullmatch(r"(\d+)-(\d+)", season)
    d = re.fullmatch(r"([A-Za-z]{3}) +(\d{1,2})", text.strip(_WS))
    if not m or not d:
        return None
    months = [x.lower() for x in calendar.month_abbr[1:]]
    if d.group(1).lower() not in months:
        return None
    month = months.index(d.group(1).lower()) + 1
    year = int(m.group(1)) if month >= 8 else int(m.group(2))
    try:
        return dt.date(year, month, int(d.group(2)))
    except ValueError:
        return None


def ghost(pos, fpts, g, a, c):
    if None in (fpts, g, a, c):
        return None
    wg, wa, wc = {"D": (10, 8, 6), "M": (9, 6, 1)}.get(pos, (9, 6, 0))
    return fpts - g * wg - a * wa - c * wc


def load(folder: str, begin: str = "A", end: str = "Z"):
    """Return (fact rows keyed by id, reject reasons keyed by record, audit rows)."""
    rp = [p for p in pq.read_table(f"{folder}/roster_pages.parquet").to_pylist()
          if p["letter"] is not None and begin <= p["letter"] <= end]
    listings = []
    for page in rp:
        for i, player, pos, pid in roster_rows(page["html"]):
            listings.append((pid, player, pos, page["fetched_at"], page["page_id"], i))
    roster = {}
    for pid, player, pos, ts, page_id, i in listings:
        if pid is None or pos == "G":
            continue
        key = (ts, page_id, i)
        if pid not in roster or key > roster[pid][0]:
            roster[pid] = (key, player, pos)
    pages = {}
    for p in pq.read_table(f"{folder}/profile_pages.parquet").to_pylist():
        pages[p["capture_id"]] = p
    complete = {}
    for p in pages.values():
        k = (p["player_id"], p["attempt"])
        complete[k] = complete.get(k, True) and p["season"] != ""
    chosen = {}
    for (pid, att), ok in complete.items():
        if ok and (pid not in chosen or att < chosen[pid]):
            chosen[pid] = att
    newest = {}
    for p in pages.values():
        if chosen.get(p["player_id"]) != p["attempt"] or p["player_id"] not in roster:
            continue
        k = (p["player_id"], p["season_idx"], p["panel"])
        if k not in newest or p["capture_id"] > newest[k]["capture_id"]:
            newest[k] = p
    records = []
    for (pid, sidx, panel), p in newest.items():
        if panel != "fantasy":
            continue
        fan = log_rows(p["html"])
        unknown = any(k not in LOG_KEYS for _, rec, _ in fan for k in rec)
        g = newest.get((pid, sidx, "games"))
        games = {i: rec for i, rec, _ in log_rows(g["html"])} if g else {}
        for i, rec, short in fan:
            grec = games.get(i)
            paired = grec is not None and "min" in grec and "s" in grec
            cells = dict(rec)
            if paired:
                cells["min"], cells["s"] = grec["min"], grec["s"]
            records.append((pid, sidx, i, p["season"], cells, short, not paired, unknown))
    accepted, reasons, audit = [], {}, {}
    for pid, sidx, i, season, cells, short, unpaired, unknown in records:
        _, player, pos = roster[pid]
        vals = {c: integer(cells.get(SOURCE.get(c, c))) for c in ["minutes"] + COUNTERS}
        fpts = decimal(cells.get("fpts"))
        md = match_date(cells.get("date"), season)
        team_t, opp_t = cells.get("team"), cells.get("opp")
        bad_value = any(cells.get(SOURCE.get(c, c)) is not None and vals[c] is None
                        for c in ["minutes"] + COUNTERS if c not in ("goals", "assists", "clean_sheets"))
        bad_value = bad_value or len(cells.get("score") or "") > 5 or len(pos or "") > 1 \
            or len(player or "") > 250
        scoring_bad = any(cells.get(k) is None for k in ("fpts", "g", "at", "cs")) or None in (
            fpts, vals["goals"], vals["assists"], vals["clean_sheets"])
        reason = ("short_row" if short else "unpaired_row" if unpaired else "bad_date" if md is None
                  else "missing_matchup" if team_t is None or opp_t is None
                  else "bad_scoring_input" if scoring_bad else "unknown_column" if unknown
                  else "bad_value" if bad_value else None)
        reasons[(pid, sidx, i)] = reason
        a = audit.setdefault((pid, sidx, season), [0, 0])
        a[1] += 1
        if reason is None:
            a[0] += 1
            row = dict(player_id=pid, season=season, player=player, pos=pos, match_date=md,
                       team=team_t[:3], opp=opp_t[-3:], venue="A" if opp_t.startswith("@") else "H",
                       score=cells.get("score"), minutes=vals["minutes"], fpts=fpts,
                       ghost_fpts=ghost(pos, fpts, vals["goals"], vals["assists"], vals["clean_sheets"]),
                       adjusted_fpts=None, adjusted_ghost_fpts=None)
            row.update({c: vals[c] for c in COUNTERS})
            accepted.append(((pid, sidx, i), row))
    accepted.sort(key=lambda x: (x[0][0].encode(), x[0][1], x[0][2]))
    fact = {}
    for n, (_, row) in enumerate(accepted, start=1):
        row["id"] = n
        fact[n] = row
    for pid in roster:
        if not any(k[0] == pid for k in audit):
            audit[(pid, None, None)] = [0, 0]
    return fact, reasons, audit


def same_float(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
