"""Stored web pages: directory listings and player game logs.

Each page is parsed independently inside a Spark task, around the
standard-library HTML parser, and the rows it yields are exploded into the
DataFrame. Match records leave the worker some pages at a time, so its memory
doesn't grow with the pages. A page that cannot be parsed yields no rows rather
than failing the job.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.html_text import has_class, parse_html
from pitchside.schema import LOG_KEYS
from pitchside.session import ship_package

ROSTER_ROW = T.StructType([
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("player_id", T.StringType()),
])

LOG_ROW = T.StructType([
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cell_keys", T.ArrayType(T.StringType())),
    T.StructField("cell_values", T.ArrayType(T.StringType())),
    T.StructField("short_row", T.BooleanType()),
    T.StructField("page_unknown_key", T.BooleanType()),
])

# Pages whose match records a parsing task holds before it sends them on.
_BATCH_PAGES = 64
# Pages parsed by a task; their records take some 50 KB a page while they are sorted.
PAGES_PER_TASK = 4000

LOG_ELEMENT = "player-profile-table"
_KNOWN = frozenset(LOG_KEYS)
# The start tag by its full name: longer names that begin alike are other elements.
_LOG_START = rf"(?i)<{LOG_ELEMENT}(?=[\s/>])"


def _quoted_token(onclick: str | None) -> str | None:
    """Text between the first and second single quote, or None."""
    if onclick is None:
        return None
    start = onclick.find("'")
    if start < 0:
        return None
    end = onclick.find("'", start + 1)
    if end < 0:
        return None
    return onclick[start + 1:end]


def roster_rows(document: str | None) -> list[dict]:
    """Rows of the first ``sportsTable`` listing on a directory page, header skipped."""
    if not document:
        return []
    try:
        root = parse_html(document)
        table = next((t for t in root.iter("table") if has_class(t, "sportsTable")), None)
        if table is None:
            return []
        out = []
        for idx, tr in enumerate(list(table.iter("tr"))[1:]):
            cells = list(tr.iter("td"))
            player = cells[0].text() if cells else None
            pos = cells[1].text() if len(cells) > 1 else None
            player_id = None
            if cells:
                link = cells[0].first("a")
                if link is not None:
                    player_id = _quoted_token(link.attrs.get("onclick"))
            out.append({"row_idx": idx, "player": player, "pos": pos, "player_id": player_id})
        return out
    except Exception:
        return []


_ROW = re.compile(r"<tr(?:\s[^>]*)?>(.*?)</tr\s*>", re.S | re.I)
_HEAD_CELL = re.compile(r"<th(?:\s[^>]*)?>(.*?)</th\s*>", re.S | re.I)
_DATA_CELL = re.compile(r"<td(?:\s[^>]*)?>(.*?)</td\s*>", re.S | re.I)
_ANY_TAG = re.compile(r"<[^>]*>")
_QUOTED_END = re.compile(r"""=\s*(?:"[^"]*>[^"]*"|'[^']*>[^']*')""")


def _count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


def plain_table_rows(fragment: str) -> list[tuple[list[str], list[str]]] | None:
    """(th texts, td texts) of each row of the log table, if its markup is plain.

    Plain means: the table follows the log element's start, every row and
    cell is closed, and there is no nested table, comment, self-closing tag or
    attribute that holds a ``>``.
    For such markup this equals walking the element tree; anything else gives
    None and the caller uses the tree.
    """
    lower = fragment.lower()
    start = lower.find("<table")
    closes = lower.find("</" + LOG_ELEMENT)
    if start < 0 or (0 <= closes < start):
        return None
    end = lower.find("</table", start)
    if end < 0:
        return None
    body = lower[start:end]
    if (_count(r"<table[\s>]", body) != 1 or "<!--" in body or "/>" in body or _QUOTED_END.search(body)
            or _count(r"<tr[\s>]", body) != _count(r"</tr\s*>", body)
            or _count(r"<td[\s>]", body) != _count(r"</td\s*>", body)
            or _count(r"<th[\s>]", body) != _count(r"</th\s*>", body)):
        return None

    def text(inner: str) -> str:
        return html.unescape(_ANY_TAG.sub("", inner))

    rows = []
    for row in _ROW.finditer(fragment, start, end):
        inner = row.group(1)
        rows.append(([text(c) for c in _HEAD_CELL.findall(inner)],
                     [text(c) for c in _DATA_CELL.findall(inner)]))
    return rows


def _tree_table_rows(document: str) -> list[tuple[list[str], list[str]]]:
    holder = parse_html(document).first(LOG_ELEMENT)
    table = holder.first("table") if holder is not None else None
    if table is None:
        return []
    return [([th.text() for th in tr.iter("th")], [td.text() for td in tr.iter("td")])
            for tr in table.iter("tr")]


def game_log_rows(document: str | None, plain: bool = True) -> list[dict]:
    """Match rows of a game log: header-keyed cells, totals row skipped."""
    if not document:
        return []
    try:
        rows = None
        if plain and re.match(_LOG_START, document.lstrip()):
            rows = plain_table_rows(document)
        if rows is None:
            rows = _tree_table_rows(document)
        if len(rows) < 3:
            return []
        headers = [h.lower().strip() for h in rows[0][0]]
        used = headers[:max(len(cells) for _, cells in rows[2:])]
        unknown = not _KNOWN.issuperset(used)
        out = []
        for idx, (_, cells) in enumerate(rows[2:]):
            record: dict[str, str] = {}
            for name, value in zip(headers, cells):
                record.pop(name, None)
                record[name] = value
            out.append({
                "row_idx": idx,
                "cell_keys": list(record.keys()),
                "cell_values": list(record.values()),
                "short_row": len(cells) < len(headers),
                "page_unknown_key": unknown,
            })
        return out
    except Exception:
        return []


@F.pandas_udf(T.ArrayType(ROSTER_ROW))
def _roster_udf(pages: pd.Series) -> pd.Series:
    return pages.map(roster_rows, na_action=None)


def log_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The match records of each page, in shorter batches than the pages come in."""
    for pages in batches:
        for start in range(0, len(pages), _BATCH_PAGES):
            yield pages.iloc[start:start + _BATCH_PAGES].map(game_log_rows, na_action=None)


@F.pandas_udf(T.ArrayType(LOG_ROW))
def _game_log_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from log_batches(batches)


@F.pandas_udf(T.IntegerType())
def _row_count_udf(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: len(game_log_rows(page)), na_action=None).astype("int32")


def extract_roster(pages: DataFrame) -> DataFrame:
    """One row per listed player of each directory page, goalkeepers included."""
    ship_package(pages.sparkSession)
    spread_pages = spread(pages.select("page_id", "letter", "fetched_at", "html"), ["page_id"])
    return spread_pages.select(
        "page_id", "letter", "fetched_at", F.inline_outer(_roster_udf(F.col("html")))
    ).where(F.col("row_idx").isNotNull()).select(
        "page_id", "letter", "fetched_at", "row_idx", "player", "pos", "player_id")


def _log_fragment(page):
    """The page from its first game-log element on; the rest never leaves the JVM."""
    at = F.regexp_instr(page, F.lit(_LOG_START))
    return F.when(at > 0, F.substring(page, at, F.length(page)))


def page_fragments(pages: DataFrame) -> DataFrame:
    """Page rows with ``html`` replaced by its game-log ``fragment`` (NULL if none)."""
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, _log_fragment(F.col("html")).alias("fragment"))


def parse_tasks(fragments: DataFrame) -> int:
    """Tasks for parsing ``fragments`` and grouping their records: more where there are many pages."""
    n = int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n, -(-fragments.select("capture_id").count() // PAGES_PER_TASK))


def spread(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Hash-partition by ``keys`` over ``tasks`` or the session's shuffle partitions.

    Parsing is CPU-bound Python, so it must not stay in the few tasks a large
    file split gives; the keys also co-locate what the next step groups.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """Header-keyed match records of the given page fragments (no de-duplication).

    ``page_unknown_key`` is true on every record of a page in which some record
    carries a header outside ``LOG_KEYS``; the parser checks the page's headers once.
    """
    ship_package(fragments.sparkSession)
    keep = [c for c in fragments.columns if c != "fragment"]
    parsed = fragments.select(*keep, _game_log_udf(F.col("fragment")).alias("_rows"))
    # inline_outer, then a filter on its output: an inner explode would let the
    # optimizer infer a non-empty filter on the UDF result and evaluate it twice.
    flagged = parsed.select(*keep, F.inline_outer("_rows")).where(F.col("row_idx").isNotNull())
    return flagged.select(
        *keep, "row_idx",
        F.map_from_arrays("cell_keys", "cell_values").alias("cells"),
        "short_row", "page_unknown_key",
    )


def distinct_spread(fragments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each capture once, spread by capture id for parsing.

    De-duplication runs first, so its partial aggregation drops copies inside
    each map task: even a capture stored a huge number of times reaches the
    shuffle at most once per task. The spread then guarantees the parse gets
    all shuffle partitions, however small the input.
    """
    return spread(fragments.dropDuplicates(["capture_id"]), ["capture_id"], tasks)


def parse_game_logs(pages: DataFrame) -> DataFrame:
    """Header-keyed match records of every distinct capture given, parsed in parallel."""
    return parse_fragments(distinct_spread(page_fragments(pages)))


def game_log_row_count(fragment) -> F.Column:
    """Number of match records a page fragment yields (0 for a page without a log)."""
    return _row_count_udf(fragment)


def extract_game_log(pages: DataFrame) -> DataFrame:
    """Match records of stored profile pages; a repeated capture is parsed into one set."""
    cols = ["capture_id", "player_id", "attempt", "panel", "season_idx", "season", "html"]
    return parse_game_logs(pages.select(*cols)).drop("page_unknown_key")
