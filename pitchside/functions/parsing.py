"""Text-to-value expressions for game-log cells: numbers, dates and matchups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[\s\u00a0]*"
DECIMAL_PATTERN = rf"^{_WS}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){_WS}$"
INTEGER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}$"
SEASON_PATTERN = r"^([0-9]+)-([0-9]+)$"
DAY_PATTERN = rf"^{_WS}([A-Za-z]{{3}}) +([0-9]{{1,2}}){_WS}$"

# English month abbreviations, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

DEFAULT_START_MONTH = 8


NBSP = "\u00a0"
# Characters a decimal number may consist of, white space around it included.
DECIMAL_CHARS = "0123456789.+- \t\n\r\f\u000b" + NBSP


def parse_decimal(text: Column) -> Column:
    """A decimal number with optional sign and surrounding white space, else NULL.

    Spark's cast would also accept ``NaN``, ``Infinity``, exponents and type
    suffixes; any such letter makes the value invalid here. Same result as
    matching ``DECIMAL_PATTERN``, without a regular expression per value.
    """
    only_number_chars = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    return F.when(only_number_chars, F.translate(text, NBSP, " ").try_cast("double"))


def parse_integer(text: Column) -> Column:
    """An integer with optional sign and surrounding white space, else NULL (also on overflow).

    Spark's string-to-int cast trims white space and refuses anything else, so
    it equals matching ``INTEGER_PATTERN`` once no-break spaces are plain spaces.
    """
    return F.translate(text, NBSP, " ").try_cast("int")


def _month_number(abbrev: Column) -> Column:
    lowered = F.lower(abbrev)
    expr = F.lit(None).cast("int")
    for i, name in enumerate(MONTHS, start=1):
        expr = F.when(lowered == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def resolve_match_date(date_text: Column, season: Column,
                       start_month: int = DEFAULT_START_MONTH) -> Column:
    """Calendar date of a year-less ``Mon d`` given a ``YYYY-YYYY`` season label.

    Months from ``start_month`` on take the season's first year, earlier
    months its second. Impossible days (Feb 29 in a common year) give NULL.
    """
    first = F.regexp_extract(season, SEASON_PATTERN, 1)
    second = F.regexp_extract(season, SEASON_PATTERN, 2)
    month = _month_number(F.regexp_extract(date_text, DAY_PATTERN, 1))
    day = F.regexp_extract(date_text, DAY_PATTERN, 2)
    year = F.when(month >= F.lit(start_month), first).otherwise(second)
    iso = F.format_string("%s-%02d-%s", year, month, F.lpad(day, 2, "0"))
    ok = (first != F.lit("")) & month.isNotNull() & (day != F.lit(""))
    return F.when(ok, F.try_to_date(iso, "y-MM-dd"))


def matchup(team_text: Column, opp_text: Column) -> tuple[Column, Column, Column]:
    """(team, opp, venue) from raw cells: first three characters of the team, last
    three of the opponent, and ``A`` when the opponent starts with ``@``."""
    present = team_text.isNotNull() & opp_text.isNotNull()
    team = F.when(present, F.substring(team_text, 1, 3))
    opp = F.when(present, F.right(opp_text, F.lit(3)))
    venue = F.when(present, F.when(opp_text.startswith("@"), F.lit("A")).otherwise(F.lit("H")))
    return team, opp, venue
