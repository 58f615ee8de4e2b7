"""Scoring expressions: ghost points and the two-place rounding of adjusted points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per goal, assist and clean sheet by position; any other position,
# NULL included, uses DEFAULT_WEIGHTS.
POSITION_WEIGHTS = {
    "D": (10, 8, 6),
    "M": (9, 6, 1),
}
DEFAULT_WEIGHTS = (9, 6, 0)


def _weight(pos: Column, index: int) -> Column:
    expr = F.lit(DEFAULT_WEIGHTS[index])
    for code, weights in POSITION_WEIGHTS.items():
        expr = F.when(pos == F.lit(code), F.lit(weights[index])).otherwise(expr)
    return expr


def ghost_points(fpts: Column, goals: Column, assists: Column, clean_sheets: Column,
                 pos: Column) -> Column:
    """Points not owed to goals, assists or clean sheets; NULL if any input is NULL.

    Position compares exactly (case counts). Not rounded; may be negative.
    """
    return (
        fpts.cast("double")
        - goals * _weight(pos, 0)
        - assists * _weight(pos, 1)
        - clean_sheets * _weight(pos, 2)
    )


def round2_half_even(x: Column) -> Column:
    """Round to two places, ties to even, with negative zero turned into zero."""
    r = F.rint(x * F.lit(100.0)) / F.lit(100.0)
    return F.when(r == F.lit(0.0), F.lit(0.0)).otherwise(r)
