"""Column names and types of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 per-match counters that pass through from the game log unchanged.
PASSTHROUGH_COUNTERS = (
    "s", "sot", "kp", "cos", "acnc", "tkw", "interceptions", "bs", "clr",
    "aer", "dis", "erg", "yc", "rc", "pkm", "pkd", "og", "gao",
)

# Stored fact table, one row per player per match, in stored column order.
FACT_FIELDS = (
    ("id", T.LongType()),
    ("player_id", T.StringType()),
    ("season", T.StringType()),
    ("player", T.StringType()),
    ("pos", T.StringType()),
    ("match_date", T.DateType()),
    ("team", T.StringType()),
    ("opp", T.StringType()),
    ("venue", T.StringType()),
    ("score", T.StringType()),
    ("minutes", T.IntegerType()),
    ("fpts", T.DoubleType()),
    ("ghost_fpts", T.DoubleType()),
    ("adjusted_fpts", T.DoubleType()),
    ("adjusted_ghost_fpts", T.DoubleType()),
    ("goals", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("clean_sheets", T.IntegerType()),
) + tuple((name, T.IntegerType()) for name in PASSTHROUGH_COUNTERS)

FACT_COLUMNS = tuple(name for name, _ in FACT_FIELDS)
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

# Every integer counter of a match, in stored order.
COUNTER_COLUMNS = ("goals", "assists", "clean_sheets") + PASSTHROUGH_COUNTERS

# The situation that decides how hard a match was.
SITUATION_KEYS = ("season", "opp", "pos", "venue")

# Header names a game-log record may carry; any other header makes its page unloadable.
LOG_KEYS = (
    "date", "team", "opp", "score", "min", "fpts", "g", "at", "cs", "s", "sot", "kp", "cos",
    "acnc", "tkw", "int", "bs", "clr", "aer", "dis", "erg", "yc", "rc", "pkm", "pkd", "og", "gao",
)

# Fact column fed by each game-log header whose name differs from the column.
RENAMED_LOG_KEYS = {
    "minutes": "min",
    "goals": "g",
    "assists": "at",
    "clean_sheets": "cs",
    "interceptions": "int",
}
