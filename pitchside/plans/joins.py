"""Join-side sizing: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize

# Largest side, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, stage: bool = True) -> DataFrame:
    """Mark a join side for broadcast only when it is measured to be small enough.

    The side is first written as a stage table in the shared folder (unless
    ``stage`` is False because it already is a stored table), then counted,
    and hinted for a broadcast hash join only if it has at most ``max_rows``
    rows; a larger side stays a normal shuffled join side.
    """
    done = materialize(df) if stage else df
    if done.count() <= max_rows:
        return F.broadcast(done)
    return done
