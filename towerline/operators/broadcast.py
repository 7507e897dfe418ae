"""Broadcasting behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every task; beyond it the
# join falls back to a shuffle, which adaptive execution may still turn into
# a broadcast once real sizes are known.
MAX_BROADCAST_ROWS = 1_000_000
# Lists of subscriber ids carry 64-character keys, so their bound is lower
# (about 25 MB of keys per task).
MAX_BROADCAST_IDS = 250_000


def within_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      known_small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count runs over the (small) dimension alone; ``known_small`` passes
    a check already made on the table ``df`` was reduced from.  Larger inputs
    are returned unmarked so the planner picks a shuffled join.
    """
    small = within_rows(df, max_rows) if known_small is None else known_small
    return F.broadcast(df) if small else df
