"""Size checks that guard every broadcast.

A side is broadcast only after counting it against a row bound; the count
reads at most ``max_rows + 1`` rows of its input's result. Where that input
is itself an aggregate, the check costs as much as the aggregate.  Beyond the bound the caller takes a shuffle
based plan instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that the jobs will ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
# The same for a vector: rows of one key and one number.
VECTOR_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Without the hint the planner (and adaptive execution, from the measured
    shuffle size) still chooses between a broadcast and a sort-merge join.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def broadcast_vector(vector: DataFrame, rows: int) -> DataFrame:
    """The vector of an iterative solver, of known length, broadcast unless it is too long.

    A large table that joins it in every step then stays where it is.
    """
    return F.broadcast(vector) if rows <= VECTOR_BROADCAST_ROWS else vector
