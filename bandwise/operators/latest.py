"""Latest record per key.

``groupBy(key).agg(max(struct(order..., rest...)))`` picks, per key, the row
that is greatest in the given column order with nulls lowest (Spark's struct
ordering).  Unlike a ``row_number`` window it aggregates partially before
the shuffle, so a key delivered millions of times costs one row per map
task, not one task holding every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "_latest_record"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: its greatest row by ``order_by``.

    Ties on ``order_by`` are broken by the remaining columns in table order,
    nulls lowest, so the result is deterministic.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias(_PACKED))
    return best.select(*[F.col(c) if c in keys else F.col(_PACKED).getField(c).alias(c)
                         for c in df.columns])


def latest_with_versions(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                         versions: str = "versions") -> DataFrame:
    """:func:`latest_per_key` plus the number of distinct records per key.

    Exact repeats are removed first (an aggregate that also combines map
    side), then one more aggregate both counts and picks per key.
    """
    keys, order_by = list(keys), list(order_by)
    distinct = df.distinct()
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    best = distinct.groupBy(*keys).agg(F.max(packed).alias(_PACKED),
                                       F.count(F.lit(1)).alias(versions))
    return best.select(*[F.col(c) if c in keys else F.col(_PACKED).getField(c).alias(c)
                         for c in df.columns], versions)
