"""Ordered look-backs per key without a per-key window.

A ``Window.partitionBy(key)`` sends every row of a key to one task, so one
key holding a large share of the table becomes one long task.  Here rows get
table-wide positions in (key, order) order from :func:`sequential_ids` (a
range-partitioned sort whose boundaries split even a single key across
tasks); positions are consecutive within a key, so "the row ``k`` places
earlier in the same key" is an equi-join on ``(key, position - k)``, whose
join keys are unique and therefore never skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.operators.ids import sequential_ids


def ordered_positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                      output: str = "pos") -> DataFrame:
    """``df`` with table-wide positions in (keys, order_by) order, nulls first."""
    return sequential_ids(df, [*keys, *order_by], output)


def over_preceding(df: DataFrame, keys: Sequence[str], pos: str, depth: int,
                   aggregates: dict[str, Column], block: int = 65_536) -> DataFrame:
    """``df`` with aggregates over the rows 1..``depth`` places before each row in its key.

    Positions are cut into blocks, and each block also gets copies of the
    ``depth`` rows before it. A window then needs only the rows of one key in
    one block, so the rows of a busy key spread over many tasks.
    """
    if depth > block:
        raise ValueError("a block must hold at least depth rows")
    place = F.pmod(F.col(pos) - 1, F.lit(block))
    own = ((F.col(pos) - 1 - place) / block).cast("long")
    copied = df.withColumn("_block", F.explode(
        F.when(place >= block - depth, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("_block", *keys).orderBy(pos).rowsBetween(-depth, -1)
    return copied.withColumns({name: value.over(before) for name, value in aggregates.items()}) \
        .where(F.col("_block") == own).drop("_block")


def previous_row(df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``prev_<c>`` from the row one place earlier in its key (null for the first)."""
    earlier = df.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                        (F.col(pos) + 1).alias("_next_pos"),
                        *[F.col(c).alias(f"prev_{c}") for c in columns])
    condition = [df[k] == earlier[f"_k_{k}"] for k in keys] + [df[pos] == earlier["_next_pos"]]
    joined = df.join(earlier, condition, "left")
    return joined.drop(*[f"_k_{k}" for k in keys], "_next_pos")
