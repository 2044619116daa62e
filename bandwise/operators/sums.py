"""Sums of several columns per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sums(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure per group: ``{column: name of its sum}``.

    Rows with a null key form a group of their own. Null values are skipped,
    and a group without any value sums to null.
    """
    return df.groupBy(*keys).agg(*[F.sum(column).alias(name) for column, name in measures.items()])
