"""Rule-based row validation.

Every row keeps all its columns and gains ``reasons``: the names of the rules
it breaks, in rule order (empty when it passes), and ``accepted``.  A rule is
a boolean column that is true when the row *fails*; a null outcome counts as
passing, so rules are written to be explicit about nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                reasons: str = "reasons", accepted: str = "accepted") -> DataFrame:
    fired = F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in rules])
    return (df.withColumn(reasons, F.filter(fired, lambda r: r.isNotNull()))
              .withColumn(accepted, F.size(F.col(reasons)) == 0))
