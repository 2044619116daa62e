"""Column-level steps: drop, derive, default, filter, recode, project.

Each takes a DataFrame and returns one, so they chain with
``DataFrame.transform``.  None of them shuffles; Catalyst collapses the
projections and pushes the filters below them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwise.functions.bounds import lower_bound, upper_bound


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, replacing any column of the same name."""
    return df.withColumns(dict(exprs))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Give each named column its own default where it is null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_min(df: DataFrame, column: str, minimum) -> DataFrame:
    """Keep rows whose ``column`` is at least ``minimum``; nulls drop out."""
    return df.where(F.col(column) >= F.lit(minimum))


def recode(column: Column | str, mapping: Mapping[object, object]) -> Column:
    """Whole-value, case-sensitive rewrite; other values and null pass."""
    column = F.col(column) if isinstance(column, str) else column
    expr = None
    for old, new in mapping.items():
        expr = (F.when(column == F.lit(old), F.lit(new)) if expr is None
                else expr.when(column == F.lit(old), F.lit(new)))
    return column if expr is None else expr.otherwise(column)


def recode_values(df: DataFrame, column: str, mapping: Mapping[object, object]) -> DataFrame:
    return df.withColumn(column, recode(column, mapping))


def select_columns(df: DataFrame, columns: Iterable[str] | Mapping[str, str]) -> DataFrame:
    """Project columns in order; a mapping renames ``source -> alias``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(alias) for src, alias in columns.items()])
    return df.select(*columns)


def split_bounds(df: DataFrame, column: str, lower: str = "lower_bound",
                 upper: str = "upper_bound", sep: str = "-") -> DataFrame:
    """Parse a range label into two int columns; unreadable pieces are null."""
    return df.withColumns({lower: lower_bound(column, None, sep),
                           upper: upper_bound(column, None, sep)})


def first_token(column: Column | str, pattern: str = "([A-Za-z]+)", group: int = 1) -> Column:
    """First match of ``pattern``: empty string when none, null for null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.regexp_extract(column, pattern, group)


def extract_token(df: DataFrame, column: str, output: str,
                  pattern: str = "([A-Za-z]+)", group: int = 1) -> DataFrame:
    return df.withColumn(output, first_token(column, pattern, group))


def truncated_ratio_expr(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` truncated toward zero as int.

    A zero or null divisor, or a quotient outside the int range, gives null
    instead of raising under ANSI mode.
    """
    return F.try_divide(numerator, denominator).try_cast("int")


def truncated_ratio(df: DataFrame, numerator: str, denominator: str, output: str) -> DataFrame:
    return df.withColumn(output, truncated_ratio_expr(numerator, denominator))


def decade_of(date: Column | str) -> Column:
    """Decade of a date as int (1959-12-31 -> 1950); null stays null."""
    year = F.year(date)
    return (year - year % 10).cast("int")


def decade_bucket(df: DataFrame, date: str = "date", output: str = "decade") -> DataFrame:
    return df.withColumn(output, decade_of(date))
