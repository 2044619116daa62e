"""Exports of the feed tables to partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from bandwise.functions.columns import decade_of
from bandwise.session import shared_path
from bandwise.sources.schemas import GOALSCORERS
from bandwise.sources.sinks import write_partitioned
from bandwise.sources.tables import Tables

GOALS_BY_DECADE = StructType(list(GOALSCORERS.fields) + [StructField("decade", IntegerType())])


def export_goals_by_decade(goals: DataFrame, path: str) -> DataFrame:
    """Write every goal row to ``path/decade=<d>/``, replacing the folder.

    The rebalance hint clusters rows by decade before the write, so each
    decade gets few files, while adaptive execution splits a decade that
    holds a large share of the rows over several tasks.  The folder is read
    back; partition pruning on ``decade`` keeps per-decade reads cheap.
    """
    keyed = goals.withColumn("decade", decade_of("date"))
    write_partitioned(keyed.hint("rebalance", "decade"), path, ["decade"])
    return goals.sparkSession.read.schema(GOALS_BY_DECADE).parquet(path)


def goals_partitioned_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_goals_by_decade(Tables(spark, data_dir).goals,
                                  shared_path(spark, "exports", "goals_by_decade"))


GOALS_PARTITIONED_EXPORT_SQL = """
SELECT *, CAST(year(date) - year(date) % 10 AS INTEGER) AS decade FROM goalscorers"""
