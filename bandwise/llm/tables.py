"""Reading tables, cutting lineage and spreading rows, shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows, written to the cluster's checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt evenly over tasks, so that a join after this shuffles both sides.

    Adaptive execution splits a hot key of a join only where the join has
    shuffled both sides itself, not where one comes grouped from an aggregate.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, partitions // 4))


def column_names(df: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Only the wanted columns, renamed: ``{new name: column}``; others cannot clash with new ones."""
    return df.select(*[F.col(f"`{column}`").alias(name) for name, column in wanted.items()])
