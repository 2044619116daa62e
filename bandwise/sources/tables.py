"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwise.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of files).

    Known tables are read with their declared schema so that no footer has
    to be inspected up front; Catalyst still prunes columns and pushes
    filters into the scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the football tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def goals(self) -> DataFrame:
        return self.read("goalscorers")

    @property
    def results(self) -> DataFrame:
        return self.read("match_results")

    @property
    def segments(self) -> DataFrame:
        return self.read("minute_segments")

    @property
    def competitions(self) -> DataFrame:
        return self.read("tournament_competitions")
