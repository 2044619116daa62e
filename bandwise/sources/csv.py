"""CSV sources: header files read with a declared schema (or inferred types).

Declared schemas avoid the extra pass that type inference makes over every
file, and ``FAILFAST`` turns a malformed row into an error instead of a
silently nulled record.  With ``multiLine`` off (the default) Spark splits
large files across tasks; turn it on only for exports that hold line breaks
inside quoted fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandwise.sources.schemas import MATCH_RESULTS, SCHEMAS

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             **options) -> DataFrame:
    """Read header CSV files; types are inferred unless ``schema`` is given.

    Inference reads the data twice and turns a column holding one ``NA``
    into strings; pass ``nullValue="NA"`` or a schema for such exports.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def load_sources(spark: SparkSession, paths: Mapping[str, str],
                 schemas: Mapping[str, StructType] | None = None, validate: bool = True,
                 **options) -> dict[str, DataFrame]:
    """Read several CSV exports at once, failing as a whole.

    Every path is resolved before any frame is returned, so a missing
    source raises here.  Reads use ``FAILFAST``; with ``validate`` (the
    default) every field of every source is parsed in one job before the
    frames are returned, so a malformed value anywhere fails the whole load.
    Later jobs read only the columns they need and would not see it.
    """
    schemas = SCHEMAS if schemas is None else schemas
    options = {"mode": "FAILFAST", **options}
    frames = {}
    for name, path in paths.items():
        frames[name] = csv_scan(spark, path, schemas.get(name), **options)
    if validate:
        validate_sources(frames)
    return frames


def validate_sources(frames: Mapping[str, DataFrame]) -> dict[str, int | None]:
    """Parse every field of every frame in one job; raise on the first failure.

    Each source is reduced to one checksum of all its columns, which Spark
    cannot compute without parsing every field; only one number per source
    reaches the driver.
    """
    parts = [df.select(F.lit(name).alias("source"),
                       F.bit_xor(F.xxhash64(*df.columns)).alias("checksum"))
             for name, df in frames.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return {row["source"]: row["checksum"] for row in combined.collect()}


def source_summary(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: name, rows read and number of columns.

    All counts run in one job, so one unreadable source fails the whole
    summary and nothing partial is returned.
    """
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("source"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in frames.items()]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def read_results_csv(spark: SparkSession, path: str, null_value: str = "NA",
                     timestamp_format: str = ISO_TIMESTAMP, **options) -> DataFrame:
    """Match results from header CSV where ``null_value`` marks a null field."""
    return csv_scan(spark, path, MATCH_RESULTS, nullValue=null_value,
                    timestampFormat=timestamp_format, mode="FAILFAST", **options)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as header CSV files, replacing the folder.

    Outer white space of text is kept (Spark's writer trims it by default).
    """
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **options}
    writer = df.write.mode("overwrite").option("header", True)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)
