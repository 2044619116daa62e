"""Keyed tables on plain Parquet: create, and merge batches keeping the latest.

The rows are cut into partitions by a number derived from the key (the match
year for match results). A merge reads the partitions that its batch touches
and writes them anew, into a folder of its own. Its last step adds one small
file to the table's log, which says where each of these partitions lies from
now on. Readers follow the log: they see a merge as a whole or not at all, and
one that fails before its last step leaves the table as it was.

Keeping the greatest record is idempotent, so merging a batch a second time
changes nothing. Replaced folders stay for readers that still use them. A
table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandwise.operators.latest import latest_per_key

LOG_SCHEMA = "number long, part int, version string"


def create_keyed_table(spark: SparkSession, path: str) -> None:
    """Create an empty keyed table; one that is already there stays as it is."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{path}/log")


def _current_versions(spark: SparkSession, path: str) -> tuple[dict[int | None, str], int]:
    """Where each partition lies, and the number of the last merge."""
    rows = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").groupBy("part").agg(
        F.max_by("version", "number").alias("version"), F.max("number").alias("number")).collect()
    return {r["part"]: r["version"] for r in rows}, max((r["number"] for r in rows), default=0)


def _read_parts(spark: SparkSession, path: str, schema: StructType, partition: str,
                versions: dict[int | None, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[
        f"{path}/data/{version}/{partition}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"
        for part, version in versions.items()])


def _publish(spark: SparkSession, path: str, number: int, parts: Iterable[int | None], version: str) -> None:
    """Make the partitions of a finished merge the current ones, by a single new file."""
    spark.createDataFrame([(number, part, version) for part in parts], LOG_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_keyed_table(spark: SparkSession, path: str, schema: StructType, partition: str) -> DataFrame:
    """The rows as of the last finished merge."""
    return _read_parts(spark, path, schema, partition, _current_versions(spark, path)[0])


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, schema: StructType,
                 keys: Sequence[str], order_by: Sequence[str], partition: str,
                 partition_value: Column) -> None:
    """Merge ``batch`` into the keyed table at ``path``.

    An unseen key is inserted; a stored row is replaced only by a record
    greater in ``order_by`` (ties broken by the remaining columns).
    ``partition_value`` is a whole number computed from the key columns. Each
    value is a folder, so choose one with few values, such as a year.
    ``batch`` is read twice, first only for these values, and has to hold the same rows both times.
    """
    part = partition_value.cast("int")
    incoming = batch.select(*schema.fieldNames())
    touched = [row[0] for row in incoming.select(part).distinct().collect()]
    if not touched:
        return
    versions, last = _current_versions(spark, path)
    stored = _read_parts(spark, path, schema, partition, {p: v for p, v in versions.items() if p in touched})
    merged = latest_per_key(stored.unionByName(incoming), keys, order_by).withColumn(partition, part)
    version = uuid.uuid4().hex
    # The rebalance hint lets adaptive execution cluster rows by partition
    # value (few files per partition) while splitting an oversized one.
    merged.hint("rebalance", partition).write.partitionBy(partition).parquet(f"{path}/data/{version}")
    _publish(spark, path, last + 1, touched, version)
