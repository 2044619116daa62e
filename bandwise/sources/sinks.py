"""Writers: catalog tables and partitioned folders.

Writes go through the DataFrame writer so that the cluster's file committer
handles task retries; a lost executor re-runs its tasks and only committed
task output becomes visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bandwise.session import shared_path


def table_location(df: DataFrame, name: str) -> str:
    """Where a table's files live: ``tables/<name>`` below the shared root."""
    return shared_path(df.sparkSession, "tables", name.replace(".", "/"))


def table_overwrite(df: DataFrame, name: str, format: str = "parquet",
                    path: str | None = None) -> None:
    """Create catalog table ``name`` or replace all of its rows.

    The table is registered with an explicit location on shared storage, so
    a later run in a new session (whose catalog may not know the table yet)
    replaces the files instead of refusing to create a managed table over
    an existing folder.  Parquet overwrite is not atomic: readers during the
    write may see a partial table.  Pass ``format="delta"`` where Delta Lake
    is installed.
    """
    (df.write.format(format).mode("overwrite")
       .option("path", path or table_location(df, name)).saveAsTable(name))


def save_table(df: DataFrame, name: str, format: str = "parquet", path: str | None = None) -> DataFrame:
    """:func:`table_overwrite`, then return the saved table for further use."""
    table_overwrite(df, name, format, path)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str, format: str = "parquet", path: str | None = None) -> None:
    (df.write.format(format).mode("append")
       .option("path", path or table_location(df, name)).saveAsTable(name))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      format: str = "parquet") -> None:
    """Replace the whole folder with ``df`` split into one subfolder per value."""
    (df.write.format(format).mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by).save(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         format: str = "parquet") -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (df.write.format(format).mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))
