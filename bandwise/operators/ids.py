"""Row numbering: per group, and a dense 1..N id across a whole table.

A global ``row_number()`` with no partition moves every row into one task.
:func:`sequential_ids` instead range-partitions the table on the ordering
columns (sampled boundaries, so a popular value does not make a hot task
unless the full ordering tuple repeats), sorts inside each partition,
writes that layout to the checkpoint folder, counts rows per partition (one
number per partition reaches the driver), and adds each partition's running
offset to the row's position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.session import ensure_checkpoint_dir


def _asc_nulls_first(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in columns]


def group_row_number(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                     output: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... within each group, in ``order_by`` order (nulls first).

    A ``row_number`` window would put each group whole into one task.  Here
    rows get table-wide positions in (group, order) order, which are
    consecutive inside a group, and the number is the row's position minus
    its group's first position.  The join back to the per-group first
    positions has one row per group on its small side, so adaptive
    execution can split a group that holds a large share of the rows.
    """
    position = "_group_pos"
    positioned = sequential_ids(df, [*partition_by, *order_by], position)
    first = positioned.groupBy(*[F.col(k).alias(f"_g_{k}") for k in partition_by]).agg(
        F.min(position).alias("_group_first"))
    condition = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in partition_by]
    joined = positioned.join(first, condition, "inner")
    return joined.select(*df.columns,
                         (F.col(position) - F.col("_group_first") + 1).cast("int").alias(output))


def window_row_number(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                      output: str = "row_number") -> DataFrame:
    """:func:`group_row_number` as a window, for groups known to be small."""
    window = Window.partitionBy(*partition_by).orderBy(*_asc_nulls_first(order_by))
    return df.withColumn(output, F.row_number().over(window).cast("int"))


def sequential_ids(df: DataFrame, order_by: Sequence[str], output: str = "id",
                   partitions: int | None = None) -> DataFrame:
    """Prepend ``output``: 1..N in ``order_by`` order (ascending, nulls first).

    Rows equal in every ordering column take consecutive ids in some order.
    The ids do not depend on the input's file layout or partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _asc_nulls_first(order_by)
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    counts = sorted(laid_out.groupBy(F.spark_partition_id().alias("pid")).count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["pid"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "pid int, offset long")
    positioned = laid_out.withColumns({
        "_pid": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id(),
    })
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position inside the partition in the lower 33.
    ids = positioned.join(F.broadcast(offset_df), positioned["_pid"] == offset_df["pid"])
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ids.select((F.col("offset") + position + 1).alias(output), *[F.col(c) for c in df.columns])
