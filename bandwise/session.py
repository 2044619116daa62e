"""Session construction and shared storage locations.

Jobs never pick a machine-local scratch folder: anything they persist goes
below the folder the cluster names in ``spark.checkpoint.dir`` or, when that
is unset, below the SQL warehouse folder, which a cluster keeps on shared
storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "bandwise",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so
    that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, bytes_per_partition: int = 256 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """Shuffle partition count that keeps each partition near ``bytes_per_partition``.

    For 100 TB of input at 256 MB per partition this gives about 400,000; set
    it as ``spark.sql.shuffle.partitions`` and let adaptive execution merge
    the partitions that a selective plan leaves small.
    """
    return max(minimum, -(-int(input_bytes) // int(bytes_per_partition)))


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for tables, exports and stream checkpoints.

    It comes from the settings alone, so every session finds what another wrote.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_root`."""
    return _join(shared_root(spark), *parts)


def fresh_shared_path(spark: SparkSession, prefix: str) -> str:
    """A path below :func:`shared_root` that no earlier run has used."""
    return shared_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
