"""Session helpers: recommended settings, the shared checkpoint folder and fresh scratch
locations in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Settings the jobs are designed for. Adaptive execution re-plans joins and partition
#: counts from measured sizes and splits skewed join partitions; UTC keeps business times
#: and request times comparable; RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder (cluster settings still win when
    they are given explicitly after this call)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep streaming state there, so it must be a shared
    file system path (HDFS, S3, ...) on a cluster. The setting is read from the session;
    when only the configuration is set, the SparkContext is pointed at it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that checkpoint or stream"
        )
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a result feeds several outputs, so that it is computed once and a lost
    executor does not force a replay of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that one task may hold in memory to sort or group them.
TASK_ROWS = 1_000_000


def partitions_for(table: DataFrame) -> int:
    """Number of partitions for the rows of a stored table: the more rows, the more partitions.

    Without a number, adaptive execution merges well-compressed partitions until a task holds
    several million rows.
    """
    fewest = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(fewest, table.count() // TASK_ROWS + 1)


def spread(table: DataFrame, key: str) -> DataFrame:
    """Partition a stored table by ``key``, into more partitions the more rows it has."""
    return table.repartition(partitions_for(table), key)
