"""Streaming audit logs: the masked change log and the login log.

Both are stateless projections of the batch jobs. A repeated delivery is dropped however late
it comes, without the stream remembering any id: the log itself is the index of seen ids. It is
stored in blocks of ids, and a micro-batch is compared only with the blocks that its own ids
fall into, so neither the state nor the cost of a batch grows with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelgrid.operators import audit
from parcelgrid.sources.sinks import exists, write_partitions

#: Ids that share a block of the log.
BLOCK_IDS = 1_000_000


def change_log_stream(changes: DataFrame) -> DataFrame:
    return audit.change_audit_log(changes)


def login_log_stream(events: DataFrame) -> DataFrame:
    return audit.log_logins(events.filter(F.col("kind") == "login"))


def append_unseen(rows: DataFrame, batch_id: int, log: str, key: str) -> None:
    """Append the rows of one micro-batch whose ``key`` no earlier micro-batch has logged.

    A replay of the micro-batch replaces what its first attempt wrote.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates([key]).withColumn("id_block", F.floor(F.col(key) / BLOCK_IDS)).persist()
    try:
        touched = [f"{log}/id_block={r[0]}" for r in rows.select("id_block").distinct().collect()]
        stored = [path for path in touched if exists(spark, path)]
        new = rows
        if stored:
            logged = spark.read.option("basePath", log).parquet(*stored).filter(F.col("batch") != batch_id)
            new = rows.join(logged.select(key), key, "left_anti")
        if touched:
            write_partitions(new.withColumn("batch", F.lit(batch_id)), log, ["id_block", "batch"])
    finally:
        rows.unpersist()


def start_log(
    rows: DataFrame, key: str, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to the log in the folder ``log``, each ``key`` once."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: append_unseen(batch, batch_id, log, key))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
