"""Streaming movement ingest and the current status of every parcel.

* Ingest: repeated movement ids are dropped by a stateful de-duplication; every
  micro-batch is judged with the batch checks against the static lookups and written
  to an accepted and a rejected folder named by the batch id, so a replayed batch
  overwrites its own output instead of adding to it.
* Current status: a streaming aggregation keeps the latest (event_timestamp, id)
  movement per parcel in checkpointed state. Each micro-batch appends the parcels
  whose status changed (update mode); the status table is the latest row per parcel
  over those appends, so late movements never move a status backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelgrid.operators import loading
from parcelgrid.operators.metrics import TERMINAL_STATUSES
from parcelgrid.streaming.common import write_batch

INGEST_COLUMNS = ["id", "parcel_id", "status_id", "event_timestamp", "reason"]


def start_movement_ingest(
    movements: DataFrame,
    parcels: DataFrame,
    legs: DataFrame,
    employees: DataFrame,
    segments: DataFrame,
    statuses: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
) -> StreamingQuery:
    def judge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read by several actions below; it is computed once.
        batch = batch.persist()
        try:
            judged = loading.validate_movements(batch, parcels, legs, employees, segments, statuses).persist()
            write_batch(judged.filter(F.col("reason").isNull()), accepted_path, batch_id)
            write_batch(judged.filter(F.col("reason").isNotNull()), rejected_path, batch_id)
            judged.unpersist()
        finally:
            batch.unpersist()

    return (
        movements.dropDuplicates(["id"])
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_latest_status(movements: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    latest = movements.groupBy("parcel_id").agg(
        F.max_by(
            F.struct("status_id", "event_timestamp", "id"), F.struct("event_timestamp", "id")
        ).alias("m")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select("parcel_id", "m.status_id", "m.event_timestamp", F.col("m.id").alias("movement_id")),
            table_path,
            batch_id,
        )

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_status(spark: SparkSession, table_path: str, statuses: DataFrame) -> DataFrame:
    """The status table: the newest appended row per parcel, with status names."""
    rows = spark.read.parquet(table_path)
    latest = rows.groupBy("parcel_id").agg(
        F.max_by(F.struct("status_id", "event_timestamp"), F.struct("event_timestamp", "movement_id")).alias("m")
    )
    names = statuses.select(F.col("id").alias("status_id"), "status_name")
    return (
        latest.select("parcel_id", "m.status_id", "m.event_timestamp")
        .join(names, "status_id", "left")
        .select(
            "parcel_id",
            "status_id",
            "status_name",
            "event_timestamp",
            F.col("status_id").isin(*TERMINAL_STATUSES).alias("is_terminal"),
        )
    )
