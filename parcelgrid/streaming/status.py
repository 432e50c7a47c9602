"""Status changes applied continuously from a request stream.

The state is a set of tables beside the checkpoint. ``stored`` holds every parcel with its latest
status and is written once, when the stream starts for the first time. After that each micro-batch
adds the requests that it received or still holds, and the parcels whose status it changed. So a
micro-batch is a few joins and windows over its own requests, whatever the number of parcels, and a
replayed one replaces its own rows.

A request waits until the greatest time seen has passed its own by the allowed lateness, since one
from before it may still arrive. Then the waiting requests are applied in (ts, request_id) order, by
the same rules as the batch job. A current status never expires, so a terminal parcel stays terminal.

A request is ``late``, whatever else is wrong with it, when an earlier micro-batch held a time more
than the allowed lateness after its own. It changes nothing.

``finish`` ends a stream for good: its end mark lets every waiting request pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from parcelgrid.operators import lifecycle
from parcelgrid.operators.integrity import only_keys
from parcelgrid.session import materialize, spread
from parcelgrid.sources.sinks import exists, write_snapshot
from parcelgrid.streaming.common import batch_folder, end_marks, read_batches, stateful, write_batch

DECISION_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("reason", StringType()),
        StructField("parcel_id", LongType()),
        StructField("status_id", IntegerType()),
        StructField("employee_id", LongType()),
        StructField("leg_id", IntegerType()),
        StructField("rls_segment_id", IntegerType()),
        StructField("ts_us", LongType()),
    ]
)

REQUEST_COLUMNS = ["request_id", "ts", "tracking_number", "status_name", "login", "leg_id"]

#: Parcels known to the stream, with the status they had when it started.
KNOWN_PARCELS = "tracking_number string, parcel_id long, stored_status int"


def _store_parcels(parcels: DataFrame, movements: DataFrame, path: str) -> None:
    """Write the parcels and their latest status, unless an earlier start did."""
    if exists(parcels.sparkSession, f"{path}/_SUCCESS"):
        return
    known = parcels.select("tracking_number", F.col("id").cast("long").alias("parcel_id"))
    known = known.join(lifecycle.current_status(movements), "parcel_id", "left")
    write_snapshot(known.select("tracking_number", "parcel_id", F.col("stored_status").cast("int")), path)


def _find_parcels(requests: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Add ``parcel_id`` and ``stored_status`` to requests; null for unknown parcels."""
    spark = requests.sparkSession
    stored = spark.read.schema(KNOWN_PARCELS).parquet(f"{state}/stored").withColumn("registered", F.lit(False))
    later = read_batches(spark, f"{state}/registered", StructType.fromDDL(f"{KNOWN_PARCELS}, batch int"))
    later = later.filter(F.col("batch") <= batch_id).drop("batch").withColumn("registered", F.lit(True))
    named = only_keys(stored.unionByName(later), "tracking_number", requests, "tracking_number")
    one = named.groupBy("tracking_number").agg(F.min(F.struct("registered", "parcel_id", "stored_status")).alias("p"))
    found = one.select("tracking_number", "p.parcel_id", "p.stored_status")
    return requests.join(found, "tracking_number", "left")


def _judge_waiting(waiting: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Apply requests whose time has come to the statuses that earlier micro-batches left."""
    changes = read_batches(
        waiting.sparkSession, f"{state}/current", StructType.fromDDL("parcel_id long, status_id int, batch int")
    )
    changes = only_keys(changes.filter(F.col("batch") < batch_id), "parcel_id", waiting, "parcel_id")
    newest = changes.groupBy("parcel_id").agg(F.max(F.struct("batch", "status_id")).alias("newest"))
    start = waiting.groupBy("parcel_id").agg(F.min("stored_status").alias("stored_status"))
    start = start.join(newest, "parcel_id", "left").select(
        "parcel_id", F.coalesce("newest.status_id", "stored_status").alias("stored_status")
    )
    requests = waiting.drop("stored_status").withColumn("ts", F.timestamp_micros("ts_us"))
    judged = lifecycle.judge_in_order(requests.withColumnRenamed("reason", "lookup_reason"), start)
    return judged.withColumn("ts_us", F.unix_micros("ts"))


def write_movements(decided: DataFrame, stored: DataFrame, sink: str, batch_id: int) -> None:
    """Write one movement for each accepted request of a micro-batch.

    Ids continue after the ``stored`` ones and those of earlier batches, so a replayed batch
    gives the same ids.
    """
    spark = decided.sparkSession
    written = read_batches(spark, sink, StructType([StructField("id", LongType()), StructField("batch", LongType())]))
    known = stored.select("id").union(written.filter(F.col("batch") < batch_id).select("id"))
    accepted = decided.withColumn("ts", F.timestamp_micros("ts_us"))
    write_batch(lifecycle.movements_from_requests(accepted, known), sink, batch_id)


def start_status_changes(
    requests: DataFrame,
    parcels: DataFrame,
    movements: DataFrame,
    statuses: DataFrame,
    employees: DataFrame,
    legs: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "24 hours",
    movement_sink: str | None = None,
    registered: DataFrame | None = None,
) -> StreamingQuery:
    """Start the stream; decisions are written per micro-batch under ``sink``, and one
    movement for each accepted request under ``movement_sink``.

    ``parcels`` and ``movements`` are read when the stream starts for the first time. Parcels
    registered later come from ``registered``, a stream with their ``id`` and ``tracking_number``.
    """
    spark = requests.sparkSession
    state = f"{checkpoint.rstrip('/')}-state"
    last = materialize(movements.agg(F.max("id").alias("id")))
    _store_parcels(parcels, movements, f"{state}/stored")
    arriving = requests.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])
    arriving = arriving.withColumn("parcel_id", F.lit(None).cast("long"))
    if registered is not None:
        new = registered.select("tracking_number", F.col("id").cast("long").alias("parcel_id"))
        arriving = arriving.unionByName(new, allowMissingColumns=True)
    arriving = arriving.unionByName(end_marks(spark, checkpoint), allowMissingColumns=True)

    def stored_batch(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(batch_folder(f"{state}/{name}", batch_id))

    def passed(latest: int | None) -> Column:
        """The time before which requests are late once ``latest`` was seen."""
        return F.unix_micros(F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"INTERVAL {lateness}"))

    def judge(rows: DataFrame, batch_id: int) -> None:
        # Read back, the rows belong to the caller's session, whose joins adapt to their size.
        write_batch(rows, f"{state}/arrived", batch_id)
        rows = stored_batch("arrived", batch_id)
        before = stored_batch("seen", batch_id - 1).first()[0] if batch_id else None
        times = [before, rows.agg(F.max(F.unix_micros("ts"))).first()[0]]
        latest = max((t for t in times if t is not None), default=None)
        write_batch(spark.createDataFrame([(latest,)], "latest long"), f"{state}/seen", batch_id)
        if registered is not None:
            new = rows.filter(F.col("request_id").isNull() & F.col("parcel_id").isNotNull())
            new = new.select("tracking_number", "parcel_id", F.lit(None).cast("int").alias("stored_status"))
            write_batch(new, f"{state}/registered", batch_id)

        requests = rows.filter(F.col("request_id").isNotNull()).drop("parcel_id")
        named = lifecycle.resolve_status_names(requests, statuses, employees, legs)
        found = _find_parcels(named, state, batch_id).withColumn("ts_us", F.unix_micros("ts"))
        reason = (
            F.when(F.col("ts_us") < passed(before), F.lit("late"))
            .when(F.col("parcel_id").isNull(), F.lit("unknown_parcel"))
            .otherwise(F.col("lookup_reason"))
        )
        held = found.withColumn("reason", reason).select(*DECISION_SCHEMA.fieldNames(), "stored_status")
        if batch_id:
            held = held.unionByName(stored_batch("requests", batch_id - 1).filter(~F.col("due")).drop("due"))
        due = F.col("reason").isNotNull() | F.coalesce(F.col("ts_us") < passed(latest), F.lit(False))
        write_batch(held.withColumn("due", due), f"{state}/requests", batch_id)

        settled = stored_batch("requests", batch_id).filter("due").drop("due")
        refused = settled.filter(F.col("reason").isNotNull())
        judged = _judge_waiting(settled.filter(F.col("reason").isNull()), state, batch_id)
        columns = [F.col(f.name).cast(f.dataType) for f in DECISION_SCHEMA]
        write_batch(refused.select(*columns).unionByName(judged.select(*columns)), sink, batch_id)

        decided = spark.read.schema(DECISION_SCHEMA).parquet(batch_folder(sink, batch_id))
        if movement_sink:
            write_movements(decided, last, movement_sink, batch_id)
        changed = decided.filter(F.col("reason").isNull()).groupBy("parcel_id")
        changed = changed.agg(F.max(F.struct("ts_us", "request_id", "status_id")).alias("last"))
        write_batch(changed.select("parcel_id", "last.status_id"), f"{state}/current", batch_id)

    with stateful(spark):
        return (
            arriving.writeStream.foreachBatch(judge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def tracking_board(
    stored: DataFrame, added: DataFrame, parcels: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Tracking number, current status and number of movements of each parcel with movements.

    Movements ``added`` by the stream count as later than the ``stored`` ones. Copies of a
    movement count once.
    """
    columns = ["parcel_id", "id", "status_id", "event_timestamp"]
    moves = stored.select(*columns, F.lit(False).alias("added")).unionByName(
        added.select(*columns, F.lit(True).alias("added"))
    )
    # One shuffle by parcel serves the removal of copies and the counts.
    moves = spread(moves, "parcel_id").dropDuplicates(["parcel_id", "id"])
    current = moves.groupBy("parcel_id").agg(
        F.max_by(
            F.struct("status_id", "event_timestamp"), F.struct("added", "event_timestamp", "id")
        ).alias("last"),
        F.count(F.lit(1)).alias("movements"),
    )
    names = statuses.select(F.col("id").alias("status_id"), "status_name")
    numbers = parcels.select(F.col("id").alias("parcel_id"), "tracking_number")
    return (
        current.select("parcel_id", "last.*", "movements")
        .join(names, "status_id", "left")
        .join(numbers, "parcel_id", "left")
        .select(
            "parcel_id",
            "tracking_number",
            "status_name",
            F.col("event_timestamp").alias("changed_at"),
            "movements",
        )
    )
