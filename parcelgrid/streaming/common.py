"""Shared pieces of the streaming jobs: sources, triggers and batch-id folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelgrid.session import RECOMMENDED_CONF
from parcelgrid.sources.sinks import write_snapshot


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream in file order. ``path`` is a folder or a glob."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """Glob matching the ``name.parquet`` file or folder under ``root``.

    A file stream source needs a folder or a glob; a glob also works when the table is
    a single file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_folder(path: str, batch_id: int) -> str:
    """Folder for one micro-batch's output; rewriting it on replay keeps output exact."""
    return f"{path}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces its own folder."""
    write_snapshot(df, batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


#: Time of the mark that ends a stream for good.
END_OF_TIME = "9999-12-31 00:00:00"


@contextmanager
def stateful(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that stateful processors need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _end_marks(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-end"


def end_marks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stream of end marks ``ts`` that ``finish`` writes."""
    folder = _end_marks(checkpoint)
    # A stream needs the folder when it starts.
    write_snapshot(spark.createDataFrame([], "ts timestamp"), f"{folder}/none")
    return spark.readStream.schema("ts timestamp").parquet(f"{folder}/*")


def judged_times(rows: DataFrame, checkpoint: str, lateness: str) -> DataFrame:
    """Let the times ``ts`` of a stream move its watermark, without losing late rows.

    Spark drops rows whose watermarked time is late before a processor can report them. So one
    copy of each row moves the watermark and ends there, and the other has no such time. Adds
    ``ts_us``. The end mark of ``finish`` moves the watermark too.
    """
    ends = end_marks(rows.sparkSession, checkpoint)
    none = F.lit(None).cast("timestamp")
    marked = rows.withColumn("marks", F.array(none, "ts")).unionByName(
        ends.withColumn("marks", F.array("ts")), allowMissingColumns=True
    )
    return (
        marked.select("*", F.unix_micros("ts").alias("ts_us"), F.explode("marks").alias("mark"))
        .withWatermark("mark", lateness)
        .filter(F.col("mark").isNull())
        .drop("mark", "marks", "ts")
    )


def finish(spark: SparkSession, checkpoint: str) -> None:
    """Write the end mark of a stopped stream; started once more, it decides all that waits."""
    write_snapshot(spark.createDataFrame([(END_OF_TIME,)], "ts string").selectExpr("cast(ts as timestamp) ts"), f"{_end_marks(checkpoint)}/end")
