"""Helpers for reading tables as streams and running stream writers.

Each service returns a writer without a trigger. Start it with `.trigger(processingTime=...).start()`
to keep it running, or pass it to `catch_up` from a scheduled job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.runtime import materialize
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sources.files import Folder
from lakeferry.sources.lake import restore_column_order
from lakeferry.sources.schemas import SCHEMAS

# A large backlog is processed in micro-batches of this size, each checkpointed so the query can resume.
BYTES_PER_MICRO_BATCH = 256 * 1024**3
# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"
_POLL_SECONDS = 0.05


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    bytes_per_micro_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream, using `schema` or the table's declared schema."""
    read_schema = schema or SCHEMAS[name]
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_micro_batch
    )
    # The file source needs a plain path for partition discovery, but a glob pattern to read a single file.
    stem = name if Folder(spark, folder).is_folder(f"{name}.parquet") else f"{{{name}}}"
    return restore_column_order(
        reader.schema(read_schema).parquet(f"{folder}/{stem}.parquet"), read_schema
    )


def build_upsert_writer(
    updates: DataFrame, table: ParquetTable, key_columns: Sequence[str], checkpoint: str
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate into `table`. Micro-batch replays are idempotent."""
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch_df, _: table.upsert(materialize(batch_df), key_columns)
        )
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the writer's checkpoint, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def interrupt(writer: DataStreamWriter) -> None:
    """Simulate a failure by starting the query and stopping it as soon as it begins processing a micro-batch."""
    # The first micro-batch starts immediately; the long interval only prevents a second one from starting.
    query = writer.trigger(processingTime="1 day").start()
    try:
        while not (
            query.status["isDataAvailable"]
            or query.lastProgress
            or query.awaitTermination(_POLL_SECONDS)
        ):
            pass
    finally:
        query.stop()
