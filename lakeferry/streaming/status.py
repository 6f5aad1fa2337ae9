"""Status tables maintained by streaming aggregations.

Rows can arrive days late and must still be counted, so there is no watermark and state is never evicted.
State holds one small entry per file or per slice and hour; use the RocksDB state store on a cluster.
"""

from collections.abc import Mapping
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.functions.predicates import is_soft_deleted, is_pending
from lakeferry.model import BATCH, DELETE_FLAG, SLICE_COLUMN
from lakeferry.operators.combine import union_with_label
from lakeferry.operators.outcomes import FILE_KEY, build_journal_updates
from lakeferry.plans.pending import get_active_configurations
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS
from lakeferry.streaming.streams import stream_table, build_upsert_writer


def work_queue(
    file_log: DataFrame,
    journal: DataFrame,
    load_config: DataFrame,
    path: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Enqueue each file for its published tables once its file log row and a pending journal row have arrived.

    The two streams are combined with a union and an aggregation instead of a stream-stream join. This
    removes duplicates before the shuffle and keeps them out of the state; a join would store and match them all.
    """
    active_configs = get_active_configurations(load_config).select(
        "source_system",
        col("source_object_name").alias("pattern_name"),
        "publish_tablename",
    )
    received_files = file_log.join(
        active_configs, ["source_system", "pattern_name"]
    ).select(
        "file_id",
        col("parent_batch_id").alias(BATCH),
        struct("source_system", "publish_tablename").alias("load"),
    )
    pending_files = journal.filter(is_pending()).select(
        "file_id", BATCH, lit(True).alias("ready")
    )
    queued_files = (
        received_files.unionByName(pending_files, allowMissingColumns=True)
        .filter(col(BATCH).isNotNull())
        .groupBy(BATCH, "file_id")
        .agg(collect_set("load").alias("loads"), bool_or("ready").alias("ready"))
        .filter("ready")
        .select(BATCH, "file_id", inline("loads"))
        .select(*FILE_KEY, "publish_tablename")
    )
    table = ParquetTable(file_log.sparkSession, path).create(
        queued_files.schema, Layout(BATCH, ["file_id"])
    )
    return build_upsert_writer(queued_files, table, [BATCH, "file_id"], checkpoint)


def file_status(
    load_results: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain one row per file with the outcome of its latest run, even if records arrive out of order."""
    statuses = build_journal_updates(load_results)
    table = ParquetTable(load_results.sparkSession, path).create(
        statuses.schema, Layout(BATCH, ["file_id"])
    )
    return build_upsert_writer(statuses, table, FILE_KEY, checkpoint)


def hourly_volume(
    published_streams: Mapping[str, DataFrame], path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain row counts per published table and slice in one-hour tumbling windows."""
    hourly_counts = (
        union_with_label(
            published_streams,
            "source_table",
            SLICE_COLUMN,
            BATCH,
            DELETE_FLAG,
            "published_at",
        )
        .withColumn("hour_start", window("published_at", "1 hour")["start"])
        .groupBy("source_table", SLICE_COLUMN, "hour_start")
        .agg(
            count("*").alias("row_count"),
            count_if(is_soft_deleted()).alias("marked_rows"),
            F.min(BATCH).alias("oldest_batch"),
        )
    )
    table = ParquetTable(hourly_counts.sparkSession, path).create(
        hourly_counts.schema, Layout("source_table", ["hour_start"])
    )
    return build_upsert_writer(
        hourly_counts, table, ["source_table", SLICE_COLUMN, "hour_start"], checkpoint
    )


class StatusTable(StrEnum):
    """The status tables that can be maintained for a dataset."""

    WORK_QUEUE = "work-queue"
    FILE_STATUS = "file-status"
    HOURLY_VOLUME = "hourly-volume"


def watch(
    dataset: Dataset, table: StatusTable, path: str, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that updates the status table at `path` as rows arrive in the dataset's folder."""
    read_stream = partial(stream_table, dataset.spark, dataset.folder)
    match table:
        case StatusTable.WORK_QUEUE:
            return work_queue(
                read_stream("file_log"),
                read_stream("ingestion_log"),
                dataset["load_config"],
                path,
                checkpoint,
            )
        case StatusTable.FILE_STATUS:
            return file_status(read_stream("load_results"), path, checkpoint)
        case StatusTable.HOURLY_VOLUME:
            return hourly_volume(
                {name: read_stream(name) for name in PUBLISHED_SCHEMAS},
                path,
                checkpoint,
            )
