"""Queries that run each streaming service over all available data in a dataset and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakeferry.jobs.merge import keyed_layout
from lakeferry.jobs.sandbox import Sandbox
from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.plans.parameters import PRODUCTION
from lakeferry.plans.routes import get_mapped_slices
from lakeferry.runtime import make_scratch_path
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import SHIPMENT_KEY
from lakeferry.streaming.replication import (
    append_rows,
    upsert_latest_versions,
    load_on_workflow_run,
)
from lakeferry.streaming.status import StatusTable, watch
from lakeferry.streaming.streams import catch_up, interrupt, stream_table


def _run_status_stream(
    spark: SparkSession, data_dir: str, table: StatusTable
) -> DataFrame:
    root = make_scratch_path(spark, table)
    catch_up(
        watch(Dataset(spark, data_dir), table, f"{root}/table", f"{root}/checkpoint")
    )
    return ParquetTable(spark, f"{root}/table").read()


def stream_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work queue of ready files, built from the file log and ingestion log streams."""
    return _run_status_stream(spark, data_dir, StatusTable.WORK_QUEUE)


def stream_journal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's replication status, maintained from the stream of load results."""
    return _run_status_stream(spark, data_dir, StatusTable.FILE_STATUS)


def stream_publish_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly row counts for each published table and slice."""
    return _run_status_stream(spark, data_dir, StatusTable.HOURLY_VOLUME)


def stream_replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate shipments with a stream that is interrupted and resumed, and return totals per slice and batch."""
    dataset = Dataset(spark, data_dir)
    root = make_scratch_path(spark, "row-replication")
    slices = get_mapped_slices(dataset["replicate_map"], "pub_shipments")
    for run_stream in (interrupt, catch_up):
        shipments_df = stream_table(spark, data_dir, "pub_shipments")
        run_stream(
            append_rows(shipments_df, slices, f"{root}/table", f"{root}/checkpoint")
        )
    return (
        spark.read.schema(shipments_df.schema)
        .parquet(f"{root}/table")
        .groupBy(SLICE_COLUMN, BATCH)
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("net_amount").alias("total_amount"),
        )
    )


def stream_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each shipment line from the stream of inserts, updates and deletes."""
    root = make_scratch_path(spark, "current")
    shipments_df = stream_table(spark, data_dir, "pub_shipments")
    target = ParquetTable(spark, f"{root}/table").create(
        shipments_df.schema, keyed_layout(SHIPMENT_KEY)
    )
    catch_up(
        upsert_latest_versions(shipments_df, SHIPMENT_KEY, target, f"{root}/checkpoint")
    )
    return target.read()


def stream_triggered_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits target table after every production workflow run has triggered its batch load."""
    sandbox = Sandbox(spark, data_dir, ["tgt_visits"])
    runs_df = stream_table(spark, data_dir, "workflow_runs")
    catch_up(
        load_on_workflow_run(
            runs_df,
            sandbox.deployment(),
            PRODUCTION,
            f"{sandbox.root}/checkpoint",
            "pub_visits",
        )
    )
    return sandbox.warehouse.table("tgt_visits").read()
