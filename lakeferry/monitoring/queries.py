"""Entry points that run the operational reports against a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.monitoring import (
    deliveries,
    error_clusters,
    failures,
    freshness,
    progress,
)
from lakeferry.operators.outcomes import get_records_per_status, aggregate_file_status
from lakeferry.plans.parameters import PRODUCTION
from lakeferry.sources.dataset import Dataset


def skipped_file_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report why a run would process or skip each received file."""
    return progress.get_file_states(Dataset(spark, folder).control())


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files that reached each stage by source and batch, with totals."""
    dataset = Dataset(spark, folder)
    return progress.count_files_by_stage(dataset["file_log"], dataset["ingestion_log"])


def source_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's batch watermark and the size and age of its backlog."""
    return progress.compute_watermarks(Dataset(spark, folder).control())


def stalled_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List batches with pending files and whether to start, restart or investigate each in production."""
    dataset = Dataset(spark, folder)
    return progress.open_batches(
        dataset.control(), dataset["workflow_runs"], PRODUCTION
    )


def target_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far each target slice lags its published slice, in rows and seconds."""
    return freshness.compute_slice_lag(Dataset(spark, folder).pairs())


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that a source redelivered under a new ID."""
    dataset = Dataset(spark, folder)
    return deliveries.find_duplicate_deliveries(
        dataset["file_log"], dataset["ingestion_log"]
    )


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches in which an active source object delivered no file."""
    dataset = Dataset(spark, folder)
    return deliveries.find_missing_deliveries(
        dataset["file_log"], dataset["load_config"]
    )


def batch_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag shipment batches that are unusually large, small or empty for their slice."""
    return deliveries.compute_batch_volumes(Dataset(spark, folder)["pub_shipments"])


def status_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return one status per run and file, marking the file as failed if any of its loads failed."""
    return aggregate_file_status(Dataset(spark, folder)["load_results"])


def status_rollup_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate load results by run, file and status, so a partially failed file appears with both statuses."""
    return get_records_per_status(Dataset(spark, folder)["load_results"])


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive runs in which a source's target table failed to load."""
    return failures.find_failure_streaks(Dataset(spark, folder)["load_results"])


def retry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report attempt counts and time to recovery for each file that failed at least once."""
    return failures.summarize_retries(Dataset(spark, folder)["load_results"])


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group the errors behind the ingestion log's generic failure message by their first line."""
    return failures.group_by_error_signature(Dataset(spark, folder)["load_results"])


def error_message_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster load failures by cause and classify each cause as transient, needing a fix or not retried."""
    return error_clusters.summarize_failure_causes(
        Dataset(spark, folder)["load_results"]
    )


def replication_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-source latency percentiles from file arrival to the first fully successful replication."""
    dataset = Dataset(spark, folder)
    return failures.compute_latency_percentiles(
        dataset["file_log"], dataset["load_results"]
    )
