"""Queries that preview upcoming runs from a dataset's control tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.model import SLICE_COLUMN
from lakeferry.operators.projection import apply_mappings
from lakeferry.plans.effects import (
    count_rows_by_slice_batch,
    dry_run,
    build_expected_outcomes,
)
from lakeferry.plans.loads import LOAD_KEY, plan_loads, join_routes
from lakeferry.plans.parameters import resolve_runs, get_target_database
from lakeferry.plans.pending import (
    pending_rows,
    get_pending_work,
    get_published_files,
    rank_configurations,
)
from lakeferry.plans.routes import choose_routes, get_dataset_routes, filter_routes
from lakeferry.plans.statements import build_planned_deletes
from lakeferry.scenario import BATCH_ID, DEVELOPMENT, SOURCE_SYSTEM
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import CONTROL_SCHEMAS


def run_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workflow run's target database, file count and whether all its properties are set."""
    dataset = Dataset(spark, folder)
    return resolve_runs(dataset["workflow_runs"], dataset["file_log"])


def active_config_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct active configurations, ranked per source object and file pattern."""
    return rank_configurations(Dataset(spark, folder)["load_config"])


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that are curated and published but not replicated, with their configurations."""
    return pending_rows(Dataset(spark, folder).control())


def published_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published files with their filename stems and normalized locations."""
    dataset = Dataset(spark, folder)
    return get_published_files(dataset["file_log"], dataset["ingestion_log"])


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and delete-flagged rows in each published table per slice and batch."""
    return count_rows_by_slice_batch(Dataset(spark, folder).published(), "source_table")


def mapping_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping, load mode and `usable` flag for each source system and published table."""
    return get_dataset_routes(Dataset(spark, folder)).drop("source_schema", "problem")


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan one load per source, batch and published table with pending files."""
    control = Dataset(spark, folder).control()
    return plan_loads(
        get_pending_work(control), choose_routes(control.replicate_map)
    ).select(
        *LOAD_KEY,
        "target_table",
        SLICE_COLUMN,
        "load_mode",
        "pending_rows",
        "files",
        "curated_tables"
    )


def delete_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the DELETE statement to run in the development warehouse before each planned load."""
    control = Dataset(spark, folder).control()
    plan = plan_loads(get_pending_work(control), choose_routes(control.replicate_map))
    return build_planned_deletes(plan, get_target_database(DEVELOPMENT))


def mapped_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each source's visits onto the target schema using its mapping's select list."""
    dataset = Dataset(spark, folder)
    routes = filter_routes(
        get_dataset_routes(dataset), "pub_visits", "tgt_visits"
    ).filter("usable")
    return apply_mappings(dataset["pub_visits"], routes, dataset["tgt_visits"].schema)


def file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected outcome record for each pending file and configuration."""
    dataset = Dataset(spark, folder)
    return build_expected_outcomes(
        pending_rows(dataset.control()),
        get_dataset_routes(dataset),
        dataset.published(),
    )


def load_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each pending load would delete and append."""
    dataset = Dataset(spark, folder)
    plan = plan_loads(get_pending_work(dataset.control()), get_dataset_routes(dataset))
    return dry_run(plan, dataset.published(), dataset.targets())
