"""Entry points that run each audit against a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.audits import control, coverage, estimates, integrity, reconcile
from lakeferry.audits.key_screen import KeySummary
from lakeferry.functions.predicates import in_slices
from lakeferry.model import FULL, SLICE_COLUMN
from lakeferry.operators.combine import union_with_label
from lakeferry.plans.pending import get_pending_work
from lakeferry.plans.routes import (
    choose_routes,
    get_dataset_routes,
    filter_routes,
    get_route_slices,
)
from lakeferry.runtime import make_scratch_path
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import (
    ACCOUNT_KEY,
    LINEAGE_COLUMNS,
    SHIPMENT_KEY,
    SUBJECTS,
)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts between each published table and its target, with a verdict per slice and batch."""
    return reconcile.compare_counts(Dataset(spark, folder).pairs())


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or extra shipment rows in the target."""
    return reconcile.find_mismatched_rows(*Dataset(spark, folder).pair("shipments"))


def reconcile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count shipment value mismatches between lake and warehouse, per slice and column."""
    return reconcile.find_drifted_columns(
        *Dataset(spark, folder).pair("shipments"), SHIPMENT_KEY
    )


def reconcile_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compare content digests of the published and target accounts, per slice and batch."""
    return reconcile.compare_contents(*Dataset(spark, folder).pair("accounts"))


def _reconcile_mapped_subject(
    dataset: Dataset, routes: DataFrame, subject: str
) -> DataFrame:
    published, target = dataset.pair(subject)
    routes = filter_routes(routes, f"pub_{subject}", f"tgt_{subject}").filter("usable")
    return reconcile.compare_through_mappings(
        published.alias(f"pub_{subject}"), target, routes
    )


def reconcile_mapped_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether target visits match published visits after applying the mappings, per source and batch."""
    dataset = Dataset(spark, folder)
    return _reconcile_mapped_subject(dataset, get_dataset_routes(dataset), "visits")


def full_load_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each full-load slice that is unchanged and that an incremental load could skip."""
    dataset = Dataset(spark, folder)
    routes = get_dataset_routes(dataset).filter(col("load_mode") == FULL)
    shares = {
        name: reconcile.unchanged_share(
            _reconcile_mapped_subject(dataset, routes, name)
        )
        for name in SUBJECTS
    }
    return union_with_label(shares, "subject", "*")


def full_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net inserts, updates and deletes that the next full loads of accounts would apply."""
    dataset = Dataset(spark, folder)
    routes = filter_routes(
        choose_routes(dataset["replicate_map"]), "pub_accounts", "tgt_accounts"
    )
    is_full_load = in_slices(get_route_slices(routes.filter(col("load_mode") == FULL)))
    return reconcile.compute_key_changes(
        *(df.filter(is_full_load) for df in dataset.pair("accounts")), ACCOUNT_KEY
    )


def incomplete_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files marked as replicated in the journal whose published and target row counts differ."""
    dataset = Dataset(spark, folder)
    return reconcile.find_file_count_mismatches(
        dataset["ingestion_log"], dataset.pairs()
    )


def approx_key_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct shipment keys per slice in the lake, the warehouse and their union."""
    return estimates.estimate_distinct_keys(
        *Dataset(spark, folder).pair("shipments"), SHIPMENT_KEY
    )


def sampled_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Run an exact comparison on a deterministic 10% sample of shipments."""
    return estimates.compare_sample(
        *Dataset(spark, folder).pair("shipments"), "shipment_id", fraction=0.1
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts and approximate cardinality of the shipment business columns, per table and slice."""
    dataset = Dataset(spark, folder)
    tables = {name: dataset[name] for name in ("pub_shipments", "tgt_shipments")}
    return estimates.profile_columns(
        tables, tables["pub_shipments"].drop(*LINEAGE_COLUMNS).columns
    )


def missing_key_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find published shipment keys missing from the target, using a persisted Bloom filter of the target's keys."""
    published, target = Dataset(spark, folder).pair("shipments")
    bloom_filter = KeySummary.build(
        target, (SLICE_COLUMN, *SHIPMENT_KEY), make_scratch_path(spark, "key-summary")
    )
    return bloom_filter.missing_keys(published)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipment batches that received rows after their last incremental load."""
    dataset = Dataset(spark, folder)
    routes = filter_routes(
        choose_routes(dataset["replicate_map"]), "pub_shipments", "tgt_shipments"
    )
    return coverage.find_batches_with_late_rows(
        dataset["pub_shipments"], routes, dataset["load_results"]
    )


def unreachable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count published rows that cannot be replicated under the current mappings, by reason."""
    dataset = Dataset(spark, folder)
    return coverage.find_unreachable_rows(
        dataset.published(), get_dataset_routes(dataset)
    )


def stranded_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count target rows that will never be refreshed under the current mappings, by reason."""
    dataset = Dataset(spark, folder)
    return coverage.find_stale_target_rows(
        dataset.published(), dataset.targets(), get_dataset_routes(dataset)
    )


def unready_rows_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Count target rows whose file was never marked as curated and published in the journal."""
    dataset = Dataset(spark, folder)
    return coverage.find_rows_from_unready_files(
        dataset.targets(), dataset["ingestion_log"]
    )


def surviving_deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipment lines that were deleted at the source but still have non-deleted target rows."""
    return integrity.find_unapplied_deletes(
        *Dataset(spark, folder).pair("shipments"), SHIPMENT_KEY, "net_amount"
    )


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each target slice against its configured primary key."""
    dataset = Dataset(spark, folder)
    routes = choose_routes(dataset["replicate_map"])
    return integrity.find_key_violations(
        dataset["load_config"], routes, dataset.targets()
    )


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts referenced by target shipments or visits but missing from the target accounts table."""
    dataset = Dataset(spark, folder)
    return integrity.find_missing_accounts(
        dataset["tgt_shipments"],
        dataset["tgt_visits"],
        dataset["tgt_accounts"],
        dataset["pub_accounts"],
    )


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find mappings that are ambiguous, overwrite each other, conflict with the configuration or are unused."""
    dataset = Dataset(spark, folder)
    return control.find_mapping_issues(dataset["load_config"], dataset["replicate_map"])


def unmapped_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find published tables that block pending files because they have no active mapping, with the likely cause."""
    control_tables = Dataset(spark, folder).control()
    return control.find_unmapped_tables(
        get_pending_work(control_tables), control_tables.replicate_map
    )


def journal_outcome_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose journal entry conflicts with their latest load result."""
    dataset = Dataset(spark, folder)
    return control.find_journal_mismatches(
        dataset["load_results"], dataset["ingestion_log"]
    )


def unmarkable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending files whose journal row cannot be updated because of a source system mismatch."""
    return control.find_source_mismatched_files(Dataset(spark, folder).control())
