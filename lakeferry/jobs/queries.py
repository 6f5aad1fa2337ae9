"""Run each job end to end on working copies of a dataset and return its output."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from lakeferry.functions.predicates import in_slices
from lakeferry.jobs import resync
from lakeferry.jobs.archive import ArchivedLog, archive_replicated_files
from lakeferry.jobs.backfill import backfill_columns
from lakeferry.jobs.drain import BATCH_RUN_SCHEMA, drain_backlog
from lakeferry.jobs.initial_load import load_all_history
from lakeferry.jobs.loader import Loader, raise_on_failure, results_to_dataframe
from lakeferry.jobs.merge import keyed_layout, merge_batch
from lakeferry.jobs.repair import repair_drift
from lakeferry.jobs.rollback import roll_back
from lakeferry.jobs.sandbox import Sandbox
from lakeferry.jobs.setup import JOURNAL, Start
from lakeferry.jobs.validated_load import LOADED, load_validated
from lakeferry.model import (
    BATCH,
    FULL,
    INCR,
    INCR_PURGE,
    SLICE_COLUMN,
    Feed,
    Load,
    TableRef,
)
from lakeferry.operators.combine import union_with_label, union_all
from lakeferry.operators.outcomes import OUTCOME_COLUMNS
from lakeferry.operators.versions import build_validity_periods
from lakeferry.plans.effects import count_rows_by_slice_batch, summarize_stored_batches
from lakeferry.plans.loads import collect_loads
from lakeferry.plans.parameters import PRODUCTION, find_latest_unfinished_run
from lakeferry.plans.routes import choose_routes, get_mapped_slices
from lakeferry.runtime import (
    materialize,
    run_in_parallel,
    create_local_dataframe,
    make_scratch_path,
)
from lakeferry.scenario import (
    ARCHIVE_BEFORE,
    BATCH_ID,
    DEVELOPMENT,
    MAX_SHRINK,
    SECOND_SOURCE_SYSTEM,
    SLICE_NAME,
    SOURCE_SYSTEM,
)
from lakeferry.sinks.bulk_load import BulkLoadConnector
from lakeferry.sinks.delimited import StagedExport
from lakeferry.sinks.external import ConnectorWarehouse
from lakeferry.sinks.outcome_log import log_outcomes
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.control import matching
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import is_plain_name
from lakeferry.sources.schemas import (
    ACCOUNT_KEY,
    CONTROL_SCHEMAS,
    HISTORY_SCHEMAS,
    SHIPMENT_KEY,
    TARGET_SCHEMAS,
    VISIT_KEY,
)

_SHIPMENTS = Feed.between("pub_shipments", "tgt_shipments")
_ACCOUNTS = Feed.between("pub_accounts", "tgt_accounts")
_LOG_ROW = ("table_name", BATCH, "file_id", "archived")


def _select_journal_entries(journal_df: DataFrame, *extra_columns: str) -> DataFrame:
    return journal_df.select(
        "file_id", "batch_id", "data_source", *OUTCOME_COLUMNS, *extra_columns
    )


def _read_targets(sandbox: Sandbox) -> dict[str, DataFrame]:
    return {name: sandbox.warehouse.table(name).read() for name in TARGET_SCHEMAS}


def _summarize_targets(sandbox: Sandbox) -> DataFrame:
    return summarize_stored_batches(_read_targets(sandbox), "target_table")


def _load_and_read_target(spark: SparkSession, folder: str, load: Load) -> DataFrame:
    loader = (
        Sandbox(spark, folder, [load.feed.target.name]).deployment().loader(PRODUCTION)
    )
    raise_on_failure(loader.run([load]))
    return loader.warehouse.read(load.feed.target)


def drain_backlog_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each source's backlog oldest first until a batch blocks it, and return the batch runs."""
    runs, _ = drain_backlog(Sandbox(spark, folder).deployment(), PRODUCTION)
    return create_local_dataframe(spark, runs, BATCH_RUN_SCHEMA)


def load_full_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one full slice of the accounts table and return the target."""
    return _load_and_read_target(spark, folder, Load(_ACCOUNTS, FULL, SLICE_NAME))


def load_incremental_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one batch in one shipments slice and return the target."""
    return _load_and_read_target(
        spark, folder, Load(_SHIPMENTS, INCR, SLICE_NAME, BATCH_ID)
    )


def load_incremental_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one batch in one shipments slice, purge its soft-deleted rows and return the target."""
    return _load_and_read_target(
        spark, folder, Load(_SHIPMENTS, INCR_PURGE, SLICE_NAME, BATCH_ID)
    )


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all history into the empty targets of a new environment and summarize each slice."""
    sandbox = Sandbox(spark, folder, TARGET_SCHEMAS, DEVELOPMENT, Start.EMPTY)
    load_all_history(sandbox.deployment(), DEVELOPMENT)
    return (
        count_rows_by_slice_batch(_read_targets(sandbox), "target_table")
        .groupBy("target_table", SLICE_COLUMN)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("marked_rows").alias("marked_rows"),
            count(BATCH).alias("batches"),
            F.min(BATCH).alias("first_batch"),
            F.max(BATCH).alias("last_batch"),
        )
    )


def resync_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen files with mismatched target row counts, confirm fully loaded files, and return the journal."""
    sandbox = Sandbox(spark, folder, [JOURNAL])
    return _select_journal_entries(
        resync.resync_journal(sandbox.journal, sandbox.dataset.pairs(), date.today()),
        "action",
    )


def archive_finished_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the log rows of old, fully replicated files, and count retained and archived rows per log and batch."""
    dataset = Dataset(spark, folder)
    root = make_scratch_path(spark, "archive")
    batch_columns = {
        JOURNAL: BATCH,
        "file_log": "parent_batch_id",
        "load_results": BATCH,
    }

    def create_working_copy(name: str) -> ArchivedLog:
        log_table = ParquetTable(spark, f"{root}/{name}").create(
            dataset[name], Layout(batch_columns[name])
        )
        return ArchivedLog(
            log_table,
            ParquetTable(spark, f"{root}/{name}_archive").create(
                log_table.schema, log_table.layout
            ),
        )

    logs = run_in_parallel(
        spark, [partial(create_working_copy, name) for name in batch_columns]
    )
    archive_replicated_files(logs[0], logs[1:], ARCHIVE_BEFORE)

    log_rows_df = union_all(
        table.read()
        .select(lit(name), column, "file_id", lit(table is tables.archive))
        .toDF(*_LOG_ROW)
        for (name, column), tables in zip(batch_columns.items(), logs, strict=True)
        for table in tables
    )
    is_archived = col("archived")
    return log_rows_df.groupBy("table_name", BATCH).agg(
        count_if(~is_archived).alias("kept_rows"),
        count_if(is_archived).alias("archived_rows"),
        count_distinct(when(is_archived, col("file_id"))).alias("archived_files"),
    )


def backfill_added_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the published columns missing from the visits target and return the result."""
    backfilled_table = ParquetTable(spark, make_scratch_path(spark, "backfill"))
    backfill_columns(
        *Dataset(spark, folder).pair("visits"), VISIT_KEY, backfilled_table
    )
    return backfilled_table.read()


def repair_drifted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the shipment batches that differ from the lake and list them."""
    sandbox = Sandbox(spark, folder, ["tgt_shipments"])
    slices = get_mapped_slices(sandbox.dataset["replicate_map"], "pub_shipments")
    return repair_drift(sandbox.deployment().loader(PRODUCTION), _SHIPMENTS, slices)


def rollback_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back one source's batch from its incremental targets and count the changed rows in each table."""
    sandbox = Sandbox(spark, folder)

    def count_rows_by_table(count_column: str) -> DataFrame:
        combined_df = union_with_label(
            _read_targets(sandbox) | {JOURNAL: sandbox.journal.read()}, "table_name"
        )
        return materialize(
            combined_df.groupBy("table_name").agg(count("*").alias(count_column))
        )

    counts_before_df = count_rows_by_table("rows_before")
    report = roll_back(sandbox.deployment(), SOURCE_SYSTEM, BATCH_ID, PRODUCTION)

    changed_counts = {JOURNAL: report.reopened_rows} | {
        name: report.deleted_rows.get(
            sandbox.warehouse.qualified_name(TableRef(None, name)), 0
        )
        for name in TARGET_SCHEMAS
    }
    summary_df = create_local_dataframe(
        spark, changed_counts.items(), "table_name string, rows_changed bigint"
    )
    for counts_df in (counts_before_df, count_rows_by_table("rows_after")):
        summary_df = summary_df.join(counts_df, "table_name", "left")
    return summary_df.select(
        "table_name", "rows_before", "rows_changed", "rows_after"
    ).fillna(0)


def merge_by_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one batch of shipments by business key and return the target."""
    published_df, target_df = Dataset(spark, folder).pair("shipments")
    target = ParquetTable(spark, make_scratch_path(spark, "merge")).create(
        target_df, keyed_layout(SHIPMENT_KEY)
    )
    merge_batch(published_df, target, SHIPMENT_KEY, BATCH_ID)
    return target.read()


def validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a batch's valid shipment rows, quarantine the rest, and return both with a `verdict` column."""
    sandbox = Sandbox(spark, folder, ["tgt_shipments"])
    dataset = sandbox.dataset
    target = sandbox.warehouse.table("tgt_shipments")
    slices = get_mapped_slices(dataset["replicate_map"], "pub_shipments")
    quarantine = load_validated(
        dataset["pub_shipments"],
        dataset[JOURNAL],
        target,
        f"{sandbox.root}/quarantine",
        slices=slices,
        business_key=SHIPMENT_KEY,
        batch_id=BATCH_ID,
    )
    loaded_df = target.read(slices).filter(col(BATCH) == BATCH_ID)
    return loaded_df.withColumn("verdict", lit(LOADED)).unionByName(quarantine.read())


def staged_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mapped slices of the visits table as delimited text and read them back."""
    dataset = Dataset(spark, folder)
    visits_df = dataset["pub_visits"]
    export = StagedExport(spark, make_scratch_path(spark, "export"))
    export.write(
        visits_df.filter(
            in_slices(get_mapped_slices(dataset["replicate_map"], "pub_visits"))
        )
    )
    return export.read(visits_df.schema)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write one validity period per account state (SCD Type 2) and return the history table."""
    tracked_columns = ("account_name", "account_type", "credit_limit")
    periods_df = build_validity_periods(
        Dataset(spark, folder)["pub_accounts"],
        (SLICE_COLUMN, *ACCOUNT_KEY),
        tracked_columns,
    )
    return (
        ParquetTable(spark, make_scratch_path(spark, "history"))
        .create(periods_df)
        .read()
    )
