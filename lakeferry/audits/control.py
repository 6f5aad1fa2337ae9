"""Control table audits for misconfigured mappings and journal entries that conflict with load results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    struct,
    trim,
    when,
)

from lakeferry.functions.aggregates import single_value_or_null
from lakeferry.functions.predicates import is_pending, is_replicated
from lakeferry.model import ACTIVE, FULL, INCREMENTAL_MODES, SLICE_COLUMN, SUCCESS
from lakeferry.operators.outcomes import FILE_KEY, JOURNAL_KEY, build_journal_updates
from lakeferry.plans.pending import get_active_configurations, get_pending_work
from lakeferry.plans.routes import get_active_mappings, choose_routes
from lakeferry.sources.control import ControlTables

# Mapping columns that affect load behavior.
_ROUTING_COLUMNS = (
    "target_schema",
    "target_table",
    "partition_column",
    "truncate_load_flag",
    "del_flg",
    "source_columns",
)


def find_mapping_issues(load_config: DataFrame, replicate_map: DataFrame) -> DataFrame:
    """Return one row per route and finding: AMBIGUOUS, SHARED_SLICE, MODE_DISAGREES or UNUSED."""
    mapping_key = ["source_system", "source_table"]
    target_slice_key = ["target_table", SLICE_COLUMN]
    routes = choose_routes(replicate_map)
    variant_counts = (
        get_active_mappings(replicate_map)
        .groupBy(mapping_key)
        .agg(count_distinct(struct(*_ROUTING_COLUMNS)).alias("variants"))
    )
    writer_counts = routes.groupBy(target_slice_key).agg(count("*").alias("writers"))
    load_type = col("full_or_incremental_load")
    config_summary = (
        get_active_configurations(load_config)
        .groupBy("source_system", col("publish_tablename").alias("source_table"))
        .agg(
            count("*").alias("configurations"),
            bool_or(load_type == "F").alias("as_full"),
            bool_or(load_type == "I").alias("as_incremental"),
        )
    )
    load_mode = col("load_mode")
    finding_conditions = {
        "AMBIGUOUS": col("variants") > 1,
        "SHARED_SLICE": col("writers") > 1,
        "MODE_DISAGREES": ((load_mode == FULL) & col("as_incremental"))
        | (load_mode.isin(*INCREMENTAL_MODES) & col("as_full")),
        "UNUSED": col("configurations").isNull(),
    }
    findings = array_compact(
        array(
            *(when(condition, name) for name, condition in finding_conditions.items())
        )
    )
    return (
        routes.join(variant_counts, mapping_key)
        .join(writer_counts, target_slice_key, "left")
        .join(config_summary, mapping_key, "left")
        .select(*mapping_key, explode(findings).alias("finding"), *target_slice_key)
    )


def find_unmapped_tables(pending: DataFrame, replicate_map: DataFrame) -> DataFrame:
    """Find published tables with pending files but no active mapping, and the cause: INACTIVE, MISSPELT or ABSENT."""
    pending_summary = pending.groupBy("source_system", "publish_tablename").agg(
        count_distinct("file_id").alias("files"),
        count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
    )
    mapping_status = replicate_map.groupBy(
        "source_system", col("source_table").alias("publish_tablename")
    ).agg(bool_or(col("data_load_flag").eqNullSafe(ACTIVE)).alias("active"))
    normalized_mappings = (
        get_active_mappings(replicate_map)
        .select(
            "source_system",
            lower(trim("source_table")).alias("loose_name"),
            lit(True).alias("similar"),
        )
        .distinct()
    )
    cause = (
        when(col("active").isNotNull(), "INACTIVE")
        .when(col("similar"), "MISSPELT")
        .otherwise("ABSENT")
    )
    return (
        pending_summary.join(
            mapping_status, ["source_system", "publish_tablename"], "left"
        )
        .filter(~col("active").eqNullSafe(True))
        .withColumn("loose_name", lower(trim("publish_tablename")))
        .join(normalized_mappings, ["source_system", "loose_name"], "left")
        .select(
            "source_system",
            "publish_tablename",
            cause.alias("cause"),
            "files",
            "batches",
            "first_batch",
        )
    )


def find_journal_mismatches(load_results: DataFrame, journal: DataFrame) -> DataFrame:
    """Find files whose journal rows conflict with their latest load result: UNMATCHED, FALSE_SUCCESS or LOST_UPDATE."""
    status = trim("target_status")
    outcome = col("outcome")
    outcomes = build_journal_updates(load_results).select(
        *FILE_KEY, "run_id", col("target_status").alias("outcome")
    )
    journal_summary = (
        journal.withColumnRenamed("data_source", "source_system")
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("journal_rows"),
            bool_or(is_replicated()).alias("says_success"),
            single_value_or_null(status).alias("agreed"),
        )
    )
    finding = (
        when(col("journal_rows").isNull(), "UNMATCHED")
        .when((outcome != SUCCESS) & col("says_success"), "FALSE_SUCCESS")
        .when(~col("agreed").eqNullSafe(outcome), "LOST_UPDATE")
    )
    return (
        outcomes.join(journal_summary, list(FILE_KEY), "left")
        .filter(finding.isNotNull())
        .select(
            *outcomes.columns,
            finding.alias("finding"),
            coalesce("journal_rows", lit(0)).alias("journal_rows")
        )
    )


def find_source_mismatched_files(control: ControlTables) -> DataFrame:
    """Return one row per pending file and journal `data_source` that differs from the file's source system.

    Runs discover files through the file log but update the journal by `data_source`. A mismatched row is
    never updated, so every run of the batch reloads the file's tables.
    """
    mismatched_files = (
        get_pending_work(control)
        .filter(~col("markable"))
        .groupBy(*FILE_KEY)
        .agg(count_distinct("publish_tablename").alias("reloaded_tables"))
    )
    pending_journal_keys = (
        control.ingestion_log.filter(is_pending()).select(*JOURNAL_KEY).distinct()
    )
    return (
        mismatched_files.join(pending_journal_keys, ["batch_id", "file_id"])
        .filter(~col("data_source").eqNullSafe(col("source_system")))
        .select(*FILE_KEY, "data_source", "reloaded_tables")
    )
