"""Build outcome records from table loads, aggregate them to one status per file, and update the journal."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from lakeferry.functions.aggregates import max_row, order_text_columns_last, min_row
from lakeferry.functions.predicates import null_as_false
from lakeferry.functions.text import file_stem
from lakeferry.model import FAILED, FAILURE_MESSAGE
from lakeferry.operators.combine import look_up

FILE_KEY = ("source_system", "batch_id", "file_id")
JOURNAL_KEY = ("data_source", "batch_id", "file_id")

# The journal columns populated from a file's outcome, and the full set of columns that a run writes.
OUTCOME_COLUMNS = (
    "target_status",
    "target_location",
    "target_record_count",
    "target_message",
)
TARGET_COLUMNS = (*OUTCOME_COLUMNS, "target_completed_at")

# A file may feed several tables. Its primary record, the first in this sort order, supplies the journal details.
_PRIMARY_RECORD_ORDER = ("conf_id", "target_table", "message", "publish_count")


def build_outcome_records(
    pending_df: DataFrame,
    load_outcomes_df: DataFrame,
    join_keys: Sequence[str],
    *extra_columns: str
) -> DataFrame:
    """Return one record per pending row with the outcome of its table load.

    `load_outcomes_df` must contain `join_keys`, status, publish_count, message, target_table and
    `extra_columns`. A row with no matching load is unmapped and fails with an empty message and target.
    """
    is_unmapped = col("status").isNull()
    return pending_df.join(load_outcomes_df, list(join_keys), "left").select(
        "source_system",
        "batch_id",
        col("configuration_id").alias("conf_id"),
        coalesce("publish_count", lit(0)).alias("publish_count"),
        "file_id",
        coalesce("status", lit(FAILED)).alias("status"),
        file_stem("file_name").alias("file_name"),
        lit("").alias("s3_path"),
        coalesce("message", lit("")).alias("message"),
        when(is_unmapped, "").otherwise(col("target_table")).alias("target_table"),
        *extra_columns,
    )


def _combine_statuses(min_status: Column, max_status: Column) -> Column:
    return when(min_status == max_status, min_status).otherwise(FAILED)


def _build_journal_message(status: Column, primary_message: Column) -> Column:
    return when(status == FAILED, FAILURE_MESSAGE).otherwise(primary_message)


def aggregate_file_status(outcomes_df: DataFrame) -> DataFrame:
    """Return one status per run and file, FAILED if its records disagree, with the primary record's details."""
    files_df = outcomes_df.groupBy("file_id", "run_id").agg(
        _combine_statuses(F.min("status"), F.max("status")).alias("status_new"),
        min_row(*_PRIMARY_RECORD_ORDER).alias("lead"),
        count("*").alias("outcome_rows"),
        count_if(col("status") == FAILED).alias("failed_rows"),
    )
    return files_df.select(
        "run_id",
        "file_id",
        "status_new",
        "lead.conf_id",
        "lead.target_table",
        "lead.publish_count",
        _build_journal_message(col("status_new"), col("lead.message")).alias("message"),
        "outcome_rows",
        "failed_rows",
    )


def get_records_per_status(outcomes_df: DataFrame) -> DataFrame:
    """For each run, file and status, return the records of the lowest configuration ID with that status.

    A partially failed file keeps both statuses, so loaders that write this rollup to the journal can leave
    it marked SUCCESS. This exists for comparison with those loaders; `build_journal_updates` does not use it.
    """
    statuses_df = outcomes_df.groupBy(
        "run_id", "file_id", col("status").alias("status_new")
    ).agg(F.min("conf_id").alias("conf_id"))
    return look_up(
        outcomes_df, statuses_df, ["run_id", "file_id", "conf_id"], "inner"
    ).select(
        "run_id",
        "publish_count",
        "file_id",
        "conf_id",
        "status_new",
        "s3_path",
        "file_name",
        "message",
        "target_table",
    )


def build_journal_updates(outcomes_df: DataFrame) -> DataFrame:
    """Build one journal update per file from the outcome records of its latest run.

    Every aggregate orders by run first, so a single mergeable aggregation works for both batch and streaming.
    """
    files_df = (
        outcomes_df.withColumn("newest_first", bitwise_not("run_id"))
        .groupBy(order_text_columns_last(outcomes_df, FILE_KEY))
        .agg(
            min_row("newest_first", *_PRIMARY_RECORD_ORDER).alias("lead"),
            min_row("newest_first", "status").alias("lowest"),
            max_row("run_id", "status").alias("highest"),
            max_row("run_id", "finished_at").alias("last"),
        )
    )
    status = _combine_statuses(col("lowest.status"), col("highest.status"))
    return files_df.select(
        *FILE_KEY,
        "last.run_id",
        status.alias("target_status"),
        col("lead.target_table").alias("target_location"),
        col("lead.publish_count").alias("target_record_count"),
        _build_journal_message(status, col("lead.message")).alias("target_message"),
        "last.finished_at",
    )


def rename_to_journal_columns(updates_df: DataFrame) -> DataFrame:
    """Rename `source_system` to `data_source` and select the journal's key and outcome columns."""
    return updates_df.withColumnRenamed("source_system", "data_source").select(
        *JOURNAL_KEY, *OUTCOME_COLUMNS
    )


def apply_journal_updates(
    journal_df: DataFrame, updates_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the journal with the updates applied to all matching rows. No rows are inserted or deleted."""
    completed_at = (
        lit(run_date.isoformat()).cast("timestamp_ntz").alias("target_completed_at")
    )
    new_values_df = rename_to_journal_columns(updates_df).select(
        *JOURNAL_KEY, struct(*OUTCOME_COLUMNS, completed_at).alias("_new")
    )
    update = col("_new")
    return (
        look_up(journal_df, new_values_df, JOURNAL_KEY)
        .withColumns(
            {
                name: when(update.isNull(), col(name)).otherwise(update[name])
                for name in TARGET_COLUMNS
            }
        )
        .select(journal_df.columns)
    )


def find_unmatched_updates(journal_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updates with no matching journal row. Their files stay pending however often they are loaded."""
    return rename_to_journal_columns(updates_df).join(
        journal_df.select(*JOURNAL_KEY).distinct(), list(JOURNAL_KEY), "anti"
    )


def has_journal_outcome(source_system: str, batch_id: str) -> Column:
    """Return a predicate for journal rows of the given source and batch with any of `TARGET_COLUMNS` set."""
    has_outcome = greatest(*(col(name).isNotNull() for name in TARGET_COLUMNS))
    return (
        (col("data_source") == source_system)
        & (col("batch_id") == batch_id)
        & has_outcome
    )


def clear_journal_outcomes(journal_df: DataFrame, condition: Column) -> DataFrame:
    """Return the journal with `TARGET_COLUMNS` set to null where `condition` is true."""
    return journal_df.withColumns(
        {name: when(~null_as_false(condition), col(name)) for name in TARGET_COLUMNS}
    )
