"""Reconcile the journal against actual row counts to correct false successes and lost updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, trim, when

from lakeferry.functions.predicates import is_soft_deleted, is_pending, is_replicated
from lakeferry.model import BATCH, DELETE_FLAG, FAILED, SUCCESS, SUCCESS_MESSAGE
from lakeferry.operators.combine import look_up
from lakeferry.operators.compare import TablePairs, union_table_pairs, count_per_side
from lakeferry.operators.outcomes import clear_journal_outcomes
from lakeferry.runtime import materialize
from lakeferry.sinks.parquet_table import ParquetTable

REOPENED = "REOPENED"
CONFIRMED = "CONFIRMED"
KEPT = "KEPT"

_FILE_KEY = ("file_id", BATCH)


def resync_journal(
    journal: ParquetTable, pairs: TablePairs, run_date: date
) -> DataFrame:
    """Write the result of `apply_journal_corrections` in one step, and return all journal rows with their `action`.

    Only journal files containing a changed row are rewritten. Target tables are not modified.
    """
    reconciliation_df = materialize(reconcile_file_counts(pairs))
    report_df = journal.despite_writers(
        lambda: materialize(
            apply_journal_corrections(journal.read(), reconciliation_df, run_date)
        )
    )
    journal.rewrite(
        lambda journal_df: apply_journal_corrections(
            journal_df, reconciliation_df, run_date
        ),
        affected=lambda journal_df: apply_journal_corrections(
            journal_df, reconciliation_df, run_date
        ).filter(col("action") != KEPT),
    )
    return report_df


def reconcile_file_counts(pairs: TablePairs) -> DataFrame:
    """Compare published and target row counts for each file that has rows.

    A file is `miscounted` if its active row count differs in any target; soft-deleted rows are ignored because
    purges remove them. It has `arrived` only if both its active and total row counts match in every target.
    """
    counts_df = (
        union_table_pairs(pairs, *_FILE_KEY, DELETE_FLAG)
        .groupBy(*_FILE_KEY, "subject")
        .agg(*count_per_side("live", ~is_soft_deleted()), *count_per_side("rows"))
    )
    active_counts_match, total_counts_match = (
        col(f"published_{suffix}") == col(f"target_{suffix}")
        for suffix in ("live", "rows")
    )
    return counts_df.groupBy(*_FILE_KEY).agg(
        bool_or(~active_counts_match).alias("miscounted"),
        bool_and(active_counts_match & total_counts_match).alias("arrived"),
    )


def apply_journal_corrections(
    journal_df: DataFrame, reconciliation_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the corrected journal, with the `action` applied to each row.

    A successful entry with mismatched row counts is reopened. A pending entry whose file is fully loaded is
    confirmed, unless a run has reported it as failed.
    """
    not_failed = ~trim("target_status").eqNullSafe(FAILED)
    action = (
        when(is_replicated() & col("miscounted"), REOPENED)
        .when(is_pending() & not_failed & col("arrived"), CONFIRMED)
        .otherwise(KEPT)
    )
    classified_df = look_up(journal_df, reconciliation_df, _FILE_KEY).select(
        *journal_df.columns, action.alias("action")
    )
    success_values = {
        "target_status": lit(SUCCESS),
        "target_message": lit(SUCCESS_MESSAGE),
        "target_completed_at": lit(run_date.isoformat()).cast("timestamp_ntz"),
    }
    is_confirmed = col("action") == CONFIRMED
    return clear_journal_outcomes(classified_df, col("action") == REOPENED).withColumns(
        {
            name: when(is_confirmed, value).otherwise(col(name))
            for name, value in success_values.items()
        }
    )
