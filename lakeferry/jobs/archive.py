"""Move the log rows of old, fully replicated files to archive tables to keep the logs small."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from lakeferry.functions.predicates import is_replicated
from lakeferry.model import BATCH
from lakeferry.runtime import materialize, run_in_parallel
from lakeferry.sinks.parquet_table import ParquetTable, PartitionScope


class ArchivedLog(NamedTuple):
    """A log table and its archive. Both have a `file_id` column and are partitioned by batch ID."""

    log: ParquetTable
    archive: ParquetTable


def find_archivable_files(journal_df: DataFrame, cutoff: str) -> DataFrame:
    """Return files from batches before `cutoff` whose journal rows are all marked replicated, so none is pending."""
    before_cutoff_df = journal_df.filter(col(BATCH) < cutoff)
    return (
        before_cutoff_df.groupBy("file_id", BATCH)
        .agg(bool_and(is_replicated()).alias("done"))
        .filter("done")
        .drop("done")
    )


def archive_replicated_files(
    journal: ArchivedLog, other_logs: Sequence[ArchivedLog], cutoff: str
) -> None:
    """Move all rows of the files returned by `find_archivable_files` from each log to its archive.

    The journal determines which files are archivable, so it is processed last to let the next run resume an
    interrupted one. Rows are copied before they are deleted, and rows already in the archive are skipped.
    """
    archivable_df = journal.log.despite_writers(
        lambda: materialize(find_archivable_files(journal.log.read(), cutoff))
    )
    if batches := journal.log.partitions_of(archivable_df):
        run_in_parallel(
            archivable_df.sparkSession,
            [partial(_move, tables, archivable_df, batches) for tables in other_logs],
        )
        _move(journal, archivable_df, batches)


def _move(tables: ArchivedLog, finished: DataFrame, batches: PartitionScope) -> None:
    log, archive = tables
    file_keys_df = finished.withColumnRenamed(BATCH, log.layout.partition_by)

    def filter_by_files(df: DataFrame, how: str = "semi") -> DataFrame:
        return df.join(file_keys_df, file_keys_df.columns, how).select(df.columns)

    def copy_to_archive() -> None:
        missing_df = filter_by_files(log.read(batches)).exceptAll(
            filter_by_files(archive.read(batches))
        )
        archive.overwrite(missing_df, partitions=())

    log.despite_writers(copy_to_archive)
    log.rewrite(partial(filter_by_files, how="anti"), batches, affected=filter_by_files)
