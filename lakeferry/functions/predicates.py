"""Filter predicates for journal, published and target rows."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim

from lakeferry.functions.partitions import in_partitions, is_one_of
from lakeferry.model import (
    SLICE_BATCH_KEY,
    DELETE_FLAG,
    SOFT_DELETED,
    SLICE_COLUMN,
    SUCCESS,
    SliceBatch,
)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null `condition` to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def is_soft_deleted() -> Column:
    """Match rows whose key was deleted in the source. Never evaluates to null."""
    return col(DELETE_FLAG).eqNullSafe(SOFT_DELETED)


def is_published() -> Column:
    """Match rows whose publishing stage succeeded. Unlike the other statuses, this one is not trimmed."""
    return col("published_status") == SUCCESS


def is_curated() -> Column:
    """Match rows whose curation stage succeeded."""
    return trim("curated_status") == SUCCESS


def is_ready() -> Column:
    """Match rows where both upstream stages succeeded."""
    return is_published() & is_curated()


def is_replicated() -> Column:
    """Match journal rows that an earlier run marked as successful. Never evaluates to null."""
    return trim("target_status").eqNullSafe(SUCCESS)


def is_pending() -> Column:
    """Match rows that are ready but not replicated. This includes failed files, so they are retried."""
    return is_ready() & ~is_replicated()


def in_slices(slices: Collection[str]) -> Column:
    """Match rows in any of `slices`."""
    return is_one_of(SLICE_COLUMN, slices)


def is_soft_deleted_in(slices: Collection[str]) -> Column:
    """Match soft-deleted rows in any of `slices`. If `slices` is empty, the delete flag column is not required."""
    return in_slices(slices) & is_soft_deleted() if slices else lit(False)


def in_cells(slice_batches: Collection[SliceBatch]) -> Column:
    """Match rows in any of the given (slice, batch) pairs."""
    return in_partitions(SLICE_BATCH_KEY, slice_batches)


def in_parts(scopes: Collection[SliceBatch | str]) -> Column:
    """Match rows in any of `scopes`, each of which is a (slice, batch) pair or an entire slice."""
    slice_batches = {scope for scope in scopes if isinstance(scope, SliceBatch)}
    return in_cells(slice_batches) | in_slices(set(scopes) - slice_batches)
