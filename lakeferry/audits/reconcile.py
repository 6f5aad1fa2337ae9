"""Exact reconciliation of published tables with their targets, from row counts to individual column values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lakeferry.functions.predicates import in_slices, is_soft_deleted, is_replicated
from lakeferry.model import BATCH, SLICE_BATCH_KEY, DELETE_FLAG, SLICE_COLUMN
from lakeferry.operators.compare import (
    SIDES,
    TablePairs,
    union_table_pairs,
    union_sides,
    compare_digests,
    compare_groups,
    count_row_occurrences,
    count_per_side,
    compute_digests,
    is_side,
)
from lakeferry.operators.projection import apply_mappings
from lakeferry.plans.routes import get_route_slices
from lakeferry.runtime import broadcast_if_within_limit


def compare_counts(pairs: TablePairs) -> DataFrame:
    """Compare row counts per subject, slice and batch. The verdict ignores soft-deleted rows, as purges remove them."""
    published_count = col("published_live")
    target_count = col("target_live")
    verdict = (
        when(published_count == target_count, "MATCH")
        .when(target_count == 0, "NOT_LOADED")
        .when(published_count == 0, "NOT_PUBLISHED")
        .when(target_count < published_count, "SHORT")
        .otherwise("SURPLUS")
    )
    return (
        union_table_pairs(pairs, SLICE_COLUMN, BATCH, DELETE_FLAG)
        .groupBy("subject", SLICE_COLUMN, BATCH)
        .agg(*count_per_side("rows"), *count_per_side("live", ~is_soft_deleted()))
        .withColumn("verdict", verdict)
    )


def compare_contents(published: DataFrame, target: DataFrame) -> DataFrame:
    """Compare content digests per slice and batch, including soft-deleted rows. Only the digests are shuffled."""
    return compare_digests(
        compute_digests(published, SLICE_BATCH_KEY),
        compute_digests(target.select(published.columns), SLICE_BATCH_KEY),
        SLICE_BATCH_KEY,
    )


def compare_through_mappings(
    published: DataFrame, target: DataFrame, routes: DataFrame
) -> DataFrame:
    """Per source and batch, check whether the target matches the published slice after applying its select list.

    Use this when the target schema differs from the published schema. `routes` must be the usable routes
    between the two tables. Soft-deleted rows are excluded, since purges remove them.
    """
    keys = ("source_system", SLICE_COLUMN, BATCH)
    expected = apply_mappings(published, routes, target.schema)
    source_lookup = broadcast_if_within_limit(
        routes.select("source_system", SLICE_COLUMN), routes.count()
    )
    actual = (
        target.filter(in_slices(get_route_slices(routes)))
        .join(source_lookup, SLICE_COLUMN)
        .select(expected.columns)
    )
    digests = (
        compute_digests(df.filter(~is_soft_deleted()), keys)
        for df in (expected, actual)
    )
    return compare_digests(*digests, keys).drop("published_digest", "target_digest")


def unchanged_share(comparison: DataFrame) -> DataFrame:
    """Compute the fraction of unchanged rows per source and slice from the output of `compare_through_mappings`.

    Rows count as unchanged only if their entire batch is, since an incremental load can only skip whole batches.
    """
    unchanged_rows = when(col("identical"), col("published_rows")).otherwise(0)
    return (
        comparison.groupBy("source_system", SLICE_COLUMN)
        .agg(
            F.sum("published_rows").alias("published_rows"),
            F.sum(unchanged_rows).alias("unchanged_rows"),
            count_if(~col("identical")).alias("changed_batches"),
        )
        .withColumn("unchanged_share", try_divide("unchanged_rows", "published_rows"))
    )


def find_mismatched_rows(published: DataFrame, target: DataFrame) -> DataFrame:
    """Find distinct non-deleted rows whose occurrence counts differ between `published` and `target`."""
    occurrences = count_row_occurrences(
        published.filter(~is_soft_deleted()), target.filter(~is_soft_deleted())
    )
    return occurrences.filter(col("published_copies") != col("target_copies"))


def find_drifted_columns(
    published: DataFrame, target: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Count value mismatches between corresponding published and target rows, per slice and column.

    Rows are matched on slice, batch, file and business key. Keys that are duplicated on either side
    cannot be matched one-to-one and are excluded.
    """
    row_key = [*business_key, "file_id", SLICE_COLUMN, BATCH]
    value_columns = [name for name in published.columns if name not in row_key]
    value_aggs = [
        any_value(when(is_side(side), struct(*value_columns)), True).alias(side)
        for side in SIDES
    ]
    matched_rows = (
        union_sides(published, target)
        .dropna(subset=row_key)
        .groupBy(*row_key)
        .agg(*count_per_side("rows"), *value_aggs)
        .filter((col("published_rows") == 1) & (col("target_rows") == 1))
    )
    metrics = []
    for name in value_columns:
        target_value = col("target")[name]
        is_mismatch = ~col("published")[name].eqNullSafe(target_value)
        metrics.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("pairs"),
                count_if(is_mismatch).alias("mismatches"),
                count_if(is_mismatch & target_value.isNull()).alias("null_in_target"),
            )
        )
    return (
        matched_rows.groupBy(SLICE_COLUMN)
        .agg(array(*metrics).alias("tallies"))
        .select(SLICE_COLUMN, inline("tallies"))
    )


def compute_key_changes(
    published: DataFrame, target: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes, per slice and key, needed to sync `target` with `published`.

    Differences in batch id, file id and publish timestamp are ignored.
    """
    published_content = published.drop(BATCH, "file_id", "published_at")
    key = [SLICE_COLUMN, *business_key]
    change_type = (
        when(col("target_rows") == 0, "INSERT")
        .when(col("published_rows") == 0, "DELETE")
        .otherwise("UPDATE")
    )
    return (
        compare_groups(count_row_occurrences(published_content, target), key)
        .filter(~col("identical"))
        .select(*key, change_type.alias("change_type"), "published_rows", "target_rows")
    )


def find_file_count_mismatches(journal: DataFrame, pairs: TablePairs) -> DataFrame:
    """Find files marked as replicated in the journal whose non-deleted row counts differ between lake and warehouse."""
    file_key = ["file_id", BATCH]
    return (
        union_table_pairs(pairs, *file_key, DELETE_FLAG)
        .filter(~is_soft_deleted())
        .groupBy(*file_key, "subject")
        .agg(*count_per_side("live"))
        .withColumn("missing_rows", col("published_live") - col("target_live"))
        .filter(col("missing_rows") != 0)
        .join(
            journal.filter(is_replicated()).select(file_key).distinct(),
            file_key,
            "semi",
        )
    )
