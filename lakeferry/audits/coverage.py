"""Coverage audits for published rows that regular runs never load, and for stale or prematurely loaded target rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lakeferry.functions.predicates import is_published, is_ready
from lakeferry.model import BATCH, FULL, INCREMENTAL_MODES, SLICE_COLUMN, SUCCESS
from lakeferry.operators.combine import union_with_label
from lakeferry.plans.effects import count_rows_by_slice_batch
from lakeferry.runtime import broadcast_if_small, broadcast_if_within_limit


def find_batches_with_late_rows(
    published: DataFrame, routes: DataFrame, load_results: DataFrame
) -> DataFrame:
    """Find batches that received rows after their last successful load. `routes` must read from `published`.

    Only incremental routes are checked, since the next full load picks up late-arriving rows automatically.
    """
    latest_loads = (
        load_results.filter(col("status") == SUCCESS)
        .groupBy("source_system", "target_table", BATCH)
        .agg(F.max("finished_at").alias("loaded_at"))
        .join(
            routes.filter(col("load_mode").isin(*INCREMENTAL_MODES)),
            ["source_system", "target_table"],
        )
        .select("source_system", BATCH, SLICE_COLUMN, "loaded_at")
    )
    return (
        published.select(SLICE_COLUMN, BATCH, "published_at")
        .join(broadcast_if_small(latest_loads), [SLICE_COLUMN, BATCH])
        .groupBy(*latest_loads.columns)
        .agg(
            count("*").alias("batch_rows"),
            count_if(col("published_at") > col("loaded_at")).alias("late_rows"),
            F.max("published_at").alias("last_published_at"),
        )
        .filter(col("late_rows") > 0)
    )


def find_unreachable_rows(
    published: Mapping[str, DataFrame], routes: DataFrame
) -> DataFrame:
    """Count published rows that none of the validated `routes` can load, by table, slice and reason."""
    route_coverage = routes.groupBy("source_table", SLICE_COLUMN).agg(
        bool_or("usable").alias("usable"),
        bool_or(col("usable") & (col("load_mode") == FULL)).alias("loaded_whole"),
    )
    reason = (
        when(col("usable").isNull(), "NO_MAPPING")
        .when(~col("usable"), "UNUSABLE_MAPPING")
        .when(col(BATCH).isNull() & ~col("loaded_whole"), "NO_BATCH")
    )
    return (
        union_with_label(published, "source_table", SLICE_COLUMN, BATCH, "file_id")
        .join(
            broadcast_if_within_limit(route_coverage, routes.count()),
            ["source_table", SLICE_COLUMN],
            "left",
        )
        .filter(reason.isNotNull())
        .groupBy("source_table", SLICE_COLUMN, reason.alias("reason"))
        .agg(count("*").alias("row_count"), count_distinct("file_id").alias("files"))
    )


def find_stale_target_rows(
    published: Mapping[str, DataFrame],
    targets: Mapping[str, DataFrame],
    routes: DataFrame,
) -> DataFrame:
    """Find target batches that none of the validated `routes` will refresh, with the reason.

    The reason is NO_MAPPING if no usable route writes to the slice. If only incremental routes do, it is
    NO_BATCH for a null batch id, or NOT_IN_LAKE if none of the routes' published tables contains the batch.
    """
    target_slice_key = ["target_table", SLICE_COLUMN]
    usable_routes = routes.filter("usable")
    coverage = usable_routes.groupBy(target_slice_key).agg(
        bool_or(col("load_mode") == FULL).alias("loaded_whole")
    )
    published_batches = (
        count_rows_by_slice_batch(published, "source_table")
        .join(usable_routes, ["source_table", SLICE_COLUMN])
        .groupBy(*target_slice_key, BATCH)
        .agg(lit(True).alias("in_lake"))
    )
    reason = (
        when(col("loaded_whole").isNull(), "NO_MAPPING")
        .when(col("loaded_whole"), None)
        .when(col(BATCH).isNull(), "NO_BATCH")
        .when(col("in_lake").isNull(), "NOT_IN_LAKE")
    )
    return (
        count_rows_by_slice_batch(targets, "target_table")
        .join(coverage, target_slice_key, "left")
        .join(published_batches, [*target_slice_key, BATCH], "left")
        .filter(reason.isNotNull())
        .select(
            *target_slice_key, BATCH, reason.alias("reason"), "row_count", "marked_rows"
        )
    )


def find_rows_from_unready_files(
    targets: Mapping[str, DataFrame], journal: DataFrame
) -> DataFrame:
    """Count target rows whose file never completed the upstream stages, by slice, batch and missed stage.

    A load copies the entire batch as soon as one of its files is ready, including rows from files that are not.
    """
    batch_key = ["target_table", SLICE_COLUMN, BATCH]
    file_key = ["file_id", BATCH]
    row_counts = (
        union_with_label(targets, "target_table", SLICE_COLUMN, BATCH, "file_id")
        .groupBy(*batch_key, "file_id")
        .count()
    )
    file_status = journal.groupBy(file_key).agg(
        count_if(is_published()).alias("published"), count_if(is_ready()).alias("ready")
    )
    reason = (
        when(col("published").isNull(), "NOT_JOURNALLED")
        .when(col("published") == 0, "NOT_PUBLISHED")
        .when(col("ready") == 0, "NOT_CURATED")
    )
    return (
        row_counts.join(file_status, file_key, "left")
        .filter(reason.isNotNull())
        .groupBy(*batch_key, reason.alias("reason"))
        .agg(count("file_id").alias("files"), F.sum("count").alias("row_count"))
    )
