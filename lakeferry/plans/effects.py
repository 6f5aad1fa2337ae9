"""Predict the effects of loads from row counts per slice and batch, without running them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lakeferry.functions.predicates import is_soft_deleted
from lakeferry.model import (
    BATCH,
    DELETE_FLAG,
    FAILED,
    FULL,
    INCR,
    SLICE_COLUMN,
    SUCCESS,
    SUCCESS_MESSAGE,
)
from lakeferry.operators.combine import union_with_label, union_all
from lakeferry.operators.outcomes import build_outcome_records
from lakeferry.plans.loads import LOAD_KEY
from lakeferry.runtime import broadcast_if_small, materialize


def count_rows_by_slice_batch(
    tables: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Count total and soft-deleted rows per table, slice and batch. Only three narrow columns are read."""
    return (
        union_with_label(tables, label_column, SLICE_COLUMN, BATCH, DELETE_FLAG)
        .groupBy(label_column, SLICE_COLUMN, BATCH)
        .agg(
            count("*").alias("row_count"),
            count_if(is_soft_deleted()).alias("marked_rows"),
        )
    )


def summarize_stored_batches(
    tables: Mapping[str, DataFrame],
    label_column: str,
    *columns: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Count rows, soft-deleted rows and distinct files per table, slice and batch, plus `extra_aggs` over `columns`."""
    return (
        union_with_label(
            tables, label_column, SLICE_COLUMN, BATCH, DELETE_FLAG, "file_id", *columns
        )
        .groupBy(label_column, SLICE_COLUMN, BATCH)
        .agg(
            count("*").alias("row_count"),
            count_if(is_soft_deleted()).alias("marked_rows"),
            count_distinct("file_id").alias("files"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def count_rows_by_slice(published_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each slice's rows across all batches as `publish_count`. Even a single-batch load reports this total."""
    grouped_by_slice = union_with_label(
        published_tables, "source_table", SLICE_COLUMN
    ).groupBy("source_table", SLICE_COLUMN)
    return grouped_by_slice.agg(count("*").alias("publish_count"))


def build_expected_outcomes(
    pending_df: DataFrame,
    routes_df: DataFrame,
    published_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Build an outcome record per row of `pending_rows`, assuming no write fails. `routes_df` must be validated."""
    is_usable = col("usable")
    load_outcomes_df = routes_df.join(
        count_rows_by_slice(published_tables), ["source_table", SLICE_COLUMN], "left"
    ).select(
        "source_system",
        col("source_table").alias("publish_tablename"),
        when(is_usable, SUCCESS).otherwise(FAILED).alias("status"),
        coalesce(when(is_usable, col("publish_count")), lit(0)).alias("publish_count"),
        coalesce("problem", lit(SUCCESS_MESSAGE)).alias("message"),
        "target_table",
    )
    files_df = pending_df.withColumnRenamed("parent_batch_id", "batch_id")
    return build_outcome_records(
        files_df,
        broadcast_if_small(load_outcomes_df),
        ["source_system", "publish_tablename"],
    )


def compute_load_effects(
    loads_df: DataFrame,
    published_tables: Mapping[str, DataFrame],
    target_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add the number of rows each load would delete and append if run in isolation against the current tables.

    Each load specifies a `source_table` in `published_tables`, a `target_table` in `target_tables`, a mode, slice and batch.
    """
    tables_by_side = {"source": published_tables, "target": target_tables}
    batch_counts_df = materialize(
        union_all(
            count_rows_by_slice_batch(tables, "table").withColumn("side", lit(side))
            for side, tables in tables_by_side.items()
        )
    )
    load_counts_df = loads_df
    for side in tables_by_side:
        side_counts_df = batch_counts_df.filter(col("side") == side).withColumnRenamed(
            "table", f"{side}_table"
        )
        for grain, join_keys in (
            ("slice", [f"{side}_table", SLICE_COLUMN]),
            ("batch", [f"{side}_table", SLICE_COLUMN, BATCH]),
        ):
            totals_df = side_counts_df.groupBy(*join_keys).agg(
                F.sum("row_count").alias(f"{side}_{grain}"),
                F.sum("marked_rows").alias(f"{side}_{grain}_marked"),
            )
            load_counts_df = load_counts_df.join(totals_df, join_keys, "left")

    mode = col("load_mode")
    rows_before = col("target_slice")
    soft_deleted_in_other_batches = col("target_slice_marked") - col(
        "target_batch_marked"
    )
    deleted_rows = (
        when(mode == FULL, rows_before)
        .when(mode == INCR, col("target_batch"))
        .otherwise(col("target_batch") + soft_deleted_in_other_batches)
    )
    appended_rows = when(mode == FULL, col("source_slice")).otherwise(
        col("source_batch")
    )
    return load_counts_df.fillna(0).select(
        *loads_df.columns,
        rows_before.alias("rows_before"),
        deleted_rows.alias("deleted_rows"),
        col("source_slice").alias("publish_count"),
        appended_rows.alias("appended_rows"),
        (rows_before - deleted_rows + appended_rows).alias("rows_after"),
    )


def dry_run(
    plan_df: DataFrame,
    published_tables: Mapping[str, DataFrame],
    target_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the effects of each usable load in a validated plan, and whether it would empty its slice."""
    loads_df = plan_df.filter("usable").select(
        *LOAD_KEY, "source_table", "target_table", SLICE_COLUMN, "load_mode"
    )
    return (
        compute_load_effects(loads_df, published_tables, target_tables)
        .withColumn(
            "empties_slice", (col("rows_before") > 0) & (col("rows_after") == 0)
        )
        .drop("source_table", SLICE_COLUMN)
    )
