"""Detect source delivery anomalies: duplicate files, missing files and unusual volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from lakeferry.functions.predicates import is_replicated
from lakeferry.functions.text import lower_ascii
from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.operators.combine import look_up
from lakeferry.plans.pending import get_active_configurations
from lakeferry.runtime import collect_bounded, materialize, create_local_dataframe

# Thresholds for flagging a batch as HIGH or LOW, relative to its slice's median row count.
HIGH_VOLUME_FACTOR = 3
LOW_VOLUME_FRACTION = 0.25


def find_duplicate_deliveries(
    file_log_df: DataFrame, ingestion_log_df: DataFrame
) -> DataFrame:
    """Find file names that a source delivered under multiple IDs, and count how many were replicated."""
    files_df = file_log_df.dropna(subset=["source_system", "file_name"]).select(
        "source_system",
        lower_ascii(btrim("file_name", lit(" \t"))).alias("name_key"),
        "file_id",
        col("parent_batch_id").alias(BATCH),
        "received_at",
    )
    # Duplicates are rare, so filter to them before the ingestion log join and the distinct counts.
    key_cols = ["source_system", "name_key"]
    duplicates_df = (
        files_df.groupBy(key_cols)
        .agg((F.min("file_id") < F.max("file_id")).alias("repeated"))
        .filter("repeated")
    )
    replicated_df = ingestion_log_df.filter(is_replicated()).select(
        "file_id", BATCH, col("file_id").alias("replicated_id")
    )
    return (
        look_up(
            look_up(files_df, duplicates_df, key_cols, "semi"),
            replicated_df.distinct(),
            ["file_id", BATCH],
        )
        .groupBy(key_cols)
        .agg(
            count_distinct("file_id").alias("deliveries"),
            count_distinct(BATCH).alias("batches"),
            count_distinct("replicated_id").alias("replicated"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _find_missing_batches(
    expected_df: DataFrame, actual_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the missing batches for each key in `expected_df`, with the preceding `last_present` batch.

    `actual_df` has one row per key and batch, and its distinct batches define the calendar. Only the gaps
    in each key's batches are exploded, so the cost scales with the output size.
    """
    batch_ids = sorted(
        row[BATCH]
        for row in collect_bounded(actual_df.select(BATCH).distinct(), "batches")
    )
    calendar_df = create_local_dataframe(
        actual_df.sparkSession, enumerate(batch_ids), f"position int, {BATCH} string"
    )
    positions_df = (
        actual_df.join(expected_df, list(key_cols), "semi")
        .join(calendar_df, BATCH)
        .select(*key_cols, "position", col(BATCH).alias("last_present"))
        .unionByName(
            expected_df.withColumn("position", lit(-1)), allowMissingColumns=True
        )
    )
    next_position = lead("position", 1, len(batch_ids)).over(
        Window.partitionBy(*key_cols).orderBy("position")
    )
    return (
        positions_df.withColumns(
            {"gap_start": col("position") + 1, "gap_end": next_position - 1}
        )
        .filter(col("gap_start") <= col("gap_end"))
        .select(
            *key_cols,
            "last_present",
            explode(sequence("gap_start", "gap_end")).alias("position"),
        )
        .join(calendar_df, "position")
        .select(*key_cols, BATCH, "last_present")
    )


def find_missing_deliveries(
    file_log_df: DataFrame, load_config_df: DataFrame
) -> DataFrame:
    """Find batches in which an active source object delivered no file. Job runs do not detect these gaps."""
    key_cols = ["source_system", "source_object_name"]
    expected_df = (
        get_active_configurations(load_config_df).select(key_cols).dropna().distinct()
    )
    delivered_df = file_log_df.filter(col("parent_batch_id").isNotNull()).select(
        "source_system",
        col("pattern_name").alias("source_object_name"),
        col("parent_batch_id").alias(BATCH),
    )
    missing_df = _find_missing_batches(
        expected_df, materialize(delivered_df.distinct()), key_cols
    )
    return missing_df.withColumnRenamed("last_present", "last_delivered")


def compute_batch_volumes(published_df: DataFrame) -> DataFrame:
    """Count rows per slice and batch, including empty batches, and classify each count against the slice median."""
    counts_df = materialize(
        published_df.dropna(subset=[SLICE_COLUMN, BATCH])
        .groupBy(SLICE_COLUMN, BATCH)
        .agg(count("*").alias("row_count"))
    )
    empty_batches_df = _find_missing_batches(
        counts_df.select(SLICE_COLUMN).distinct(), counts_df, [SLICE_COLUMN]
    )
    row_count = col("row_count")
    median = col("median_rows")
    volume_category = (
        when(median == 0, "SPARSE")
        .when(row_count > HIGH_VOLUME_FACTOR * median, "HIGH")
        .when(row_count < LOW_VOLUME_FRACTION * median, "LOW")
        .otherwise("NORMAL")
    )
    return (
        counts_df.unionByName(
            empty_batches_df.select(SLICE_COLUMN, BATCH, lit(0).alias("row_count"))
        )
        .withColumn(
            "median_rows", F.median(row_count).over(Window.partitionBy(SLICE_COLUMN))
        )
        .withColumns(
            {"ratio": try_divide(row_count, median), "verdict": volume_category}
        )
    )
