"""Estimate a file's published row count from its kind and size to detect truncated files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    trim,
    upper,
)

from lakeferry.functions.aggregates import min_row
from lakeferry.operators.combine import union_with_label

# Flag a file as suspect when its expected row count exceeds this multiple of its actual row count.
SUSPECT_FACTOR = 5


def _file_kind() -> Column:
    """Derive the file kind by trimming and upper-casing the pattern name."""
    return upper(trim("pattern_name"))


def get_file_row_counts(
    file_log_df: DataFrame, published_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute `actual_rows` for each file that has a batch, a pattern, a positive size and published rows."""
    metadata_columns = ("parent_batch_id", "pattern_name", "file_bytes")
    files_df = (
        file_log_df.dropna(subset=metadata_columns)
        .filter(col("file_bytes") > 0)
        .groupBy("file_id")
        .agg(min_row(*metadata_columns).alias("first"))
        .select("file_id", *(f"first.{name}" for name in metadata_columns))
    )
    counts_df = (
        union_with_label(published_tables, "table", "file_id")
        .groupBy("file_id")
        .agg(count("*").alias("actual_rows"))
    )
    return files_df.join(counts_df, "file_id")


def train_row_model(files_df: DataFrame) -> DataFrame:
    """Compute the median `rows_per_byte` per file `kind`. The row with a null kind holds the overall median.

    The median is weighted by bytes, which minimises the absolute row count error and is robust to
    truncated files in the training data. Densities are binned in steps of one percent, so each median
    is computed from a small histogram rather than from individual files.
    """
    log_density = F.round(log(col("actual_rows") / col("file_bytes")), 2)
    return (
        files_df.withColumn("kind", _file_kind())
        .rollup("kind")
        .agg(
            exp(percentile(log_density, 0.5, col("file_bytes"))).alias("rows_per_byte")
        )
    )


def with_expected_rows(files_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the `expected_rows` estimate and the `suspect` flag to each file."""
    overall_density = (
        model_df.filter(col("kind").isNull()).select("rows_per_byte").scalar()
    )
    expected_rows = col("file_bytes") * coalesce(
        "rows_per_byte", overall_density, lit(0.0)
    )
    return (
        files_df.withColumn("kind", _file_kind())
        .join(model_df, "kind", "left")
        .select(*files_df.columns, expected_rows.alias("expected_rows"))
        .withColumn(
            "suspect", col("expected_rows") > SUSPECT_FACTOR * col("actual_rows")
        )
    )
