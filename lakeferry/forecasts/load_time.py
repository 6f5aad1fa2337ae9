"""Model a table's write time as a function of slice size, for planning load windows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, regr_intercept, regr_slope, when

from lakeferry.model import SLICE_COLUMN, SUCCESS


def fit_load_times(load_results_df: DataFrame) -> DataFrame:
    """Fit a linear regression per source and target, and predict the write time at twice the largest slice size.

    A write is logged once per file, so its entries are deduplicated into one observation. The coefficients
    are null unless there are at least two distinct slice sizes.
    """
    count_column = "publish_count"
    duration_column = "write_seconds"
    writes_df = (
        load_results_df.filter(
            (col("status") == SUCCESS) & col("target_table").isNotNull()
        )
        .filter(F.abs(duration_column) < math.inf)
        .select(
            "source_system", "target_table", "run_id", count_column, duration_column
        )
        .distinct()
    )
    sizes_differ = F.min(count_column) < F.max(count_column)
    return (
        writes_df.groupBy("source_system", "target_table")
        .agg(
            count("*").alias("loads"),
            F.max(count_column).alias("max_rows"),
            when(sizes_differ, regr_intercept(duration_column, count_column)).alias(
                "base_seconds"
            ),
            when(sizes_differ, regr_slope(duration_column, count_column)).alias(
                "seconds_per_row"
            ),
        )
        .withColumn(
            "seconds_at_double",
            col("base_seconds") + 2 * col("seconds_per_row") * col("max_rows"),
        )
    )


def estimate_catch_up_times(
    plan_df: DataFrame, slice_counts_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Estimate the total duration of pending loads per source and target, assuming each load runs separately.

    `plan_df` is a validated plan and `model_df` comes from `fit_load_times`. The estimate is null where no
    regression was fitted.
    """
    key_columns = ["source_system", "target_table"]
    predicted_seconds = col("base_seconds") + col("seconds_per_row") * col(
        "publish_count"
    )
    return (
        plan_df.filter("usable")
        .join(slice_counts_df, ["source_table", SLICE_COLUMN], "left")
        .fillna({"publish_count": 0})
        .join(model_df, key_columns, "left")
        .groupBy(key_columns)
        .agg(
            count("*").alias("pending_loads"),
            F.max("publish_count").alias("publish_count"),
            F.sum(when(predicted_seconds < 0, 0.0).otherwise(predicted_seconds)).alias(
                "estimated_seconds"
            ),
            bool_or(col("publish_count") > col("max_rows")).alias("extrapolated"),
        )
    )
