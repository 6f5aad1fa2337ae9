"""Repartition DataFrames for partitioned writes."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

# Each write task should get at most 1 / _SALT_BUCKETS of the rows or _SMALL_ROW_COUNT rows, whichever is larger.
_SALT_BUCKETS = 32
_SMALL_ROW_COUNT = 100_000


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition `df` by `columns`, splitting skewed partitions if adaptive query execution (AQE) is enabled."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *columns)
    # Without AQE, Spark would ignore the hint and every task would write a file for every group.
    return df.repartition(*columns)


def repartition_by_key_range(df: DataFrame, *key_columns: str) -> DataFrame:
    """Range-partition `df` by `key_columns`, using the input partition ID to split hot keys."""
    return (
        df.withColumn("_task", spark_partition_id())
        .repartitionByRange(*key_columns, "_task")
        .drop("_task")
    )


def repartition_with_salting(
    df: DataFrame, column: str, row_counts: Mapping[str | None, int]
) -> DataFrame:
    """Repartition `df` by `column` to limit the file count, salting hot values across multiple write tasks.

    `row_counts` maps each value to its number of rows. Spark's own skew handling still applies, but it
    is based on compressed size and so can miss partitions with millions of similar rows.
    """
    rows_per_task = max(_SMALL_ROW_COUNT, sum(row_counts.values()) / _SALT_BUCKETS)
    salt_bucket_counts = [
        when(col(column).eqNullSafe(value), math.ceil(row_count / rows_per_task))
        for value, row_count in row_counts.items()
        if row_count > rows_per_task
    ]
    # Salt by input partition ID: a row hash would not split duplicates, and a random salt is not stable on retry.
    salted_df = df.withColumn(
        "_salt", spark_partition_id() % coalesce(*salt_bucket_counts, lit(1))
    )
    return rebalance(salted_df, column, "_salt").drop("_salt")
