"""Union and join helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left_df, right_df: left_df.unionByName(right_df), dfs)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the given columns of several tables, adding each table's name as `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), *columns) for name, df in tables.items()
    )


def repeat_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row `n_copies` times (at least once), splitting large counts into chunks across tasks.

    Adaptive query execution would not parallelize this work, because it sizes tasks by their small input.
    """
    remaining_copies = explode(
        sequence(n_copies, lit(1).cast("long"), lit(-chunk_size).cast("long"))
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = df.withColumn("_left", remaining_copies).repartition(
        n_partitions, *df.columns, "_left"
    )
    copies_in_chunk = least("_left", lit(chunk_size)).cast("int")
    return chunks_df.withColumn(
        "_copy", explode(array_repeat(lit(True), copies_in_chunk))
    ).select(df.columns)


def look_up(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a per-key aggregate in a way that lets Spark split skewed keys across tasks.

    Adaptive query execution only optimizes a skewed join when both sides come directly from a shuffle, which
    an aggregate grouped by the join key does not. Adding the key's hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*on)
    joined_df = df.withColumn("_key_hash", key_hash).join(
        summary_df.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined_df.drop("_key_hash")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())
