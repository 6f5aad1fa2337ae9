"""Deduplicate, merge and track the history of record versions by business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeferry.functions.aggregates import max_row, order_text_columns_last
from lakeferry.functions.predicates import is_soft_deleted
from lakeferry.model import BATCH, DELETE_FLAG
from lakeferry.operators.combine import look_up
from lakeferry.operators.layout import repartition_by_key_range
from lakeferry.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize

# Keep a typical hash bucket well below the average rows per task, so buckets with a hot key are detectable.
_BUCKETS_PER_TASK = 4


def get_latest_versions(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by batch, then publish time, then the remaining columns.

    Rows with a null in any key column cannot be identified and are dropped.
    """
    order_columns = [
        name
        for name in dict.fromkeys([BATCH, "published_at", *df.columns])
        if name not in key_columns
    ]
    latest_df = (
        df.dropna(subset=key_columns)
        .groupBy(order_text_columns_last(df, key_columns))
        .agg(max_row(*order_columns).alias("newest"))
    )
    return latest_df.select(*key_columns, "newest.*").select(df.columns)


def get_latest_versions_by_range(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return `get_latest_versions` range-partitioned by key, using one shuffle to deduplicate and partition.

    That shuffle has no map-side aggregation, so hot keys are deduplicated separately first.
    """
    df = df.dropna(subset=key_columns)
    is_hot = _is_hot_bucket(df, key_columns)
    preaggregated_df = df.filter(~is_hot).unionByName(
        materialize(get_latest_versions(df.filter(is_hot), key_columns))
    )
    return get_latest_versions(
        preaggregated_df.repartitionByRange(*key_columns), key_columns
    )


def _is_hot_bucket(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return a predicate for hash buckets that exceed the average rows per task or shuffle less if pre-aggregated.

    Pre-aggregating shuffles one row per key and input partition, and then one row per key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(F.hash(*key_columns), lit(num_partitions * _BUCKETS_PER_TASK))
    key_count, key_partition_count = (
        approx_count_distinct(xxhash64(*columns), rsd=0.2)
        for columns in (key_columns, [*key_columns, "_task"])
    )
    bucket_stats = (
        df.withColumn("_task", spark_partition_id())
        .groupBy(bucket.alias("bucket"))
        .agg(
            count("*").alias("rows"),
            (key_partition_count + key_count).alias("combined"),
        )
        .collect()
    )
    rows_per_task = sum(stats.rows for stats in bucket_stats) / num_partitions
    return bucket.isin(
        [
            stats.bucket
            for stats in bucket_stats
            if stats.rows > min(rows_per_task, stats.combined)
        ]
    )


def merge_versions(
    target_df: DataFrame,
    versions_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    *,
    matched: bool = False,
    ranged: bool = False,
) -> DataFrame:
    """Upsert `versions_df` into `target_df`, removing keys whose incoming version is soft-deleted.

    `versions_df` holds one row per key, from batch `batch_id`. Keys that the target already has from a later
    batch are skipped, so replaying an old batch cannot undo a correction. The target is shuffled only if more
    than `broadcast_limit` keys change, and `versions_df` only if more than that many target keys are newer.

    Set `matched` if every key in `target_df` is known to be in `versions_df`, to skip a redundant lookup.
    Set `ranged` if `versions_df` is range-partitioned by `key_columns`, to partition the result the same way.
    """
    newer_keys_df = broadcast_if_small(
        target_df.filter(col(BATCH) > batch_id).select(*key_columns).distinct(),
        broadcast_limit,
    )
    changes_df = versions_df.join(newer_keys_df, list(key_columns), "anti")
    upserts_df = changes_df.filter(~is_soft_deleted())
    if matched:
        unchanged_df = look_up(target_df, newer_keys_df, key_columns, "semi")
    else:
        unchanged_df = look_up(
            target_df,
            broadcast_if_small(changes_df.select(*key_columns), broadcast_limit),
            key_columns,
            "anti",
        )
    if ranged:
        # Materialize first, otherwise sampling for the range boundaries runs the join a second time.
        unchanged_df = repartition_by_key_range(materialize(unchanged_df), *key_columns)
        if newer_keys_df.count() > broadcast_limit:
            upserts_df = repartition_by_key_range(upserts_df, *key_columns)
    return unchanged_df.unionByName(upserts_df).select(target_df.columns)


def build_validity_periods(
    df: DataFrame, key_columns: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and range of batches in which `tracked_columns` did not change.

    A soft-deleted row closes a period without opening a new one. Rows are deduplicated first, so the
    windows process at most one row per key and batch.
    """
    latest_per_batch_df = get_latest_versions(
        df.select(*key_columns, BATCH, "published_at", *tracked_columns, DELETE_FLAG),
        [*key_columns, BATCH],
    )
    window = Window.partitionBy(*key_columns).orderBy(BATCH)
    state = col("state")
    return (
        latest_per_batch_df.select(
            *key_columns,
            BATCH,
            when(~is_soft_deleted(), struct(*tracked_columns)).alias("state"),
        )
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("changed")
        .withColumn("valid_to", lead(BATCH).over(window))
        .filter(state.isNotNull())
        .select(
            *key_columns,
            col(BATCH).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            "state.*",
        )
    )
