"""Key integrity checks for constraints that loading by slice and batch does not enforce."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    forall,
    lit,
    lower,
    replace,
    split,
    when,
)

from lakeferry.functions.aggregates import max_row
from lakeferry.functions.predicates import is_soft_deleted
from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.operators.combine import union_with_label, union_all
from lakeferry.plans.pending import get_active_configurations
from lakeferry.runtime import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_within_limit,
    collect_bounded,
    create_local_dataframe,
)


def find_unapplied_deletes(
    published: DataFrame,
    target: DataFrame,
    business_key: Sequence[str],
    amount_column: str,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Find keys that are soft-deleted in their latest published batch but still have non-deleted target rows.

    A purge removes only the soft-deleted row, so older versions of the key still count toward `amount_column` totals.
    With at most `broadcast_limit` soft-deleted rows, their keys are broadcast to filter both sides before the shuffle.
    """
    key = [*business_key, SLICE_COLUMN]
    soft_deleted_keys = published.filter(is_soft_deleted()).select(key)
    if soft_deleted_keys.count() <= broadcast_limit:
        published, target = (
            df.join(broadcast(soft_deleted_keys), key, "semi")
            for df in (published, target)
        )
    latest_deletes = (
        published.dropna(subset=[*key, BATCH])
        .withColumn("marked", is_soft_deleted())
        .groupBy(*key)
        .agg(max_row(BATCH, "marked").alias("last"))
        .filter("last.marked")
        .select(*key, col("last")[BATCH].alias("deleted_in"))
    )
    target_summary = target.groupBy(*key).agg(
        count_if(~is_soft_deleted()).alias("live_rows"),
        F.sum(when(~is_soft_deleted(), col(amount_column))).alias("live_amount"),
        bool_or(is_soft_deleted()).alias("marker_present"),
    )
    unapplied = latest_deletes.join(target_summary.filter(col("live_rows") > 0), key)
    return unapplied.select(
        SLICE_COLUMN,
        *business_key,
        "deleted_in",
        "live_rows",
        "live_amount",
        "marker_present",
    )


def find_missing_accounts(
    shipments: DataFrame,
    visits: DataFrame,
    accounts: DataFrame,
    published_accounts: DataFrame,
) -> DataFrame:
    """Find accounts referenced by non-deleted fact rows but missing from `accounts`, and flag those in the lake.

    Aggregates a union of all four tables instead of joining them, which avoids join skew on a hot account id.
    """
    origin = col("origin")
    tables = {
        "shipment": shipments.filter(~is_soft_deleted()),
        "visit": visits.filter(~is_soft_deleted()),
        "account": accounts,
        "lake": published_accounts,
    }
    return (
        union_with_label(tables, "origin", "account_id", BATCH)
        .filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            count_if(origin == "shipment").alias("shipment_rows"),
            count_if(origin == "visit").alias("visit_rows"),
            F.min(when(origin.isin("shipment", "visit"), col(BATCH))).alias(
                "first_batch"
            ),
            bool_or(origin == "lake").alias("published"),
            bool_or(origin == "account").alias("replicated"),
        )
        .filter(~col("replicated") & (col("shipment_rows") + col("visit_rows") > 0))
        .drop("replicated")
    )


def find_key_violations(
    load_config: DataFrame, routes: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and duplicate keys in each mapped slice, for every primary key configured for it.

    Each target is scanned once, regardless of how many primary keys its sources declare.
    """
    declared_keys = (
        get_active_configurations(load_config)
        .filter(col("primary_key").isNotNull())
        .join(
            routes.withColumnRenamed("source_table", "publish_tablename"),
            ["source_system", "publish_tablename"],
        )
        .filter(col("target_table").isin(*targets))
        .select(
            "source_system",
            "publish_tablename",
            lower(replace("primary_key", lit(" "))).alias("key_columns"),
            "target_table",
            SLICE_COLUMN,
        )
        .distinct()
    )
    check_key = ["target_table", SLICE_COLUMN, "key_columns"]
    checks = collect_bounded(
        declared_keys.select(check_key).distinct(), "declared keys"
    )
    violation_counts = union_all(
        _count_keys(df, [row for row in checks if row.target_table == name])
        for name, df in targets.items()
    )
    is_valid = coalesce(
        *(
            when(col("target_table") == name, _key_columns_exist(df.columns))
            for name, df in targets.items()
        )
    )
    return (
        declared_keys.join(violation_counts, check_key, "left")
        .fillna(0)
        .select(
            "source_system",
            "publish_tablename",
            "key_columns",
            is_valid.alias("valid_key"),
            "slice_rows",
            *(
                when(is_valid, col(name)).alias(name)
                for name in ("null_key_rows", "repeated_keys", "surplus_rows")
            ),
        )
    )


def _key_columns_exist(columns: Sequence[str]) -> Column:
    return forall(
        split("key_columns", ","),
        lambda name: name.isin([column.lower() for column in columns]),
    )


def _count_keys(target: DataFrame, checks: Collection[Row]) -> DataFrame:
    """Count violations per check by grouping on all key columns and nulling out those not in the check's key."""
    declared_columns = {name for row in checks for name in row.key_columns.split(",")}
    columns = [name for name in target.columns if name.lower() in declared_columns]
    checks_df = create_local_dataframe(
        target.sparkSession,
        [
            (*row, [name.lower() in row.key_columns.split(",") for name in columns])
            for row in checks
        ],
        f"target_table string, {SLICE_COLUMN} string, key_columns string, in_key array<boolean>",
    )
    key_parts = [
        when(col("in_key")[i], col(name)).alias(f"part{i}")
        for i, name in enumerate(columns)
    ]
    null_flags = [
        col("in_key")[i] & col(name).isNull() for i, name in enumerate(columns)
    ]
    has_null = array_contains(array(lit(False), *null_flags), True)

    check_key = ["target_table", SLICE_COLUMN, "key_columns"]
    row_count = col("count")
    key_not_null = ~col("has_null")
    return (
        target.join(broadcast_if_within_limit(checks_df, len(checks)), SLICE_COLUMN)
        .groupBy(*check_key, has_null.alias("has_null"), *key_parts)
        .count()
        .groupBy(*check_key)
        .agg(
            F.sum(row_count).alias("slice_rows"),
            F.sum(when(~key_not_null, row_count)).alias("null_key_rows"),
            count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
            F.sum(when(key_not_null, row_count - 1)).alias("surplus_rows"),
        )
    )
