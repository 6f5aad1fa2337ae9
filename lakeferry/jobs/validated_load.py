"""Incremental load that validates every row and quarantines the invalid ones."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, when

from lakeferry.functions.predicates import null_as_false, in_slices, is_ready
from lakeferry.model import BATCH, DELETE_FLAG, SOFT_DELETED
from lakeferry.operators.combine import look_up
from lakeferry.runtime import broadcast_if_small, materialize
from lakeferry.sinks.parquet_table import Layout, ParquetTable

LOADED = "LOADED"
VALID_DELETE_FLAGS = ("0", SOFT_DELETED)


def with_validation_results(
    df: DataFrame,
    journal: DataFrame,
    slices: Collection[str],
    business_key: Sequence[str],
) -> DataFrame:
    """Add a `verdict` column with the first validation check each row fails, or LOADED if all pass."""
    file_key = ["file_id", BATCH]
    ready_files = (
        journal.filter(is_ready()).groupBy(*file_key).agg(lit(True).alias("_ready"))
    )
    verdict = (
        when(~null_as_false(in_slices(slices)), "UNMAPPED_SLICE")
        .when(
            array_contains(array(*(col(name).isNull() for name in business_key)), True),
            "NULL_KEY",
        )
        .when(~col(DELETE_FLAG).isin(*VALID_DELETE_FLAGS), "BAD_DELETE_FLAG")
        .when(col("_ready").isNull(), "FILE_NOT_READY")
        .otherwise(LOADED)
    )
    return look_up(df, broadcast_if_small(ready_files), file_key).select(
        *df.columns, verdict.alias("verdict")
    )


def load_validated(
    published: DataFrame,
    journal: DataFrame,
    target: ParquetTable,
    quarantine_path: str,
    *,
    slices: Collection[str],
    business_key: Sequence[str],
    batch_id: str,
) -> ParquetTable:
    """Overwrite one batch of `slices` in `target` with its valid rows and return a quarantine table of the rest.

    The batch is overwritten in both tables, so the job is idempotent. Validation results are materialized
    before either write, so every row lands in exactly one of the two tables.
    """
    in_batch = col(BATCH) == batch_id
    validated_df = materialize(
        with_validation_results(
            published.filter(in_batch), journal.filter(in_batch), slices, business_key
        )
    )
    is_valid = col("verdict") == LOADED

    quarantine = ParquetTable(target.spark, quarantine_path).create(
        validated_df.schema, Layout(BATCH)
    )
    quarantine.overwrite(validated_df.filter(~is_valid), [batch_id])
    target.replace_where(
        in_batch, validated_df.filter(is_valid).drop("verdict"), slices
    )
    return quarantine
