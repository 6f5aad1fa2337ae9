"""Backfill published columns that are missing from a target table, without a full reload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.operators.combine import look_up
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sinks.warehouse import get_target_layout

FILLED = "FILLED"
AMBIGUOUS = "AMBIGUOUS"
NO_SOURCE = "NO_SOURCE"


def backfill_columns(
    published_df: DataFrame,
    target_df: DataFrame,
    business_key: Sequence[str],
    output_table: ParquetTable,
) -> None:
    """Atomically write the backfilled target to `output_table`. The original is kept, so interruption is safe."""
    backfilled_df = with_backfilled_columns(published_df, target_df, business_key)
    output_table.create(
        backfilled_df.schema, get_target_layout(backfilled_df.schema)
    ).overwrite(backfilled_df)


def with_backfilled_columns(
    published_df: DataFrame, target_df: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Append the missing published columns and a `backfill` status to each target row, keeping existing values.

    Rows are joined on slice and business key, which must be non-null, and null-safely on batch, file and publish
    time. The status is FILLED if all matching published rows have the same values in the new columns. Otherwise
    those columns are null and the status is AMBIGUOUS (conflicting values) or NO_SOURCE (no match). Published rows
    are first aggregated to one per join key, so duplicates cannot cause join fan-out.
    """
    new_columns = [
        name
        for name in published_df.columns
        if name.lower() not in map(str.lower, target_df.columns)
    ]
    # Wrapping the key columns in a struct makes the join null-safe.
    join_key = struct(
        *business_key, "file_id", "published_at", SLICE_COLUMN, BATCH
    ).alias("_identity")
    new_values = struct(*new_columns)
    lookup_df = (
        published_df.dropna(subset=[SLICE_COLUMN, *business_key])
        .groupBy(join_key)
        .agg(
            F.min(new_values).alias("_values"),
            (F.min(new_values) == F.max(new_values)).alias("_agree"),
        )
    )
    is_consistent = col("_agree")
    return look_up(target_df.select("*", join_key), lookup_df, ["_identity"]).select(
        *target_df.columns,
        *(
            when(is_consistent, col("_values")[name]).alias(name)
            for name in new_columns
        ),
        when(is_consistent, FILLED)
        .when(~is_consistent, AMBIGUOUS)
        .otherwise(NO_SOURCE)
        .alias("backfill"),
    )
