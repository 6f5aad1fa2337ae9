"""Reject loads that would shrink a slice beyond a threshold.

A load deletes rows whether or not anything replaces them. An empty or partially published slice would
therefore overwrite the warehouse's only good copy.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.predicates import in_slices
from lakeferry.model import BATCH, DELETE_FLAG, SLICE_COLUMN, Load
from lakeferry.plans.effects import compute_load_effects
from lakeferry.runtime import collect_bounded, create_local_dataframe
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.lake import TableProvider


def find_shrink_violations(
    spark: SparkSession,
    lake: TableProvider,
    warehouse: Warehouse,
    loads: Sequence[Load],
    max_shrink: float,
) -> dict[Load, str]:
    """Return an error message for each load that would shrink its slice by more than the fraction `max_shrink`.

    Each load is evaluated independently against the current state of the targets.
    """
    if not loads:
        return {}
    feeds = {load.feed for load in loads}
    slices = {load.slice_name for load in loads} - {None}
    published_dfs = {
        repr(table): lake.read(table).filter(in_slices(slices))
        for table in {feed.source for feed in feeds}
    }
    target_dfs = {
        repr(table): warehouse.read_parts(table, slices)
        for table in {feed.target for feed in feeds}
    }
    plan_df = create_local_dataframe(
        spark,
        [
            (
                position,
                repr(load.feed.source),
                repr(load.feed.target),
                load.mode,
                load.slice_name,
                load.batch_id,
            )
            for position, load in enumerate(loads)
        ],
        f"position int, source_table string, target_table string, load_mode string, {SLICE_COLUMN} string, {BATCH} string",
    )
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    effects_df = compute_load_effects(
        plan_df, _with_batch_and_flag(published_dfs), _with_batch_and_flag(target_dfs)
    )
    violations_df = effects_df.filter(
        rows_before - rows_after > max_shrink * rows_before
    )
    return {
        loads[
            row.position
        ]: f"The load would shrink its slice from {row.rows_before} to {row.rows_after} rows"
        for row in collect_bounded(violations_df, "loads")
    }


def _with_batch_and_flag(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Project each table to its slice, batch and delete flag columns, filling missing columns with null."""
    schema = StructType(
        [StructField(name, StringType()) for name in (SLICE_COLUMN, BATCH, DELETE_FLAG)]
    )
    return {name: df.to(schema) for name, df in tables.items()}
