"""Build the DELETE statements that an external warehouse runs before a load's rows are appended."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    replace,
    when,
)

from lakeferry.model import FULL, INCR, INCR_PURGE, SLICE_COLUMN, Load
from lakeferry.plans.loads import LOAD_KEY

# DELETE statement template for each load mode.
DELETE_SQL = {
    FULL: "delete from {table} where data_src_nm='{slice}'",
    INCR: "delete from {table} where batch_id='{batch}' and data_src_nm='{slice}'",
    INCR_PURGE: "delete from {table} where (del_flg='1' or batch_id='{batch}') and data_src_nm='{slice}'",
}


def build_delete_statement(qualified_table: str, load: Load) -> str:
    """Build the DELETE statement for `load`, escaping single quotes in its slice name and batch ID."""
    slice_name, batch_id = (
        value.replace("'", "''") for value in (load.slice_name, load.batch_id or "")
    )
    return DELETE_SQL[load.mode].format(
        table=qualified_table, slice=slice_name, batch=batch_id
    )


def _escape_quotes(column: str) -> Column:
    return replace(column, lit("'"), lit("''"))


def build_planned_deletes(plan: DataFrame, database: str) -> DataFrame:
    """Return the qualified target and DELETE statement for each planned load with a valid mode, target and slice."""
    format_args = (
        "qualified_target",
        _escape_quotes(SLICE_COLUMN),
        _escape_quotes("batch_id"),
    )
    statements = [
        when(
            col("load_mode") == mode,
            format_string(
                template.format(table="%1$s", slice="%2$s", batch="%3$s"), *format_args
            ),
        )
        for mode, template in DELETE_SQL.items()
    ]
    return (
        plan.filter(col("load_mode").isin(*DELETE_SQL))
        .dropna(subset=["target_schema", "target_table", SLICE_COLUMN])
        .withColumn(
            "qualified_target",
            concat_ws(".", lit(database), "target_schema", "target_table"),
        )
        .select(
            *LOAD_KEY,
            "load_mode",
            "qualified_target",
            coalesce(*statements).alias("delete_sql")
        )
    )
