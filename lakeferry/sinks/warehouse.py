"""The warehouse interface used by loads, and a Parquet-backed implementation."""

from collections.abc import Collection, Sequence
from copy import copy
from typing import Protocol, Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lakeferry.functions.predicates import in_cells, in_parts, is_soft_deleted_in
from lakeferry.model import (
    BATCH,
    FULL,
    INCR_PURGE,
    INCREMENTAL_MODES,
    SLICE_COLUMN,
    SliceBatch,
    Load,
    TableRef,
)
from lakeferry.operators.replace import build_delete_condition
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.lake import TableProvider, is_plain_name


class Warehouse(TableProvider, Protocol):
    """Interface to the target tables in one database."""

    # Whether a select list must match the target's column types exactly. If False, loads cast the values.
    exact_types: bool

    def read_parts(
        self, table: TableRef, scopes: Collection[SliceBatch | str]
    ) -> DataFrame:
        """Read the given batches and whole slices without scanning the rest of the table."""

    def qualified_name(self, table: TableRef) -> str:
        """Return the fully qualified name. References with the same qualified name identify the same table."""

    def replace(
        self, table: TableRef, loads: Sequence[Load], incoming_df: DataFrame
    ) -> None:
        """Delete the rows that `loads` supersede, then append `incoming_df`, even if it is empty."""


def get_rows_to_delete(warehouse: Warehouse, loads: Sequence[Load]) -> DataFrame:
    """Return the existing rows that `loads` would delete. All loads must have the same target."""
    candidates_df = warehouse.read_parts(
        loads[0].feed.target, {load.reach for load in loads} - {None}
    )
    return candidates_df.filter(build_delete_condition(loads))


def get_target_layout(schema: StructType) -> Layout:
    """Return a layout partitioned by slice. Each load writes its own files, which keeps batches separate."""
    return Layout(
        SLICE_COLUMN, [BATCH] if BATCH in map(str.lower, schema.names) else []
    )


class ParquetWarehouse:
    """Target tables stored at `<root>/<database>/<schema>/<table>` and partitioned by slice.

    A table without a schema is stored directly under the database directory. With `ignore_schemas`,
    all tables are stored there and resolved by name only.
    """

    exact_types = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        ignore_schemas: bool = False,
    ):
        self._spark = spark
        self._database = database
        self._folder = f"{root.rstrip('/')}/{quote(database, safe='')}"
        self._ignore_schemas = ignore_schemas
        self._tables: dict[str, ParquetTable] = {}
        self._expected: Sequence[Load] = ()

    def expecting(self, loads: Sequence[Load]) -> Self:
        """Return a copy of this warehouse that writes the rows each of `loads` will delete to separate files.

        Each slice is then rewritten once for the whole sequence of loads instead of once per load.
        """
        warehouse = copy(self)
        warehouse._expected = [
            load
            for load in loads
            if load.mode in INCREMENTAL_MODES and load.slice_name is not None
        ]
        return warehouse

    def create(
        self, name: str, df_or_schema: DataFrame | StructType, schema: str | None = None
    ) -> ParquetTable:
        """Create a target table from a DataFrame or a StructType if it does not exist."""
        table_schema = (
            df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
        )
        return self.table(name, schema).create(
            df_or_schema, get_target_layout(table_schema)
        )

    def can_hold(self, table: TableRef) -> bool:
        return all(map(is_plain_name, self._name_parts(table)))

    def table(self, name: str, schema: str | None = None) -> ParquetTable:
        table = TableRef(schema, name)
        if not self.can_hold(table):
            raise ValueError(f"Not a table name: {table}")
        path = "/".join((self._folder, *self._name_parts(table)))
        if path not in self._tables:
            self._tables[path] = ParquetTable(self._spark, path)
        return self._tables[path]

    def schema(self, table: TableRef) -> StructType | None:
        if (
            self.can_hold(table)
            and (parquet_table := self.table(table.name, table.schema)).exists()
        ):
            return parquet_table.schema
        return None

    def read(self, table: TableRef) -> DataFrame:
        return self.table(table.name, table.schema).read()

    def read_parts(
        self, table: TableRef, scopes: Collection[SliceBatch | str]
    ) -> DataFrame:
        slices = {
            scope.slice_name if isinstance(scope, SliceBatch) else scope
            for scope in scopes
        }
        return (
            self.table(table.name, table.schema).read(slices).filter(in_parts(scopes))
        )

    def qualified_name(self, table: TableRef) -> str:
        return ".".join(map(str, (self._database, *self._name_parts(table))))

    def replace(
        self, table: TableRef, loads: Sequence[Load], incoming_df: DataFrame
    ) -> None:
        """Delete superseded rows and append `incoming_df` in a single commit.

        Full loads drop their slices without reading them. Other loads rewrite only files with superseded rows.
        """
        loads = [load for load in loads if load.slice_name is not None]
        partial_loads = [load for load in loads if load.mode != FULL]
        self.table(table.name, table.schema).replace_where(
            build_delete_condition(partial_loads),
            incoming_df,
            partitions={load.slice_name for load in partial_loads},
            discard={load.slice_name for load in loads if load.mode == FULL},
            apart_by=self._deleted_together(table, partial_loads),
        )

    def _deleted_together(
        self, table: TableRef, current_loads: Sequence[Load]
    ) -> Column | None:
        """Build a label for each group of rows that an expected load will delete from the slices of `current_loads`."""
        target_name = self.qualified_name(table)
        slices = {load.slice_name for load in current_loads}
        expected_loads = [
            load
            for load in self._expected
            if load.slice_name in slices
            and self.qualified_name(load.feed.target) == target_name
        ]
        if set(expected_loads) <= set(current_loads):
            return None
        is_purged = is_soft_deleted_in(
            {load.slice_name for load in expected_loads if load.mode == INCR_PURGE}
        )
        return when(is_purged, "marked").when(
            in_cells({load.cell for load in expected_loads}), col(BATCH).cast("string")
        )

    def _name_parts(self, table: TableRef) -> Sequence[str | None]:
        return [table.name] if self._ignore_schemas or table.schema is None else table
