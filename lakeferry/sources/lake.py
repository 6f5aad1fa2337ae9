"""Table providers that resolve the tables referenced by mappings."""

import re
from collections.abc import Mapping
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.model import TableRef
from lakeferry.sources.files import Folder


def is_plain_name(name: str | None) -> bool:
    """Return whether a name from a control table is safe to use unescaped in a path or SQL statement."""
    return (
        name is not None and re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) is not None
    )


def read_parquet(spark: SparkSession, path: str, declared: str | None) -> DataFrame:
    """Read a Parquet table, using the `declared` DDL schema if given.

    The declared column order is restored because Spark puts partition columns last.
    """
    if declared is None:
        return spark.read.parquet(path)
    return restore_column_order(spark.read.schema(declared).parquet(path), declared)


def restore_column_order(df: DataFrame, declared: str) -> DataFrame:
    columns = _parse_ddl(declared).names
    return df if df.columns == columns else df.select(columns)


@cache
def _parse_ddl(declared: str) -> StructType:
    return StructType.fromDDL(declared)


class TableProvider(Protocol):
    """A set of tables that can be looked up by the names in a mapping."""

    def schema(self, table: TableRef) -> StructType | None:
        """Return the schema, or None if the table does not exist. External systems raise their own error instead."""

    def read(self, table: TableRef) -> DataFrame:
        """Read the table's current rows."""


class FolderLake:
    """Tables stored as `<folder>/<name>.parquet` and resolved by name only.

    If `schemas` is given, only the listed tables are available and they use their declared schemas.
    Otherwise, every table in the directory is available, with its schema inferred from its files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._schemas = schemas

    def schema(self, table: TableRef) -> StructType | None:
        if self._schemas is not None:
            return (
                _parse_ddl(self._schemas[table.name])
                if table.name in self._schemas
                else None
            )
        if is_plain_name(table.name) and self._folder.exists(f"{table.name}.parquet"):
            return self.read(table).schema
        return None

    def read(self, table: TableRef) -> DataFrame:
        declared = None if self._schemas is None else self._schemas[table.name]
        return read_parquet(
            self._spark, f"{self._folder.path}/{table.name}.parquet", declared
        )


class CatalogLake:
    """Tables in the session catalog, resolved as `<schema>.<name>`.

    The catalog lists partition columns last, so tables in `schemas` are restored to their declared column order.
    """

    def __init__(self, spark: SparkSession, schemas: Mapping[str, str] | None = None):
        self._spark = spark
        self._schemas = schemas or {}

    def schema(self, table: TableRef) -> StructType | None:
        if all(map(is_plain_name, table)) and self._spark.catalog.tableExists(
            ".".join(table)
        ):
            return self._table(table).schema
        return None

    def read(self, table: TableRef) -> DataFrame:
        # Refresh so that a long-lived session does not reuse the file listing cached by its first read.
        self._spark.catalog.refreshTable(".".join(table))
        return self._table(table)

    def _table(self, table: TableRef) -> DataFrame:
        df = self._spark.table(".".join(table))
        return (
            restore_column_order(df, self._schemas[table.name])
            if table.name in self._schemas
            else df
        )
