"""External warehouse sink: a connector runs each load's DELETE as a pre-action, then appends the rows."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.predicates import in_parts
from lakeferry.model import SliceBatch, Load, LoadError, RowsRejectedError, TableRef
from lakeferry.plans.statements import build_delete_statement
from lakeferry.sources.lake import is_plain_name

# Maps each field of the stored secret to the connector's connection option.
OPTION_FOR_SECRET_FIELD = {
    "username": "sfuser",
    "password": "sfpassword",
    "account": "sfaccount",
    "warehouse": "sfwarehouse",
    "database": "sfdatabase",
    "schema": "sfschema",
    "role": "sfrole",
    "url": "sfURL",
}

# Connector options for every append: write directly to the target, do not truncate it, and purge staged files.
APPEND_OPTIONS = {"usestagingtable": "off", "truncate_table": "off", "purge": "on"}

# Connectors split pre-actions on ';' and expand '%', and some warehouses treat '\' as an escape character.
_UNSAFE_PREACTION_CHARS = frozenset(";%\\")


def build_connection_options(secret: Mapping[str, str]) -> dict[str, str]:
    """Build connector options from a secret fetched by the caller, omitting missing or empty fields."""
    return {
        option: secret[field]
        for field, option in OPTION_FOR_SECRET_FIELD.items()
        if secret.get(field)
    }


class Connector(Protocol):
    """Reads from and appends to the warehouse table specified by the `dbtable` option."""

    def read(self, options: Mapping[str, str]) -> DataFrame:
        """Read the table as a DataFrame."""

    def append(self, df: DataFrame, options: Mapping[str, str]) -> None:
        """Run the statements in the `preactions` option, then append `df`."""


@dataclass(frozen=True)
class SparkConnector:
    """A connector backed by a warehouse's native Spark data source, resolved on the classpath by format name."""

    spark: SparkSession
    format_name: str

    def read(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.read.format(self.format_name).options(**options).load()

    def append(self, df: DataFrame, options: Mapping[str, str]) -> None:
        df.write.format(self.format_name).options(**options).mode("append").save()


class ConnectorWarehouse:
    """A warehouse accessed through `connector` with the caller's connection `options`.

    Tables are named `<database>.<schema>.<table>`. Omit `database` if the connection already selects it.
    """

    # Warehouse types can differ from Spark's: a bigint may be stored as decimal(38,0), and a struct as JSON text.
    exact_types = False

    def __init__(
        self,
        connector: Connector,
        options: Mapping[str, str],
        database: str | None = None,
    ):
        self._connector = connector
        self._options = dict(options)
        self._database = () if database is None else (database,)

    def qualified_name(self, table: TableRef) -> str:
        parts = (*self._database, *table)
        if not all(map(is_plain_name, parts)):
            raise LoadError(f"Not a table name that can be used in SQL: {parts}")
        return ".".join(parts)

    def schema(self, table: TableRef) -> StructType:
        return self.read(table).schema

    def read(self, table: TableRef) -> DataFrame:
        return self._connector.read(
            self._options | {"dbtable": self.qualified_name(table)}
        )

    def read_parts(
        self, table: TableRef, partitions: Collection[SliceBatch | str]
    ) -> DataFrame:
        return self.read(table).filter(in_parts(partitions))

    def write_options(self, table: TableRef, loads: Sequence[Load]) -> dict[str, str]:
        """Build the append options, using the same fully qualified table for the deletes and the append."""
        table_name = self.qualified_name(table)
        # All deletes run before a single append, so they can safely be reordered and deduplicated.
        deletes = sorted(
            {
                build_delete_statement(table_name, load)
                for load in loads
                if load.slice_name is not None
            }
        )
        for statement in deletes:
            if not _UNSAFE_PREACTION_CHARS.isdisjoint(statement):
                raise RowsRejectedError(
                    f"A slice or batch name cannot be passed safely as a pre-action: {statement}"
                )
        return (
            self._options
            | APPEND_OPTIONS
            | {"dbtable": table_name, "preactions": ";".join(deletes)}
        )

    def replace(
        self, table: TableRef, loads: Sequence[Load], incoming_df: DataFrame
    ) -> None:
        self._connector.append(incoming_df, self.write_options(table, loads))
