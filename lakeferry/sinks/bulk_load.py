"""A connector for warehouses that support JDBC and a bulk-load statement but have no Spark data source.

Executors stage the rows as CSV files in the shared directory, which the warehouse must be able to read.
A single transaction then runs the pre-actions and loads the files. Spark commits only one attempt of each
task, so executor loss cannot duplicate rows, as it can when executors insert over JDBC.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import StructField

from lakeferry.functions.text import as_text
from lakeferry.runtime import get_shared_folder
from lakeferry.sinks.external import APPEND_OPTIONS
from lakeferry.sources.database import Database
from lakeferry.sources.files import Folder

_NON_JDBC_OPTIONS = frozenset({"url", "dbtable", "preactions", *APPEND_OPTIONS})


def _encode_csv_field(field: StructField) -> Column:
    """Quote every non-null value, so that an empty field always means null and loaders do not trim whitespace."""
    text = as_text(col(field.name), field.dataType)
    quote = lit('"')
    return coalesce(concat(quote, replace(text, quote, lit('""')), quote), lit(""))


class BulkLoadConnector:
    """Appends directly to the target table and cleans up staged files whether or not the load succeeds.

    The connection options are `url` and any JDBC properties. `copy_statement` may use `{schema}`,
    `{table}`, and either `{folder}` to run once or `{file}` to run for each staged file.
    """

    def __init__(self, spark: SparkSession, copy_statement: str):
        self._spark = spark
        self._copy_statement = copy_statement

    def read(self, options: Mapping[str, str]) -> DataFrame:
        return self._database(options).query(f"select * from {options['dbtable']}")

    def append(self, df: DataFrame, options: Mapping[str, str]) -> None:
        schema, table = options["dbtable"].rsplit(".", 1)
        with Folder(self._spark, get_shared_folder(self._spark)).temporary(
            "stage"
        ) as staging_dir:
            df.select(concat_ws(",", *map(_encode_csv_field, df.schema))).write.text(
                staging_dir.path
            )
            escaped_path = staging_dir.path.replace("'", "''")
            copy_statements = {
                self._copy_statement.format(
                    schema=schema,
                    table=table,
                    folder=escaped_path,
                    file=f"{escaped_path}/{name}",
                )
                for name in staging_dir.glob("part-*")
            }
            with self._database(options).transaction() as transaction:
                for statement in filter(
                    None, (*options["preactions"].split(";"), *sorted(copy_statements))
                ):
                    transaction.execute(statement)

    def _database(self, options: Mapping[str, str]) -> Database:
        properties = {
            name: value
            for name, value in options.items()
            if name not in _NON_JDBC_OPTIONS
        }
        return Database(self._spark, options["url"], properties)
