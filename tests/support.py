"""Helpers for building test tables and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeferry.model import SLICE_BATCH_KEY
from lakeferry.runtime import run_in_parallel, create_local_dataframe
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS, SCHEMAS, TARGET_SCHEMAS


@cache
def arrow_schema(name: str) -> pa.Schema:
    """Convert a table's declared schema to an Arrow schema without a Spark session."""
    ddl = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    ddl = ddl.replace("<", "(").replace(">", ")").replace(":", " ")
    connection = duckdb.connect()
    connection.execute(f"create table t ({ddl})")
    return connection.table("t").to_arrow_table().schema


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write `rows` to a single Parquet file with the schema of table `name`. Missing columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), path)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset to `folder` and return its path. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_partitioned(spark, folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset like `write_tables`, partitioning the published and target tables by slice and batch."""

    def write_table(name: str) -> None:
        if name in PUBLISHED_SCHEMAS | TARGET_SCHEMAS:
            frame(spark, name, tables[name]).coalesce(1).write.partitionBy(
                *SLICE_BATCH_KEY
            ).parquet(f"{folder}/{name}.parquet")
        else:
            write_rows(folder / f"{name}.parquet", name, tables[name])

    run_in_parallel(spark, [partial(write_table, name) for name in SCHEMAS])
    return str(folder)


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def frame(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of table `name`."""
    columns = arrow_schema(name).names
    return create_local_dataframe(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def to_row_dicts(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def hashable(value):
    if isinstance(value, dict):
        return tuple((name, hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return ("list", *map(hashable, value))
    # Round floats because summation order can differ between engines.
    return float(f"{round(value, 10):.8g}") if isinstance(value, float) else value


def to_multiset(result) -> Counter:
    return Counter(map(hashable, to_row_dicts(result)))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:2]}, {len(missing)} missing {missing[:2]}"


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups


def live(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["del_flg"] != "1"]


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
