"""Tests for ParquetTable: lossless round trips, atomic commits and concurrent writers."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from lakeferry.runtime import run_in_parallel, create_local_dataframe
from lakeferry.sinks.file_switch import FileCommitLog
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.files import Folder
from tests.support import configured

SCHEMA = "name string, batch string, n int"
ROWS = [("a", "1", 1), ("a", "2", 2), ("b", "1", 3), (None, None, 4)]


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/a table"


@pytest.fixture
def table(spark, path) -> ParquetTable:
    return ParquetTable(spark, path).create(
        create_local_dataframe(spark, ROWS, SCHEMA), Layout("name", ["batch"])
    )


def collect_numbers(rows) -> list[int]:
    return sorted(row.n for row in rows.collect())


def negate(rows):
    return rows.withColumn("n", -col("n"))


def fail_after_renames(patch, max_renames: int) -> None:
    original_rename, renamed_paths = Folder.rename, []

    def rename_or_fail(folder, source, destination):
        if len(renamed_paths) == max_renames:
            raise KeyboardInterrupt
        renamed_paths.append(source)
        return original_rename(folder, source, destination)

    patch.setattr(Folder, "rename", rename_or_fail)


def test_special_partition_values_do_not_collide(spark, path):
    names = [
        None,
        "",
        " ",
        "is.null",
        "0042",
        "42",
        "a/b=c",
        "..",
        "süd📦",
        "A",
        "a",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    names += ["-", "a\n", "x" * 400]
    rows = [(name, "1", n) for n, name in enumerate(names)]
    table = ParquetTable(spark, path).create(
        create_local_dataframe(spark, rows, SCHEMA), Layout("name")
    )

    assert [[tuple(row) for row in table.read([name]).collect()] for name in names] == [
        [row] for row in rows
    ]


def test_create_on_existing_table_preserves_rows(spark, table):
    table.create(create_local_dataframe(spark, [("z", "9", 9)], SCHEMA))
    assert collect_numbers(table.read()) == [1, 2, 3, 4]


def test_interrupted_create_can_be_retried(spark, path, monkeypatch):
    def create_table() -> ParquetTable:
        return ParquetTable(spark, path).create(
            create_local_dataframe(spark, ROWS, SCHEMA), Layout("name")
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_renames(patch, 2)
        create_table()
    assert collect_numbers(create_table().read()) == [1, 2, 3, 4]


def test_new_partition_needs_one_rename_regardless_of_file_count(
    spark, table, monkeypatch
):
    rows = create_local_dataframe(spark, [("c", "1", n) for n in range(5, 10)], SCHEMA)
    with monkeypatch.context() as patch, configured(
        spark, {"spark.sql.files.maxRecordsPerFile": "1"}
    ):
        # One rename records the commit and one moves the partition.
        fail_after_renames(patch, 2)
        table.overwrite(rows, ["c"])

    assert len(table.read(["c"]).inputFiles()) == 5
    assert collect_numbers(table.read()) == list(range(1, 10))


def test_commit_replay_is_idempotent(spark, table, path):
    table.overwrite(
        create_local_dataframe(spark, [("b", "1", 30), ("c", "1", 5)], SCHEMA),
        ["b", "c"],
    )
    files = sorted(table.read().inputFiles())

    # A slow writer may replay a commit long after other writers have applied it.
    for commit_number in (1, 2):
        FileCommitLog(Folder(spark, path))._carry_out(commit_number)

    assert sorted(table.read().inputFiles()) == files
    assert collect_numbers(table.read()) == [1, 2, 4, 5, 30]


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, path).read()


def test_rejects_file_system_without_atomic_rename(spark):
    with pytest.raises(ValueError, match="atomic rename"):
        ParquetTable(spark, "s3a://bucket.invalid/table")


def test_replace_where_rewrites_only_affected_files_and_is_visible_to_plain_parquet_readers(
    spark, table, path
):
    table.replace_where(
        col("batch") == "3",
        create_local_dataframe(spark, [("a", "3", 5)], SCHEMA),
        ["a"],
    )
    files_before = set(table.read().inputFiles())
    table.replace_where(
        col("batch") == "3",
        create_local_dataframe(spark, [("a", "3", 50)], SCHEMA),
        ["a"],
    )

    assert (
        collect_numbers(table.read())
        == collect_numbers(spark.read.parquet(path))
        == [1, 2, 3, 4, 50]
    )
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert collect_numbers(
        spark.read.parquet(*map(str, Path(path, "_replaced").rglob("*.parquet")))
    ) == [5]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda rows: rows.withColumn(
                "n", when(col("n") < 3, 0).otherwise(raise_error("stop"))
            )
        )
    assert collect_numbers(table.read()) == [1, 2, 3, 4]


@pytest.mark.parametrize("renames", [0, 1, 3, 6])
def test_interrupted_rewrite_is_atomic(spark, table, path, monkeypatch, renames):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_renames(patch, renames)
        table.rewrite(negate)

    reopened = ParquetTable(spark, path)
    sign = -1 if renames else 1
    assert collect_numbers(reopened.read()) == sorted(sign * n for n in (1, 2, 3, 4))
    reopened.rewrite(negate)
    assert collect_numbers(reopened.read()) == sorted(-sign * n for n in (1, 2, 3, 4))


def test_rejects_non_string_partition_column(spark, path):
    with pytest.raises(TypeError, match="must hold text"):
        ParquetTable(spark, path).create(StructType.fromDDL(SCHEMA), Layout("n"))


def test_rejects_mismatched_column_types(table):
    with pytest.raises(TypeError):
        table.overwrite(table.read().withColumn("n", lit("text")))


@pytest.mark.parametrize(
    ("other", "attempts", "result"), [("a", 2, [3, 4, 11, 21]), ("b", 1, [2, 3, 4, 30])]
)
def test_rewrite_retries_only_on_partition_conflict(table, other, attempts, result):
    calls = []

    def increment_after_concurrent_write(rows):
        if not calls:
            table.rewrite(
                lambda existing_df: existing_df.withColumn("n", col("n") * 10), [other]
            )
        calls.append(rows)
        return rows.withColumn("n", col("n") + 1)

    table.rewrite(increment_after_concurrent_write, ["a"])
    assert (len(calls), collect_numbers(table.read())) == (attempts, result)


def test_concurrent_writers_do_not_lose_updates_or_duplicate_rows(spark, table, path):
    def increment() -> None:
        ParquetTable(spark, path).rewrite(
            lambda rows: rows.withColumn("n", col("n") + 1), ["b"]
        )

    load_batch = partial(
        table.replace_where,
        col("batch") == "7",
        create_local_dataframe(spark, [("a", "7", 70)], SCHEMA),
        ["a"],
    )
    run_in_parallel(spark, [increment] * 6 + [load_batch] * 2)
    assert collect_numbers(table.read()) == [1, 2, 4, 9, 70]


def test_commit_number_conflict_does_not_overwrite_earlier_commit(
    table, path, monkeypatch
):
    def rename_after_concurrent_write(folder, source, destination):
        monkeypatch.undo()
        table.rewrite(lambda existing_df: existing_df.limit(0), ["b"])
        return folder.rename(source, destination)

    monkeypatch.setattr(Folder, "rename", rename_after_concurrent_write)
    table.rewrite(lambda existing_df: existing_df.limit(0), ["a"])
    assert collect_numbers(table.read()) == [4]
    assert Path(path, "_swaps/3/done").exists()


def test_upsert_matches_null_keys(spark, table):
    table.upsert(
        create_local_dataframe(spark, [(None, None, 40), ("c", "1", 5)], SCHEMA),
        ["name", "batch"],
    )
    assert collect_numbers(table.read()) == [1, 2, 3, 5, 40]
