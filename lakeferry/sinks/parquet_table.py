"""A plain partitioned Parquet directory that supports deleting and inserting rows in a single commit.

Spark has no DELETE or MERGE for Parquet, and overwriting in place loses rows if a job is interrupted. Instead,
Spark finds the files containing affected rows and writes replacements, and a `FileCommitLog` commits them.
Any Spark job can read the directory; the layout is the same regardless of table size::

    <table>/partition=<value of the partition column>/*.parquet
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructType

from lakeferry.functions.partitions import folder_name, row_folder_name
from lakeferry.operators.combine import join_null_safe
from lakeferry.operators.layout import repartition_by_key_range, rebalance
from lakeferry.operators.replace import replace_rows
from lakeferry.runtime import materialize, create_local_dataframe
from lakeferry.sinks.file_split import (
    CHOSEN,
    FILE,
    ROW,
    read_and_flag_rows,
    read_with_row_positions,
)
from lakeferry.sinks.file_switch import (
    ATOMIC_RENAME_SCHEMES,
    FileCommitLog,
    put_if_absent,
    published,
)
from lakeferry.sources.files import Folder, get_filesystem_scheme

log = logging.getLogger(__name__)

T = TypeVar("T")
Transform = Callable[[DataFrame], DataFrame]
# Partition values. A None element selects the null partition; None instead of a collection selects all partitions.
PartitionScope = Collection[str | None] | None

_DEFINITION_NAME = "_definition"
_FOLDER = "partition"
_FILE = "_file"
_GROUP = "_group"
# Reserved directory name that cannot collide with any encoded partition value.
_SET_ASIDE = "set.aside"


@dataclass(frozen=True)
class Layout:
    """Physical table layout: partitioned by the string column `partition_by`, with each file sorted by `sort_by`.

    A `ranged` table range-partitions every write by the sort key. This costs a sampling pass, but lets an
    update to a few keys skip the files in all other ranges.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    ranged: bool = False


class ParquetTable:
    """A Parquet table stored at `path`. A DataFrame from `read` is valid until one of its files is replaced."""

    def __init__(self, spark: SparkSession, path: str):
        if get_filesystem_scheme(spark, path) not in ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{path} is on a file system without atomic rename, where writers could lose changes"
            )
        self.spark = spark
        self._root = Folder(spark, path)
        self._switch = FileCommitLog(self._root)

    def create(
        self, df_or_schema: DataFrame | StructType, layout: Layout = Layout()
    ) -> Self:
        """Create the table if it does not exist, either populated from a DataFrame or empty from a schema."""
        if self.exists():
            return self
        schema = (
            df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
        ).toNullable()
        string_columns = {
            field.name.lower()
            for field in schema
            if isinstance(field.dataType, StringType)
        }
        if (
            layout.partition_by is not None
            and layout.partition_by.lower() not in string_columns
        ):
            raise TypeError(
                f"The partition column must hold text: {layout.partition_by}"
            )
        if _FOLDER in map(str.lower, schema.names):
            raise TypeError(
                f"The column name {_FOLDER} is taken by the table's folders"
            )
        # Write data first, and only as the initial commit, so a retried or concurrent create cannot duplicate rows.
        if isinstance(df_or_schema, DataFrame):
            self._switch.swap(0, (), self._stage(df_or_schema, schema, layout))
        put_if_absent(
            self._root,
            _DEFINITION_NAME,
            {"schema": schema.jsonValue(), "layout": asdict(layout)},
        )
        return self

    def exists(self) -> bool:
        return self._root.exists(_DEFINITION_NAME)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(self._definition["schema"])

    @cached_property
    def layout(self) -> Layout:
        return Layout(**self._definition["layout"])

    def read(self, partitions: PartitionScope = None) -> DataFrame:
        """Read `partitions` from a consistent file listing, retrying if a commit occurs while listing."""
        while True:
            version = self._switch.settle()
            df = self.despite_writers(lambda: self._scan(self._folders(partitions)))
            if self._switch.settle() == version:
                return df.drop(_FILE)

    def despite_writers(self, action: Callable[[], T]) -> T:
        """Run an action that reads the table, retrying if it fails during a concurrent commit."""
        while True:
            version = self._switch.settle()
            try:
                return action()
            except (PySparkException, Py4JJavaError):
                if self._switch.settle() == version:
                    raise

    def partitions_of(self, df: DataFrame) -> PartitionScope:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        column = self.layout.partition_by
        return (
            None
            if column is None
            else [value for (value,) in df.select(column).distinct().collect()]
        )

    def overwrite(self, df: DataFrame, partitions: PartitionScope = None) -> None:
        """Overwrite `partitions` with `df` without reading their existing rows."""
        self.rewrite(lambda existing_df: df, (), discard=partitions)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: PartitionScope = None,
        discard: PartitionScope = (),
        apart_by: Column | None = None,
    ) -> None:
        """Delete rows matching `condition` from `partitions`, drop the `discard` partitions, and append `df`."""
        self.rewrite(
            lambda existing_df: replace_rows(existing_df, condition, df),
            partitions,
            affected=lambda existing_df: existing_df.filter(condition),
            discard=discard,
            apart_by=apart_by,
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` on `key_columns`, which must include the partition column."""
        keys_df = df.select(*key_columns)
        self.rewrite(
            lambda existing_df: join_null_safe(
                existing_df, keys_df, key_columns, "anti"
            ).unionByName(df),
            self.partitions_of(df),
            affected=lambda existing_df: join_null_safe(
                existing_df, keys_df, key_columns, "semi"
            ),
        )

    def rewrite(
        self,
        transform: Transform,
        partitions: PartitionScope = None,
        *,
        affected: Transform | None = None,
        discard: PartitionScope = (),
        apart_by: Column | None = None,
        only_affected: bool = False,
        arranged: bool = False,
    ) -> None:
        """Apply `transform` to the rows in `partitions` and replace them with the result in a single commit.

        `affected` selects the rows that `transform` needs; files with no such rows are not rewritten.
        `only_affected` passes only those rows to `transform`; the rest of each file is copied to its own new file.
        `discard` lists partitions to drop in the same commit without reading them.
        `apart_by` is a string expression; rows with different values are written to separate files.
        `arranged` skips the shuffle when the output of `transform` is already partitioned to match the layout.

        If a concurrent writer changes the files that `transform` needs, the rewrite is retried against the
        new table version to avoid lost updates.
        """

        def list_partition_dirs() -> set[str]:
            return self._folders(partitions) - self._folders(discard)

        def find_affected_files() -> set[str]:
            return self._files(list_partition_dirs(), affected)

        def transform_and_stage(existing_df: DataFrame) -> str:
            return self._stage(
                transform(existing_df), self.schema, self.layout, apart_by, arranged
            )

        def try_commit() -> bool:
            version = self._switch.settle()
            if only_affected and affected is not None:
                input_files, staging_dir = self._stage_affected(
                    list_partition_dirs(), affected, transform_and_stage
                )
            else:
                input_files = find_affected_files()
                staging_dir = transform_and_stage(self._scan_files(input_files))
            while not self._switch.swap(
                version, input_files | self._files(self._folders(discard)), staging_dir
            ):
                version = self._switch.settle()
                if find_affected_files() != input_files:
                    return False
            return True

        while not self.despite_writers(try_commit):
            log.info(
                "Another writer changed %s first; applying the change again",
                self._root.path,
            )

    @cached_property
    def _definition(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self._root.path}")
        return published(self._root, _DEFINITION_NAME)

    def _folders(self, partitions: PartitionScope) -> set[str]:
        if partitions is None:
            return set(self._root.glob(f"{_FOLDER}=*"))
        return set(
            filter(
                self._root.exists,
                {f"{_FOLDER}={folder_name(value)}" for value in partitions},
            )
        )

    def _files(
        self, partition_dirs: Collection[str], affected: Transform | None = None
    ) -> set[str]:
        """List the files in `partition_dirs`, limited to those with matching rows if `affected` is given.

        Parquet statistics let Spark skip most non-matching files.
        """
        if not partition_dirs:
            return set()
        df = self._scan(partition_dirs)
        if affected is None:
            paths = df.inputFiles()
        else:
            paths = [
                path for (path,) in affected(df).select(_FILE).distinct().collect()
            ]
        return {"/".join(path.split("/")[-2:]) for path in paths}

    def _scan(self, paths: Collection[str]) -> DataFrame:
        """Read `paths`, relative to the table root, and add a column with each row's source file path."""
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema).withColumn(
                _FILE, lit("")
            )
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*(f"{self._root.path}/{path}" for path in sorted(paths)))
        return df.select("*", col("_metadata.file_path").alias(_FILE))

    def _scan_files(self, files: Collection[str]) -> DataFrame:
        return self._scan(files).drop(_FILE)

    def _stage_affected(
        self,
        partition_dirs: Collection[str],
        affected: Transform,
        transform_and_stage: Callable[[DataFrame], str],
    ) -> tuple[set[str], str]:
        """Transform and stage the affected rows, along with copies of their files that exclude those rows.

        Return the affected files and the staging directory.
        """
        counts_by_file = {}
        if partition_dirs:
            positions_df = materialize(
                affected(
                    read_with_row_positions(
                        self.spark, self._root.path, partition_dirs, self.schema
                    )
                ).select(FILE, ROW)
            )
            counts_by_file = dict(positions_df.groupBy(FILE).count().collect())
        if not counts_by_file:
            return set(), transform_and_stage(self._scan_files(()))

        flagged_df = read_and_flag_rows(
            self.spark, self._root.path, self.schema, positions_df, counts_by_file
        )
        partition_expr = when(col(CHOSEN), _SET_ASIDE).otherwise(
            _get_partition_folder(self.layout)
        )
        with self._root.temporary("_split") as temp_dir:
            flagged_df.withColumn(_FOLDER, partition_expr).drop(
                CHOSEN
            ).write.partitionBy(_FOLDER).parquet(temp_dir.path)
            affected_dir = f"{_FOLDER}={_SET_ASIDE}"
            staging_dir = transform_and_stage(
                self.spark.read.schema(self.schema).parquet(
                    f"{temp_dir.path}/{affected_dir}"
                )
            )
            for partition in set(temp_dir.glob(f"{_FOLDER}=*")) - {affected_dir}:
                self._root.make_folder(f"{staging_dir}/{partition}")
                for path in temp_dir.glob(f"{partition}/*.parquet"):
                    if not temp_dir.rename(path, f"../{staging_dir}/{path}"):
                        raise OSError(
                            f"Could not move {path} to {self._root.path}/{staging_dir}"
                        )
        return set(counts_by_file), staging_dir

    def _stage(
        self,
        df: DataFrame,
        schema: StructType,
        layout: Layout,
        apart_by: Column | None = None,
        arranged: bool = False,
    ) -> str:
        df = df.select(schema.names)
        actual_schema = df.schema.simpleString()
        expected_schema = schema.simpleString()
        if actual_schema.lower() != expected_schema.lower():
            raise TypeError(
                f"Cannot store {actual_schema} in {self._root.path}, which holds {expected_schema}"
            )

        partition_columns = {_FOLDER: _get_partition_folder(layout)} | (
            {} if apart_by is None else {_GROUP: row_folder_name(apart_by)}
        )
        df = df.withColumns(partition_columns)
        if not arranged:
            df = (
                repartition_by_key_range(df, *partition_columns, *layout.sort_by)
                if layout.ranged
                else rebalance(df, *partition_columns)
            )
        staging_dir = self._switch.new_stage()
        writer = df.sortWithinPartitions(
            *partition_columns, *layout.sort_by
        ).write.partitionBy(*partition_columns)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        if apart_by is None:
            writer.parquet(f"{self._root.path}/{staging_dir}")
        else:
            _write_groups(
                writer, Folder(self.spark, f"{self._root.path}/{staging_dir}")
            )
        return staging_dir


def _get_partition_folder(layout: Layout) -> Column:
    return row_folder_name(
        lit("all") if layout.partition_by is None else col(layout.partition_by)
    )


def _write_groups(writer: DataFrameWriter, staging_dir: Folder) -> None:
    """Write the data, then flatten Spark's per-group subdirectories, prefixing each file name with its group."""
    with staging_dir.temporary("_groups") as temp_dir:
        writer.parquet(temp_dir.path)
        for path in temp_dir.glob(f"{_FOLDER}=*/{_GROUP}=*/*.parquet"):
            partition, group, file_name = path.split("/")
            staging_dir.make_folder(partition)
            if not temp_dir.rename(
                path, f"../{partition}/{group.removeprefix(f'{_GROUP}=')}.{file_name}"
            ):
                raise OSError(f"Could not move {path} to {staging_dir.path}")
