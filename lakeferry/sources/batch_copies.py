"""An on-disk cache of published batches, partitioned so one batch can be read without scanning the others."""

import uuid
from collections.abc import Mapping, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from lakeferry.functions.partitions import (
    is_one_of,
    partition_folder_name,
    row_partition_folder_name,
)
from lakeferry.functions.predicates import in_cells
from lakeferry.model import SLICE_BATCH_KEY, SliceBatch, TableRef
from lakeferry.operators.layout import rebalance
from lakeferry.sources.files import Folder
from lakeferry.sources.lake import TableProvider

_PARTITION_COLUMN = "_cell"


class BatchCache:
    """A cache of selected batches from `lake`, stored under `scratch_dir` with one partition per slice and batch."""

    def __init__(self, lake: TableProvider, scratch_dir: Folder):
        self._lake = lake
        self._scratch = scratch_dir
        self._copies: dict[TableRef, tuple[Set[SliceBatch], DataFrame]] = {}

    def add(self, table: TableRef, batches: Set[SliceBatch]) -> None:
        """Cache `batches` in a single scan.

        Tables with non-string slice or batch columns are skipped, as only strings map exactly to directory names.
        """
        df = self._lake.read(table).filter(in_cells(batches))
        if any(
            field.dataType != StringType()
            for field in df.select(*SLICE_BATCH_KEY).schema
        ):
            return
        df = df.select(
            "*", row_partition_folder_name(SLICE_BATCH_KEY).alias(_PARTITION_COLUMN)
        )
        path = f"{self._scratch.path}/{uuid.uuid4().hex}"
        rebalance(df, _PARTITION_COLUMN).write.partitionBy(_PARTITION_COLUMN).parquet(
            path
        )
        self._copies[table] = batches, df.sparkSession.read.schema(df.schema).parquet(
            path
        )

    def narrowed_to(
        self, batches_by_table: Mapping[TableRef, Set[SliceBatch]]
    ) -> TableProvider:
        """Return a provider for reading only the given batches.

        A table is read from the cache if all its requested batches are cached, and from the lake otherwise.
        """
        filtered_dfs = {}
        for table, requested_batches in batches_by_table.items():
            cached_batches, df = self._copies.get(table, (set(), None))
            if cached_batches and requested_batches <= cached_batches:
                filtered_dfs[table] = df.filter(
                    is_one_of(
                        _PARTITION_COLUMN,
                        set(map(partition_folder_name, requested_batches)),
                    )
                ).drop(_PARTITION_COLUMN)
        return _FilteredLake(self._lake, filtered_dfs)


@dataclass(frozen=True)
class _FilteredLake:
    lake: TableProvider
    narrowed: Mapping[TableRef, DataFrame]

    def schema(self, table: TableRef) -> StructType | None:
        return self.lake.schema(table)

    def read(self, table: TableRef) -> DataFrame:
        return self.narrowed[table] if table in self.narrowed else self.lake.read(table)
