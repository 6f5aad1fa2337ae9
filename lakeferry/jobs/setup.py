"""Initialize a deployment's Parquet ingestion log and target tables from an existing dataset."""

from collections.abc import Collection
from enum import StrEnum
from functools import partial

from lakeferry.jobs.deployment import Deployment
from lakeferry.model import TableRef
from lakeferry.plans.routes import get_active_mappings
from lakeferry.runtime import collect_bounded, run_in_parallel
from lakeferry.sinks.lake_control import JOURNAL_LAYOUT, LakeControlStore
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sinks.warehouse import ParquetWarehouse, get_target_layout
from lakeferry.sources.dataset import Dataset

JOURNAL = "ingestion_log"


class Start(StrEnum):
    """Whether a new table is seeded with the dataset's rows or created empty."""

    COPY = "copy"
    EMPTY = "empty"


def set_up(
    deployment: Deployment,
    dataset: Dataset,
    environment: str,
    tables: Collection[TableRef] | None = None,
    start: Start = Start.COPY,
) -> None:
    """Create each of `tables` from the dataset table with the same name, if there is one.

    Defaults to the ingestion log and the targets of all active mappings. Skips tables that already exist
    and tables stored in a database or an external warehouse.
    """
    control = deployment.control
    warehouse = deployment.warehouse(environment)
    if tables is None:
        targets = (
            get_active_mappings(control.mappings())
            .select("target_schema", "target_table")
            .distinct()
        )
        tables = [
            TableRef(None, JOURNAL),
            *(TableRef(*row) for row in collect_bounded(targets, "targets")),
        ]

    source_names: dict[ParquetTable, str] = {}
    for table in tables:
        if table.name == JOURNAL and isinstance(control, LakeControlStore):
            source_names[control.journal] = JOURNAL
        elif (
            table.name != JOURNAL
            and isinstance(warehouse, ParquetWarehouse)
            and warehouse.can_hold(table)
        ):
            source_names[warehouse.table(table.name, table.schema)] = table.name

    def create_table(table: ParquetTable, name: str) -> None:
        source_df = dataset[name]
        layout = (
            JOURNAL_LAYOUT if name == JOURNAL else get_target_layout(source_df.schema)
        )
        table.create(source_df if start == Start.COPY else source_df.schema, layout)

    run_in_parallel(
        deployment.spark,
        [
            partial(create_table, table, name)
            for table, name in source_names.items()
            if name in dataset
        ],
    )
