"""The four control tables that drive a run, and the interface for their storage backends."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def matching(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return the rows whose columns equal the given values. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


@dataclass(frozen=True)
class ControlTables:
    """The log of received files, the ingestion log, source object configurations and table mappings."""

    file_log: DataFrame
    ingestion_log: DataFrame
    load_config: DataFrame
    replicate_map: DataFrame

    def within(
        self, source_system: str | None = None, batch_id: str | None = None
    ) -> "ControlTables":
        """Filter the tables to the rows relevant to a run for this source system and batch; None means all.

        The ingestion log is not filtered by source: files are looked up through the file log, regardless
        of the `data_source` in their ingestion log rows.
        """
        return ControlTables(
            matching(
                self.file_log, source_system=source_system, parent_batch_id=batch_id
            ),
            matching(self.ingestion_log, batch_id=batch_id),
            matching(self.load_config, source_system=source_system),
            matching(self.replicate_map, source_system=source_system),
        )


ControlQuery = Callable[[ControlTables], DataFrame]


class ControlStore(Protocol):
    """Interface for reading the control tables and updating the ingestion log."""

    def read(
        self, source_system: str | None = None, batch_id: str | None = None
    ) -> ControlTables:
        """Read the current rows for this source system and batch; None means all."""

    def snapshot(
        self,
        query: ControlQuery,
        source_system: str | None = None,
        batch_id: str | None = None,
    ) -> DataFrame:
        """Materialize `query` over the result of `read`, isolating it from later ingestion log updates."""

    def mappings(self, source_system: str | None = None) -> DataFrame:
        """Return the current `replicate_map` rows for this source system; None means all."""

    def record(self, updates_df: DataFrame, run_date: date) -> int:
        """Atomically apply the updates, one per file. Return the number that matched no row."""

    def reopen(self, source_system: str, batch_id: str) -> int:
        """Clear the run results in the ingestion log for this source and batch. Return the updated row count."""
