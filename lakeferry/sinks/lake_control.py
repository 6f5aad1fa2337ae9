"""Control tables stored in the lake, with a journal table that runs can update."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from lakeferry.functions.partitions import is_one_of
from lakeferry.model import BATCH
from lakeferry.operators.outcomes import (
    apply_journal_updates,
    clear_journal_outcomes,
    has_journal_outcome,
    find_unmatched_updates,
)
from lakeferry.runtime import materialize
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.control import ControlTables, ControlQuery, matching
from lakeferry.sources.dataset import Dataset

# A run rewrites only the files in its batch partition that contain rows for its source.
JOURNAL_LAYOUT = Layout(BATCH, ["data_source"])


@dataclass(frozen=True)
class LakeControlStore:
    """A control store that reads the file log, configurations and mappings from `tables`.

    `journal` must use `JOURNAL_LAYOUT`.
    """

    tables: Dataset
    journal: ParquetTable

    def read(
        self, source_system: str | None = None, batch_id: str | None = None
    ) -> ControlTables:
        journal = self.journal.read(None if batch_id is None else [batch_id])
        control = ControlTables(
            self.tables["file_log"],
            journal,
            self.tables["load_config"],
            self.mappings(),
        )
        return control.within(source_system, batch_id)

    def snapshot(
        self,
        query: ControlQuery,
        source_system: str | None = None,
        batch_id: str | None = None,
    ) -> DataFrame:
        return self.journal.despite_writers(
            lambda: materialize(query(self.read(source_system, batch_id)))
        )

    def mappings(self, source_system: str | None = None) -> DataFrame:
        return matching(self.tables["replicate_map"], source_system=source_system)

    def record(self, updates: DataFrame, run_date: date) -> int:
        updates = materialize(updates)
        batches, sources = updates.agg(
            collect_set(BATCH), collect_set("source_system")
        ).first()
        self.journal.rewrite(
            lambda df: apply_journal_updates(df, updates, run_date),
            batches,
            affected=lambda df: df.filter(is_one_of("data_source", sources)),
        )
        return self.journal.despite_writers(
            lambda: find_unmatched_updates(self.journal.read(batches), updates).count()
        )

    def reopen(self, source_system: str, batch_id: str) -> int:
        has_outcome = has_journal_outcome(source_system, batch_id)
        affected_count = self.journal.despite_writers(
            lambda: self.journal.read([batch_id]).filter(has_outcome).count()
        )
        if affected_count:
            self.journal.rewrite(
                lambda df: clear_journal_outcomes(df, has_outcome),
                [batch_id],
                affected=lambda df: df.filter(has_outcome),
            )
        return affected_count
