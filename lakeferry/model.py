"""Domain model shared by all jobs: column names, flag values, load modes and load definitions."""

from dataclasses import dataclass
from typing import NamedTuple

# Columns of published and target tables. Only incremental loads need the batch ID; only purges need the delete flag.
SLICE_COLUMN = "data_src_nm"
BATCH = "batch_id"
DELETE_FLAG = "del_flg"
SLICE_BATCH_KEY = (SLICE_COLUMN, BATCH)

# Values stored in the control tables and in the delete flag.
ACTIVE = "A"
SOFT_DELETED = "1"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SUCCESS_MESSAGE = "File processed successfully"
FAILURE_MESSAGE = "File processing failed"

# Load modes. The first three are runnable; the last two indicate why a load cannot run.
FULL = "FULL"
INCR = "INCR"
INCR_PURGE = "INCR_PURGE"
INVALID = "INVALID"
UNMAPPED = "UNMAPPED"
INCREMENTAL_MODES = (INCR, INCR_PURGE)

BASE_DATABASE = "BASE"


class LoadError(Exception):
    """A load was rejected, or the loaded data does not match what was sent."""


class RowsRejectedError(LoadError):
    """The warehouse rejected a write because of its data. Other loads in that write may still be accepted."""


class TableRef(NamedTuple):
    """A table reference from a mapping. Either part may be missing if the mapping is invalid."""

    schema: str | None
    name: str | None


class Feed(NamedTuple):
    """A published source table, its target table and the SQL select list applied to its rows."""

    source: TableRef
    target: TableRef
    select_list: str | None = "*"

    @classmethod
    def between(
        cls, source_table: str, target_table: str, select_list: str | None = "*"
    ) -> "Feed":
        """Create a feed from unqualified source and target table names."""
        return cls(
            TableRef(None, source_table), TableRef(None, target_table), select_list
        )


class SliceBatch(NamedTuple):
    """One batch of one slice: the unit that an incremental load replaces."""

    slice_name: str
    batch_id: str


class SourceBatch(NamedTuple):
    """One batch of one source system, identifying the ingestion log entries that a run updates."""

    batch_id: str
    source_system: str


@dataclass(frozen=True)
class Load:
    """A delete-then-append operation on one slice of a target table.

    ========== ==================================== =========================
    mode       deletes from the slice               appends
    ========== ==================================== =========================
    FULL       all rows                             the whole published slice
    INCR       the batch                            the published batch
    INCR_PURGE the batch and all soft-deleted rows  the published batch
    ========== ==================================== =========================

    Loads are idempotent because each mode first deletes everything it is about to append.
    """

    feed: Feed
    mode: str
    slice_name: str | None
    batch_id: str | None = None
    source_system: str | None = None

    def __post_init__(self) -> None:
        if self.mode in INCREMENTAL_MODES and self.batch_id is None:
            raise ValueError(f"A load in mode {self.mode} needs a batch")

    @property
    def cell(self) -> SliceBatch:
        return SliceBatch(self.slice_name, self.batch_id)

    @property
    def reach(self) -> SliceBatch | str | None:
        """The load's delete scope: a single batch, the whole slice, or None if it has no slice."""
        return (
            self.cell
            if self.mode == INCR and self.slice_name is not None
            else self.slice_name
        )
