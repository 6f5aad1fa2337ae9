"""Run backlog loads in multiple rounds, each costing in proportion to its batches rather than to whole tables."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial

from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.loader import Loader, Sizes, get_read_error
from lakeferry.model import FULL, Feed, Load, TableRef
from lakeferry.operators.projection import keeps_slice
from lakeferry.sinks.warehouse import ParquetWarehouse
from lakeferry.sources.batch_copies import BatchCache
from lakeferry.sources.files import Folder
from lakeferry.sources.lake import TableProvider

log = logging.getLogger(__name__)


class BacklogLoader(Loader):
    """A loader that reuses lake reads across rounds. All files must be published before it is created.

    Each published table is counted once, and its expected batches are cached in `scratch` in one scan. A full load
    skips its write if the slice is unchanged since the same feed fully loaded it in an earlier round.
    """

    def __init__(self, deployment: Deployment, environment: str, scratch: Folder):
        super().__init__(
            deployment.spark,
            deployment.lake,
            deployment.warehouse(environment),
            deployment.max_shrink,
        )
        self._copies = BatchCache(self.lake, scratch)
        self._keeps_slice = cache(partial(keeps_slice, self.spark, self.lake))
        self._unread: dict[TableRef, list[Load]] = defaultdict(list)
        self._sizes: dict[Load, tuple[int, int]] = {}
        # Maps target -> slice -> the feed that last wrote it, or None if that write was not a full load.
        self._filled_by: dict[str, dict[str | None, Feed | None]] = {}

    def expect(self, loads: Sequence[Load]) -> None:
        """Register upcoming loads for prefetching. Unregistered loads can still run, at the usual cost."""
        invalid_loads = self.problems(loads)
        loads = [load for load in loads if load not in invalid_loads]
        for load in loads:
            self._unread[load.feed.source].append(load)
        if isinstance(self.warehouse, ParquetWarehouse):
            self.warehouse = self.warehouse.expecting(loads)

    def _published_sizes(self, loads: Sequence[Load]) -> Sizes:
        source = loads[0].feed.source
        # A prefetch error in a later batch must not fail the current batch.
        if (expected_loads := self._unread.pop(source, None)) and (
            error := get_read_error(self._read_ahead, expected_loads)
        ):
            log.warning(
                "%s is read turn by turn, because reading ahead failed: %s",
                source.name,
                error,
            )
        if uncounted_loads := [load for load in loads if load not in self._sizes]:
            self._sizes.update(super()._published_sizes(uncounted_loads))
        return {load: self._sizes[load] for load in loads}

    def _read_ahead(self, loads: Sequence[Load]) -> None:
        self._sizes.update(super()._published_sizes(loads))
        slice_batches = {
            load.cell
            for load in loads
            if load.slice_name is not None and _can_use_source_copy(load)
        }
        if len({slice_batch.batch_id for slice_batch in slice_batches}) > 1:
            self._copies.add(loads[0].feed.source, slice_batches)

    def _lake_for(self, loads: Sequence[Load]) -> TableProvider:
        loads = [load for load in loads if load.slice_name is not None]
        if not all(map(_can_use_source_copy, loads)):
            return self.lake
        slice_batches_by_source = defaultdict(set)
        for load in loads:
            slice_batches_by_source[load.feed.source].add(load.cell)
        return self._copies.narrowed_to(slice_batches_by_source)

    def _replace(self, loads: Sequence[Load]) -> None:
        target = self.warehouse.qualified_name(loads[0].feed.target)
        # Invalidate the target's cached state first, in case the write fails or puts rows into other slices.
        feed_by_slice = self._filled_by.pop(target, {})
        if not all(
            self._keeps_slice(load.feed.source, load.feed.select_list) for load in loads
        ):
            super()._replace(loads)
            return
        stale_slices = {
            load.slice_name
            for load in loads
            if load.mode != FULL or feed_by_slice.get(load.slice_name) != load.feed
        }
        if stale_slices:
            super()._replace(
                [load for load in loads if load.slice_name in stale_slices]
            )
        feed_by_slice |= {
            load.slice_name: load.feed if load.mode == FULL else None for load in loads
        }
        self._filled_by[target] = feed_by_slice


def _can_use_source_copy(load: Load) -> bool:
    """Return whether `load` can read from the batch cache.

    Full loads need all batches, and select lists that call `input_file_*` need the original published files.
    """
    return load.mode != FULL and "input_file_" not in load.feed.select_list.lower()
