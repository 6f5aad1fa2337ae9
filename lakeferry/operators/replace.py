"""Delete-then-append for a single load or a sequence of loads on one target table.

Instead of replaying each load, a sequence is reduced to one predicate for the target rows to delete
and one for the published rows to append, so even a month of backlog takes a single pass with no join.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakeferry.functions.predicates import (
    null_as_false,
    in_cells,
    in_slices,
    is_soft_deleted_in,
)
from lakeferry.model import FULL, INCR_PURGE, SliceBatch, Load
from lakeferry.operators.combine import union_all
from lakeferry.operators.projection import project
from lakeferry.sources.lake import TableProvider


def build_delete_condition(loads: Sequence[Load]) -> Column:
    """Return a predicate for the target rows that any of `loads` deletes. A load without a slice deletes nothing."""
    loads = [load for load in loads if load.slice_name is not None]
    return (
        in_slices(_get_slices_for_mode(loads, FULL))
        | in_cells(_cells(loads))
        | is_soft_deleted_in(_get_slices_for_mode(loads, INCR_PURGE))
    )


def replace_rows(
    target_df: DataFrame, delete_condition: Column, incoming_df: DataFrame
) -> DataFrame:
    """Delete matching rows and append `incoming_df`. As with SQL DELETE, a row is kept if the condition is null."""
    return target_df.filter(~null_as_false(delete_condition)).unionByName(incoming_df)


def get_incoming_rows(
    lake: TableProvider, loads: Sequence[Load], target_schema: StructType
) -> DataFrame:
    """Return the appended rows that remain after running `loads` in order, projected to the target schema."""
    effective_loads = dict(_iter_effective_loads(loads))
    if not effective_loads:
        return project(lake, loads[0].feed.source, {}, target_schema)
    full_slices = _get_slices_for_mode(effective_loads, FULL)
    is_reloaded = null_as_false(
        in_cells(
            [
                slice_batch
                for slice_batch in _cells(effective_loads)
                if slice_batch.slice_name in full_slices
            ]
        )
    )

    loads_by_source = defaultdict(lambda: defaultdict(list))
    for load in effective_loads:
        loads_by_source[load.feed.source][load.feed.select_list].append(load)

    projected_dfs = []
    for source, loads_by_list in loads_by_source.items():
        conditions_by_list = {
            select_list: in_cells(_cells(group))
            | (in_slices(_get_slices_for_mode(group, FULL)) & ~is_reloaded)
            for select_list, group in loads_by_list.items()
        }
        projected_dfs.append(project(lake, source, conditions_by_list, target_schema))

    purged_slices = {
        load.slice_name
        for load, purged_later in effective_loads.items()
        if purged_later
    }
    purge_exempt_loads = [
        load
        for load, purged_later in effective_loads.items()
        if load.slice_name in purged_slices and not purged_later
    ]
    return union_all(projected_dfs).filter(
        ~null_as_false(
            is_soft_deleted_in(purged_slices)
            & ~null_as_false(in_cells(_cells(purge_exempt_loads)))
        )
    )


def _iter_effective_loads(loads: Sequence[Load]) -> Iterator[tuple[Load, bool]]:
    """Yield each load not superseded by a later one, along with whether a later load purges its slice."""
    replaced_slices = set()
    replaced_slice_batches = set()
    purged_slices = set()
    for load in reversed(loads):
        if load.slice_name is None or load.slice_name in replaced_slices:
            continue
        if load.mode == FULL or load.cell not in replaced_slice_batches:
            yield load, load.slice_name in purged_slices
        if load.mode == FULL:
            replaced_slices.add(load.slice_name)
        else:
            replaced_slice_batches.add(load.cell)
        if load.mode == INCR_PURGE:
            purged_slices.add(load.slice_name)


def _get_slices_for_mode(loads: Iterable[Load], mode: str) -> set[str]:
    return {load.slice_name for load in loads if load.mode == mode}


def _cells(loads: Iterable[Load]) -> set[SliceBatch]:
    return {load.cell for load in loads if load.mode != FULL}
