"""Reload only the batches whose target rows no longer match the published rows."""

import logging
from collections import defaultdict
from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lakeferry.functions.predicates import in_slices, is_soft_deleted
from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.loader import Loader, raise_on_failure
from lakeferry.model import SLICE_BATCH_KEY, INCR, SLICE_COLUMN, Feed, Load
from lakeferry.operators.compare import compare_digests, compute_digests
from lakeferry.operators.projection import project
from lakeferry.plans.routes import route_to_feed
from lakeferry.runtime import collect_bounded, materialize

log = logging.getLogger(__name__)

_RELOADS_PER_WRITE = 10_000


def find_drifted_batches(published_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the batches present on both sides whose active rows differ, with their target row count.

    Soft-deleted rows are not compared because a purge removes them from the target by design. A batch
    present on only one side needs a load or a rollback, not a repair.
    """
    digests = (
        compute_digests(
            df.dropna(subset=SLICE_BATCH_KEY),
            SLICE_BATCH_KEY,
            covered=~is_soft_deleted(),
        )
        for df in (published_df, target_df)
    )
    return (
        compare_digests(*digests, SLICE_BATCH_KEY)
        .filter(
            (col("published_rows") > 0) & (col("target_rows") > 0) & ~col("identical")
        )
        .select(*SLICE_BATCH_KEY, col("target_rows").alias("rows_before"))
    )


def repair_drift(loader: Loader, feed: Feed, slices: Collection[str]) -> DataFrame:
    """Reload the drifted batches in `slices` and return each with its target row counts before and after."""
    target_df = loader.warehouse.read_parts(feed.target, slices)
    expected_df = project(
        loader.lake,
        feed.source,
        {feed.select_list: in_slices(slices)},
        target_df.schema,
    )
    drifted_df = materialize(find_drifted_batches(expected_df, target_df))

    for slice_batches in batched(
        drifted_df.select(*SLICE_BATCH_KEY).toLocalIterator(), _RELOADS_PER_WRITE
    ):
        raise_on_failure(
            loader.run(
                [Load(feed, INCR, *slice_batch) for slice_batch in slice_batches]
            )
        )

    repaired_df = loader.warehouse.read_parts(feed.target, slices)
    return drifted_df.join(
        repaired_df.groupBy(*SLICE_BATCH_KEY).agg(count("*").alias("rows_after")),
        list(SLICE_BATCH_KEY),
    )


def repair_mapped_slices(deployment: Deployment, environment: str) -> int:
    """Repair each valid mapping's slice using its select list, and return the number of batches reloaded.

    A slice with conflicting mappings is skipped, since none of them is authoritative.
    """
    loader = deployment.loader(environment)
    feeds_by_target_slice = defaultdict(set)
    for route in collect_bounded(
        loader.usable_routes(deployment.control.mappings()), "routes"
    ):
        feed = route_to_feed(route)
        feeds_by_target_slice[
            loader.warehouse.qualified_name(feed.target), route[SLICE_COLUMN]
        ].add(feed)

    slices_by_feed = defaultdict(set)
    for (target, slice_name), feeds in feeds_by_target_slice.items():
        if len(feeds) > 1:
            log.warning(
                "Slice %r of %s is not repaired: its mappings disagree",
                slice_name,
                target,
            )
        elif slice_name is not None:
            slices_by_feed[feeds.pop()].add(slice_name)
    return sum(
        repair_drift(loader, feed, slices).count()
        for feed, slices in slices_by_feed.items()
    )
