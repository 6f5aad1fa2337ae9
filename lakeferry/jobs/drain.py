"""Process each source's backlog in strict batch order, oldest first.

In every round, each source replicates its oldest pending batch. A batch that stays pending blocks its
source, because batches must not be applied out of order. Batches in the same round share table writes, and
the next round starts only after they are journalled, so no later batch is written ahead of one that may fail.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when

from lakeferry.functions.partitions import in_partitions
from lakeferry.jobs.backlog_loader import BacklogLoader
from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.loader import Loader, LoadResult
from lakeferry.jobs.replicate import RunReport, journal_run, plan_run
from lakeferry.model import Load, SourceBatch
from lakeferry.plans.shared_files import find_runs_with_shared_files, depends_on_loads
from lakeferry.runtime import collect_bounded, get_shared_folder
from lakeferry.sources.control import ControlStore
from lakeferry.sources.files import Folder

BATCH_RUN_SCHEMA = """
    source_system string, round_no int, batch_id string, files bigint, files_left bigint, blocked boolean"""


class BatchRun(NamedTuple):
    """One source's batch run in one round, with the pending file counts before and after it."""

    source_system: str
    round_no: int
    batch_id: str
    files: int
    files_left: int
    blocked: bool


def drain_backlog(
    deployment: Deployment, environment: str
) -> tuple[list[BatchRun], list[RunReport]]:
    """Replicate every source's pending batches in order, up to and including the first that blocks it.

    Returns the batch runs and one report per journal write.
    """
    with Folder(deployment.spark, get_shared_folder(deployment.spark)).temporary(
        "backlog"
    ) as scratch:
        return _drain(
            deployment, partial(BacklogLoader, deployment, environment, scratch)
        )


def _drain(
    deployment: Deployment, loader_factory: Callable[[], BacklogLoader]
) -> tuple[list[BatchRun], list[RunReport]]:
    loader, backlog = loader_factory(), _Backlog(deployment.control)
    runs, reports = [], []
    loader.expect(backlog.within_reach(runs, loader))
    for round_no in count(1):
        while batches := backlog.next_turns(runs, round_no):
            results = _load_with_retry(
                loader, [backlog.loads[batch] for batch in batches]
            )
            pending_df = backlog.pending.filter(
                in_partitions(SourceBatch._fields, batches)
            )
            reports.append(journal_run(deployment.control, pending_df, results))
            runs += _build_batch_runs(pending_df, results, round_no)
            if not backlog.sharing.isdisjoint(batches):
                previous_backlog, backlog = backlog, _Backlog(deployment.control)
                if backlog.has_files_beyond(previous_backlog):
                    loader = loader_factory()
                    loader.expect(backlog.within_reach(runs, loader))
        if not runs or runs[-1].round_no < round_no:
            return runs, reports


class _Backlog:
    """A snapshot of pending files and loads. A run affects another source's backlog only if they share files."""

    def __init__(self, control: ControlStore):
        plan = plan_run(control)
        self.pending = plan.pending
        self.sharing = find_runs_with_shared_files(plan.pending)
        self.loads: dict[SourceBatch, list[Load]] = defaultdict(list)
        for load in plan.loads:
            self.loads[SourceBatch(load.batch_id, load.source_system)].append(load)

    def has_files_beyond(self, previous: "_Backlog") -> bool:
        """Return whether files have become pending since `previous`. Prefetched data may lack their rows."""
        return not self.pending.join(
            previous.pending, ["batch_id", "file_id"], "anti"
        ).isEmpty()

    def within_reach(
        self, completed_runs: Sequence[BatchRun], loader: Loader
    ) -> list[Load]:
        """Return the remaining loads, up to and including each source's first batch that is certain to block it."""
        unmarkable_df = (
            self.pending.filter(~col("markable"))
            .select(*SourceBatch._fields)
            .distinct()
        )
        load_errors = loader.problems(
            [load for loads in self.loads.values() for load in loads]
        )
        blocking_batches = {
            SourceBatch(*row)
            for row in collect_bounded(unmarkable_df, "pending batches")
        }
        blocking_batches |= {
            SourceBatch(load.batch_id, load.source_system) for load in load_errors
        }
        loads, blocked_sources = [], {
            run.source_system for run in completed_runs if run.blocked
        }
        for batch in sorted(self._waiting(completed_runs)):
            if batch.source_system not in blocked_sources:
                loads += self.loads[batch]
            if batch in blocking_batches and batch not in self.sharing:
                blocked_sources.add(batch.source_system)
        return loads

    def next_turns(
        self, completed_runs: Sequence[BatchRun], round_no: int
    ) -> list[SourceBatch]:
        """Return the round's next batches that cannot clear each other's pending files; normally all that remain."""
        skipped_sources = {
            run.source_system
            for run in completed_runs
            if run.blocked or run.round_no == round_no
        }
        oldest_by_source = {
            batch.source_system: batch
            for batch in sorted(self._waiting(completed_runs), reverse=True)
        }
        batches, shared_batch_ids = [], set()
        for batch in map(
            oldest_by_source.get, sorted(oldest_by_source.keys() - skipped_sources)
        ):
            if batch in self.sharing:
                if batch.batch_id in shared_batch_ids:
                    break
                shared_batch_ids.add(batch.batch_id)
            batches.append(batch)
        return batches

    def _waiting(self, completed_runs: Sequence[BatchRun]) -> set[SourceBatch]:
        return self.loads.keys() - {
            (run.batch_id, run.source_system) for run in completed_runs
        }


def _load_with_retry(
    loader: Loader, load_groups: Sequence[Sequence[Load]]
) -> list[LoadResult]:
    """Run the loads together. Blocking is final, so each source in a failed shared write is retried once alone."""
    results = {
        result.load: result
        for result in loader.run([load for group in load_groups for load in group])
    }
    if len(load_groups) > 1:
        for group in load_groups:
            if retryable_loads := [
                load for load in group if results[load].failed_with_others
            ]:
                results |= {
                    result.load: result for result in loader.run(retryable_loads)
                }
    return list(results.values())


def _build_batch_runs(
    pending_df: DataFrame, results: Sequence[LoadResult], round_no: int
) -> list[BatchRun]:
    still_pending = depends_on_loads(
        result.load for result in results if not result.succeeded
    ) | ~col("markable")
    counts_df = pending_df.groupBy("source_system", "batch_id").agg(
        count_distinct("file_id"), count_distinct(when(still_pending, col("file_id")))
    )
    return [
        BatchRun(source_system, round_no, batch_id, files, files_left, files_left > 0)
        for source_system, batch_id, files, files_left in sorted(
            collect_bounded(counts_df, "source systems")
        )
    ]
