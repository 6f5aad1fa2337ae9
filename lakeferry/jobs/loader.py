"""Run loads with one write per target table, regardless of the number of sources and batches."""

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lakeferry.functions.predicates import in_cells, in_slices
from lakeferry.jobs.guard import find_shrink_violations
from lakeferry.model import (
    BATCH,
    FAILED,
    FULL,
    INVALID,
    SLICE_COLUMN,
    SUCCESS,
    SUCCESS_MESSAGE,
    UNMAPPED,
    Feed,
    Load,
    LoadError,
    RowsRejectedError,
)
from lakeferry.operators.replace import get_incoming_rows
from lakeferry.plans.routes import MISSING_FLAG_MESSAGE, validate_routes, feed_problem
from lakeferry.runtime import collect_bounded, run_in_parallel, create_local_dataframe
from lakeferry.sinks.warehouse import Warehouse, get_rows_to_delete
from lakeferry.sources.lake import TableProvider

log = logging.getLogger(__name__)

# Exceptions caused by bad data, a bad mapping or the warehouse. Anything else is a bug and aborts the run.
_LOAD_EXCEPTIONS = (PySparkException, Py4JJavaError, LoadError)
_CANCELLED = "SPARK_JOB_CANCELLED"
# JDBC exceptions that indicate an invalid value or a constraint violation.
_DATA_ERROR_CLASSES = ("SQLDataException", "IntegrityConstraintViolationException")
# Error messages for the load modes that cannot run.
_MODE_ERRORS = {UNMAPPED: "", INVALID: MISSING_FLAG_MESSAGE}


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a single load.

    `publish_count` is the row count of the whole published slice, of which `appended_rows` were loaded.
    `write_seconds` is the load's share of the table write time, prorated by row count.
    `failed_with_others` means that a shared write failed and the error was not attributable to any one load.
    """

    load: Load
    status: str
    message: str
    publish_count: int = 0
    appended_rows: int = 0
    write_seconds: float | None = None
    deleted_rows: int | None = None
    failed_with_others: bool = False

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS


def results_to_dataframe(
    spark: SparkSession, results: Iterable[LoadResult]
) -> DataFrame:
    """Return a DataFrame with one row per load result."""
    return create_local_dataframe(
        spark,
        [
            (
                result.load.source_system,
                result.load.batch_id,
                result.load.feed.source.name,
                result.load.feed.target.name,
                result.load.mode,
                result.status,
                result.publish_count,
                result.deleted_rows,
                result.appended_rows,
                result.write_seconds,
                result.message,
            )
            for result in results
        ],
        """source_system string, batch_id string, publish_tablename string, target_table string,
        load_mode string, status string, publish_count bigint, deleted_rows bigint,
        appended_rows bigint, write_seconds double, message string""",
    )


def raise_on_failure(results: Iterable[LoadResult]) -> None:
    """Raise `LoadError` if any load failed, so that callers without a journal do not miss failures."""
    failures = [
        f"{_describe_load(result.load)}: {result.message}"
        for result in results
        if not result.succeeded
    ]
    if failures:
        raise LoadError("Loads failed:\n" + "\n".join(failures))


# Maps each load to (rows in its published slice, rows it appends).
Sizes = Mapping[Load, tuple[int, int]]
_Write = Callable[[Sizes, Sequence[Load]], list[LoadResult]]


class Loader:
    """Runs loads from `lake` to `warehouse`.

    If `max_shrink` is set, a load fails instead of shrinking its slice by more than that fraction.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: TableProvider,
        warehouse: Warehouse,
        max_shrink: float | None = None,
    ):
        self.spark = spark
        self.lake = lake
        self.warehouse = warehouse
        self._max_shrink = max_shrink
        self._feed_problems: dict[Feed, str | None] = {}

    def usable_routes(self, mappings_df: DataFrame) -> DataFrame:
        """Return the routes in `mappings_df` that are valid for this lake and warehouse."""
        return validate_routes(
            mappings_df, self.lake, self.warehouse, self.warehouse.exact_types
        ).filter("usable")

    def problems(self, loads: Sequence[Load]) -> dict[Load, str]:
        """Return an error message for each load that cannot start. Each feed is validated only once."""
        feeds = list(
            {load.feed for load in loads if load.mode not in _MODE_ERRORS}
            - self._feed_problems.keys()
        )
        feed_errors = run_in_parallel(
            self.spark, [partial(self._feed_problem, feed) for feed in feeds]
        )
        self._feed_problems.update(zip(feeds, feed_errors, strict=True))
        load_errors = {
            load: _MODE_ERRORS.get(load.mode, self._feed_problems.get(load.feed))
            for load in loads
        }
        return {load: error for load, error in load_errors.items() if error is not None}

    def run(self, loads: Sequence[Load]) -> list[LoadResult]:
        """Run `loads` with the same outcome as sequential execution. A failed load does not stop the others."""
        return _log_results(self._attempt_all(self._write, [loads]))

    def run_counting_deletes(self, loads: Sequence[Load]) -> list[LoadResult]:
        """Like `run`, but also populate `deleted_rows`.

        Loads that share a slice run sequentially, so each count reflects the result of the previous load.
        """
        rounds = defaultdict(list)
        slice_load_counts = Counter()
        load_errors = self.problems(loads)
        for load in loads:
            slice_key = (
                load
                if load in load_errors
                else (self.warehouse.qualified_name(load.feed.target), load.slice_name)
            )
            rounds[slice_load_counts[slice_key]].append(load)
            slice_load_counts[slice_key] += 1
        results = {
            result.load: result if result.succeeded else replace(result, deleted_rows=0)
            for result in _log_results(
                self._attempt_all(self._count_and_write, list(rounds.values()))
            )
        }
        return [results[load] for load in loads]

    def _feed_problem(self, feed: Feed) -> str | None:
        try:
            return feed_problem(
                self.spark, feed, self.lake, self.warehouse, self.warehouse.exact_types
            )
        except _LOAD_EXCEPTIONS as error:
            return _get_error_message(error)

    def _shrinking(self, loads: Sequence[Load]) -> dict[Load, LoadResult]:
        if self._max_shrink is None:
            return {}
        violations = find_shrink_violations(
            self.spark, self.lake, self.warehouse, loads, self._max_shrink
        )
        return {
            load: LoadResult(load, FAILED, reason)
            for load, reason in violations.items()
        }

    def _attempt_all(
        self, write: _Write, rounds: Sequence[Sequence[Load]]
    ) -> list[LoadResult]:
        """Count each published table once, then write each target once per round."""
        loads = [load for round_loads in rounds for load in round_loads]
        results = {
            load: LoadResult(load, FAILED, reason)
            for load, reason in self.problems(loads).items()
        }
        sizes: dict[Load, tuple[int, int]] = {}

        def run_per_table(
            candidate_loads: Sequence[Load],
            table_key: Callable[[Feed], object],
            step: Callable,
        ) -> None:
            # Slices are independent, so sorting by slice preserves the outcome and groups a faulty mapping's loads.
            groups = defaultdict(list)
            for load in sorted(candidate_loads, key=lambda load: load.slice_name or ""):
                if load not in results:
                    groups[table_key(load.feed)].append(load)
            for group_results in run_in_parallel(
                self.spark, [partial(step, group) for group in groups.values()]
            ):
                results.update({result.load: result for result in group_results})

        count_rows = partial(
            _find_failing_loads,
            lambda table_loads: sizes.update(self._published_sizes(table_loads)),
        )
        run_per_table(loads, lambda feed: feed.source, count_rows)
        for round_loads in rounds:
            results |= self._shrinking(
                [load for load in round_loads if load not in results]
            )
            run_per_table(
                round_loads,
                lambda feed: self.warehouse.qualified_name(feed.target),
                partial(self._store, write, sizes),
            )
        return [results[load] for load in loads]

    def _store(
        self, write: _Write, sizes: Sizes, loads: Sequence[Load]
    ) -> list[LoadResult]:
        """Write the loads for one target together. On failure, retry without the loads that have bad rows.

        Bad rows are detected with a dry run. If it finds none and the warehouse reported no data error,
        the failure is attributed to the warehouse and the write is not retried.
        """
        try:
            return write(sizes, loads) if loads else []
        except _LOAD_EXCEPTIONS as error:
            message = _get_error_message(error)
            is_data_error = isinstance(error, RowsRejectedError) or any(
                name in message for name in _DATA_ERROR_CLASSES
            )
        if len(loads) == 1:
            return [LoadResult(loads[0], FAILED, message)]
        if failures := _find_failing_loads(self._evaluate, loads):
            failed_loads = {result.load for result in failures}
            return failures + self._store(
                write, sizes, [load for load in loads if load not in failed_loads]
            )
        if is_data_error:
            return [
                result
                for half in _split_in_half(loads)
                for result in self._store(write, sizes, half)
            ]
        return [
            LoadResult(load, FAILED, message, failed_with_others=True) for load in loads
        ]

    def _lake_for(self, loads: Sequence[Load]) -> TableProvider:
        return self.lake

    def _incoming(self, loads: Sequence[Load]) -> DataFrame:
        return get_incoming_rows(
            self._lake_for(loads), loads, self.warehouse.schema(loads[0].feed.target)
        )

    def _evaluate(self, loads: Sequence[Load]) -> None:
        self._incoming(loads).write.format("noop").mode("append").save()

    def _replace(self, loads: Sequence[Load]) -> None:
        self.warehouse.replace(loads[0].feed.target, loads, self._incoming(loads))

    def _write(self, sizes: Sizes, loads: Sequence[Load]) -> list[LoadResult]:
        start_time = time.monotonic()
        self._replace(loads)
        # Add 1 per load because even an empty load spends time on its delete.
        seconds_per_row = (time.monotonic() - start_time) / sum(
            sizes[load][1] + 1 for load in loads
        )
        return [
            LoadResult(
                load,
                SUCCESS,
                SUCCESS_MESSAGE,
                *sizes[load],
                seconds_per_row * (sizes[load][1] + 1),
            )
            for load in loads
        ]

    def _count_and_write(self, sizes: Sizes, loads: Sequence[Load]) -> list[LoadResult]:
        delete_counts = dict(
            collect_bounded(
                get_rows_to_delete(self.warehouse, loads).groupBy(SLICE_COLUMN).count(),
                "slices",
            )
        )
        results = self._write(sizes, loads)
        return [
            replace(result, deleted_rows=delete_counts.get(result.load.slice_name, 0))
            for result in results
        ]

    def _published_sizes(self, loads: Sequence[Load]) -> Sizes:
        """Count rows for all loads in one scan of their published table. Unreferenced batches are grouped together."""
        slices = {load.slice_name for load in loads} - {None}
        slice_batches = {
            load.cell
            for load in loads
            if load.mode != FULL and load.slice_name is not None
        }
        # A table that only receives full loads may not have a batch column.
        batch_col = (
            when(in_cells(slice_batches), col(BATCH).cast("string"))
            if slice_batches
            else lit(None)
        )
        counts_df = (
            self.lake.read(loads[0].feed.source)
            .filter(in_slices(slices))
            .groupBy(SLICE_COLUMN, batch_col)
            .count()
        )
        row_counts = Counter()
        for slice_name, batch_id, count in counts_df.collect():
            row_counts.update({slice_name: count, (slice_name, batch_id): count})
        return {
            load: (
                row_counts[load.slice_name],
                row_counts[load.slice_name if load.mode == FULL else load.cell],
            )
            for load in loads
        }


def get_read_error(
    read: Callable[[Sequence[Load]], None], loads: Sequence[Load]
) -> str | None:
    """Run `read` on `loads` and return its error message, or None if it succeeds."""
    try:
        read(loads)
    except _LOAD_EXCEPTIONS as error:
        return _get_error_message(error)
    return None


def _find_failing_loads(
    read: Callable[[Sequence[Load]], None], loads: Sequence[Load]
) -> list[LoadResult]:
    """Run `read` on all loads and bisect on failure. Return a failed result for each load that causes an error."""
    if (message := get_read_error(read, loads)) is None:
        return []
    if len(loads) == 1:
        return [LoadResult(loads[0], FAILED, message)]
    return [
        result
        for half in _split_in_half(loads)
        for result in _find_failing_loads(read, half)
    ]


def _split_in_half(loads: Sequence[Load]) -> tuple[Sequence[Load], Sequence[Load]]:
    return loads[: len(loads) // 2], loads[len(loads) // 2 :]


def _log_results(results: list[LoadResult]) -> list[LoadResult]:
    for result in results:
        if result.succeeded:
            log.info(
                "%s: %d rows in %.1f s",
                _describe_load(result.load),
                result.appended_rows,
                result.write_seconds,
            )
        else:
            log.warning(
                "%s failed: %s",
                _describe_load(result.load),
                result.message or "no active mapping",
            )
    return results


def _get_error_message(error: Exception) -> str:
    """Return the error message for a failed load. Job cancellation is not a load failure and is re-raised."""
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    if _CANCELLED in text:
        raise error
    return text.strip() or type(error).__name__


def _describe_load(load: Load) -> str:
    parts = (
        load.source_system,
        load.batch_id,
        load.mode,
        load.feed.source.name,
        load.feed.target.name,
    )
    return " ".join(part for part in parts if part)
