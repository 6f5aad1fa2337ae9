"""Handle files logged by multiple source systems in one batch, where the first run may mark them done for the rest."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from lakeferry.functions.partitions import in_partitions
from lakeferry.functions.predicates import null_as_false, is_pending, is_ready
from lakeferry.model import Load, SourceBatch
from lakeferry.plans.loads import LOAD_KEY
from lakeferry.runtime import collect_bounded

_FILE_KEY = ["batch_id", "file_id"]


def depends_on_loads(loads: Iterable[Load]) -> Column:
    """Return a predicate matching the `get_pending_work` rows that depend on any of `loads`. Never null."""
    keys = {
        (load.source_system, load.batch_id, load.feed.source.name) for load in loads
    }
    return null_as_false(in_partitions(LOAD_KEY, keys))


def find_runs_with_shared_files(pending: DataFrame) -> set[SourceBatch]:
    """Return the runs that share a pending file with another run."""
    runs = (
        pending.join(_find_shared_files(pending), _FILE_KEY, "semi")
        .select(*SourceBatch._fields)
        .distinct()
    )
    return {SourceBatch(*row) for row in collect_bounded(runs, "pending batches")}


def get_shared_file_sources(pending: DataFrame, journal: DataFrame) -> DataFrame:
    """For each shared file, return the sources with ready (`ready`) and pending (`waiting`) journal rows."""
    # Wrap the source in a struct so that collect_set keeps nulls.
    source_struct = struct("data_source")
    entries = journal.filter(is_ready()).join(
        _find_shared_files(pending), _FILE_KEY, "semi"
    )
    return entries.groupBy(_FILE_KEY).agg(
        collect_set(source_struct).alias("ready"),
        collect_set(when(is_pending(), source_struct)).alias("waiting"),
    )


def simulate_pending_in_run_order(
    pending: DataFrame, shared_file_sources: DataFrame, failing_loads: Iterable[Load]
) -> DataFrame:
    """Return the rows still pending when their source runs, assuming sources run in order and `failing_loads` fail.

    A run that finds a file pending marks its own source's journal rows as done, or resets them to pending on failure.
    Once a file has no pending journal rows, all later sources skip it.
    """

    def apply_run(state: Column, run: Column) -> Column:
        run_source = array(struct(run["source_system"].alias("data_source")))
        pending_on_failure = array_union(
            state["waiting"], array_intersect(run_source, col("ready"))
        )
        pending_sources = when(run["fails"], pending_on_failure).otherwise(
            array_except(state["waiting"], run_source)
        )
        skipped_state = state.withField(
            "cleared_for", array_append(state["cleared_for"], run["source_system"])
        )
        return when(size(state["waiting"]) == 0, skipped_state).otherwise(
            state.withField("waiting", pending_sources)
        )

    runs_by_file = (
        pending.join(shared_file_sources, _FILE_KEY, "semi")
        .groupBy(*_FILE_KEY, "source_system")
        .agg(bool_or(depends_on_loads(failing_loads)).alias("fails"))
        .groupBy(_FILE_KEY)
        .agg(sort_array(collect_list(struct("source_system", "fails"))).alias("turns"))
    )
    initial_state = struct(
        "waiting", array().cast("array<string>").alias("cleared_for")
    )
    skipped_source = explode(
        aggregate("turns", initial_state, apply_run)["cleared_for"]
    )
    skipped_df = runs_by_file.join(shared_file_sources, _FILE_KEY).select(
        *_FILE_KEY, skipped_source.alias("source_system")
    )
    return pending.join(skipped_df, skipped_df.columns, "anti")


def _find_shared_files(pending: DataFrame) -> DataFrame:
    is_shared = F.min("source_system") != F.max("source_system")
    return (
        pending.groupBy(_FILE_KEY)
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select(_FILE_KEY)
    )
