"""Streaming alternatives to nightly replication: appends, upserts by business key, and workflow-triggered loads."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.functions.predicates import in_slices, is_soft_deleted
from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.loader import raise_on_failure
from lakeferry.jobs.merge import ChangedKeys
from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.operators.layout import repartition_by_key_range
from lakeferry.operators.versions import get_latest_versions_by_range
from lakeferry.plans.loads import collect_loads
from lakeferry.runtime import materialize
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sources.control import matching


def append_rows(
    published_df: DataFrame, slices: Collection[str], path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Append incoming rows in `slices` to the Parquet directory `path` with exactly-once semantics.

    The query is stateless and needs no shuffle. Spark's file sink logs the files of each committed
    micro-batch, and readers of the directory see only those files.
    """
    filtered_df = published_df.filter(in_slices(slices))
    return filtered_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )


def upsert_latest_versions(
    published_df: DataFrame,
    business_key: Sequence[str],
    target: ParquetTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Upsert the latest version of each key into `target`, removing keys whose latest version is soft-deleted.

    The target table serves as the state. Soft-deleted rows are stored as tombstones under `checkpoint_dir`,
    so a late-arriving older version cannot reinsert a deleted key. Selecting the latest version is
    idempotent, so micro-batches are safe to replay.

    `target` must use `keyed_layout` and have no other writers. A micro-batch rewrites only files containing its keys.
    """
    key_columns = [SLICE_COLUMN, *business_key]
    tombstones = ParquetTable(target.spark, f"{checkpoint_dir}/deletions").create(
        published_df.schema, target.layout
    )

    def upsert_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(
            get_latest_versions_by_range(micro_batch_df, key_columns)
        )
        changed_keys = ChangedKeys(updates_df, business_key)
        matched_df = materialize(
            changed_keys.matching(
                target.read(changed_keys.slices).unionByName(
                    tombstones.read(changed_keys.slices)
                )
            )
        )
        latest_df = (
            updates_df
            if matched_df.isEmpty()
            else materialize(
                get_latest_versions_by_range(
                    matched_df.unionByName(updates_df), key_columns
                )
            )
        )

        def write_changes(table: ParquetTable, df: DataFrame) -> None:
            table.rewrite(
                lambda existing_df: repartition_by_key_range(
                    changed_keys.others(existing_df), *key_columns
                ).unionByName(df),
                changed_keys.slices,
                affected=changed_keys.matching,
                arranged=True,
            )

        # Write tombstones first, so a failure between the two writes cannot lose the record of a delete.
        write_changes(tombstones, latest_df.filter(is_soft_deleted()))
        write_changes(target, latest_df.filter(~is_soft_deleted()))

    return published_df.writeStream.option(
        "checkpointLocation", f"{checkpoint_dir}/stream"
    ).foreachBatch(upsert_micro_batch)


def load_on_workflow_run(
    workflow_runs_df: DataFrame,
    deployment: Deployment,
    environment: str,
    checkpoint_dir: str,
    source_table: str | None = None,
) -> DataStreamWriter:
    """Trigger a load of the referenced source system and batch for each workflow run in `environment`.

    Loads use all of the source's usable mappings, or only the mapping for `source_table` if given.

    The final target state is the same as if triggers were processed in run ID order. Triggers are
    persisted under `checkpoint_dir`, so when one arrives late, newer loads on the same slices are
    replayed after it. A failed load stops the stream and is retried on restart.
    """
    batch_key = ["source_system", BATCH]
    triggers_df = (
        workflow_runs_df.filter(col("environment") == environment)
        .select(*batch_key, "run_id")
        .dropna()
    )
    trigger_log = ParquetTable(
        deployment.spark, f"{checkpoint_dir}/announcements"
    ).create(triggers_df.schema)

    def run_triggered_loads(micro_batch_df: DataFrame, _: int) -> None:
        # Deduplicate triggers by source and batch, since only the latest run affects the final target state.
        trigger_log.rewrite(
            lambda existing_df: existing_df.unionByName(micro_batch_df)
            .groupBy(batch_key)
            .agg(F.max("run_id").alias("run_id"))
        )

        loader = deployment.loader(environment)
        routes_df = loader.usable_routes(
            matching(deployment.control.mappings(), source_table=source_table)
        )
        target_slice_key = ["target_table", SLICE_COLUMN]
        replay_start_df = (
            routes_df.join(micro_batch_df, "source_system")
            .groupBy(target_slice_key)
            .agg(F.min("run_id").alias("from_run"))
        )
        pending_df = (
            trigger_log.read()
            .join(routes_df, "source_system")
            .join(replay_start_df, target_slice_key)
            .filter("run_id >= from_run")
        )
        raise_on_failure(loader.run(collect_loads(pending_df, first_by="run_id")))

    return triggers_df.writeStream.option(
        "checkpointLocation", f"{checkpoint_dir}/stream"
    ).foreachBatch(run_triggered_loads)
