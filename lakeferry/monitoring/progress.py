"""Pipeline progress by file, batch and source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    max_by,
    trim,
    when,
)

from lakeferry.functions.predicates import (
    is_curated,
    is_pending,
    is_published,
    is_ready,
    is_replicated,
)
from lakeferry.model import FAILED
from lakeferry.operators.combine import look_up
from lakeferry.plans.parameters import COMPLETED
from lakeferry.plans.pending import get_active_configurations
from lakeferry.runtime import create_local_dataframe
from lakeferry.sources.control import ControlTables

_FILE_KEY = ["file_id", "batch_id"]
_OBJECT_KEY = ["source_system", "pattern_name"]


def _get_configured_objects(load_config_df: DataFrame) -> DataFrame:
    objects_df = get_active_configurations(load_config_df).withColumnRenamed(
        "source_object_name", "pattern_name"
    )
    return objects_df.groupBy(_OBJECT_KEY).agg(lit(True).alias("configured"))


def get_file_states(control: ControlTables) -> DataFrame:
    """Return each received file with the `reason` a run would process or skip it."""
    files_df = control.file_log.select(
        "file_id", col("parent_batch_id").alias("batch_id"), *_OBJECT_KEY
    ).distinct()
    status_counts_df = control.ingestion_log.groupBy(_FILE_KEY).agg(
        count_if(is_published()).alias("published"),
        count_if(is_ready()).alias("ready"),
        count_if(is_pending()).alias("pending"),
    )
    reason = (
        when(col("batch_id").isNull() | col("source_system").isNull(), "NO_SCOPE")
        .when(col("published").isNull(), "NOT_JOURNALLED")
        .when(col("published") == 0, "NOT_PUBLISHED")
        .when(col("ready") == 0, "NOT_CURATED")
        .when(col("pending") == 0, "REPLICATED")
        .when(col("configured").isNull(), "NO_ACTIVE_CONFIG")
        .otherwise("PENDING")
    )
    return (
        look_up(files_df, status_counts_df, _FILE_KEY)
        .join(_get_configured_objects(control.load_config), _OBJECT_KEY, "left")
        .select(*files_df.columns, reason.alias("reason"))
    )


def count_files_by_stage(
    file_log_df: DataFrame, ingestion_log_df: DataFrame
) -> DataFrame:
    """Count the files that reached each stage by source and batch, with source subtotals and a grand total."""
    stages = {
        "journalled": lit(True),
        "curated": is_curated(),
        "published": is_published(),
        "replicated": is_replicated(),
        "failed": trim("target_status") == FAILED,
    }
    stage_flags_df = ingestion_log_df.groupBy(_FILE_KEY).agg(
        *(bool_or(condition).alias(stage) for stage, condition in stages.items())
    )
    files_df = file_log_df.select(
        "file_id", col("parent_batch_id").alias("batch_id"), "source_system"
    )
    # A rollup of empty input has no grand total. This placeholder row guarantees one without affecting any count.
    placeholder_df = create_local_dataframe(
        file_log_df.sparkSession, [(None,)], "source_system string"
    )
    grain = (
        when(grouping_id() == 0, "BATCH")
        .when(grouping_id() == 1, "SOURCE")
        .otherwise("ALL")
    )
    return (
        look_up(files_df.dropna().distinct(), stage_flags_df, _FILE_KEY)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("source_system", "batch_id")
        .agg(
            grain.alias("grain"),
            count("file_id").alias("files"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
        .filter((col("files") > 0) | (col("grain") == "ALL"))
        .select("grain", "source_system", "batch_id", "files", *stages)
    )


def compute_batch_backlog(control: ControlTables) -> DataFrame:
    """Return the number of pending files and their earliest arrival time for every source and batch."""
    files_df = (
        control.file_log.dropna(subset=["source_system", "parent_batch_id"])
        .join(_get_configured_objects(control.load_config), _OBJECT_KEY, "left")
        .groupBy("source_system", col("parent_batch_id").alias("batch_id"), "file_id")
        .agg(
            bool_or("configured").alias("configured"),
            F.min("received_at").alias("received_at"),
        )
    )
    pending_df = (
        control.ingestion_log.filter(is_pending())
        .groupBy(_FILE_KEY)
        .agg(lit(True).alias("pending"))
    )
    is_waiting = col("configured") & col("pending")
    return (
        look_up(files_df, pending_df, _FILE_KEY)
        .groupBy("source_system", "batch_id")
        .agg(
            count_if(is_waiting).alias("waiting_files"),
            F.min(when(is_waiting, col("received_at"))).alias("waiting_since"),
        )
    )


def compute_watermarks(control: ControlTables) -> DataFrame:
    """Compute each source's watermark (the batch through which nothing is pending) and its backlog size and age."""
    batch_id = col("batch_id")
    is_open = col("waiting_files") > 0
    has_backlog = bool_or(is_open).over(
        Window.partitionBy("source_system").orderBy(batch_id)
    )
    return (
        compute_batch_backlog(control)
        .withColumn("complete", ~has_backlog)
        .groupBy("source_system")
        .agg(
            F.max(batch_id).alias("latest_batch"),
            F.max(when(col("complete"), batch_id)).alias("complete_through"),
            F.min(when(is_open, batch_id)).alias("first_open_batch"),
            count_if(is_open).alias("open_batches"),
            F.sum("waiting_files").alias("waiting_files"),
            F.min("waiting_since").alias("waiting_since"),
        )
    )


def open_batches(
    control: ControlTables, workflow_runs_df: DataFrame, environment: str
) -> DataFrame:
    """Return each batch with pending files, a summary of its runs, and a recommended `action`.

    The action is START if no run was started, RESTART if the latest run did not complete, and INVESTIGATE
    if files are still pending after a completed run.
    """
    run_summary_df = (
        workflow_runs_df.filter(col("environment") == environment)
        .groupBy("source_system", "batch_id")
        .agg(
            count("*").alias("runs"),
            F.max("run_id").alias("last_run_id"),
            max_by("run_state", "run_id").alias("last_run_state"),
        )
    )
    state = col("last_run_state")
    action = (
        when(state.isNull(), "START")
        .when(state != COMPLETED, "RESTART")
        .otherwise("INVESTIGATE")
    )
    return (
        compute_batch_backlog(control)
        .filter(col("waiting_files") > 0)
        .join(run_summary_df, ["source_system", "batch_id"], "left")
        .fillna({"runs": 0})
        .withColumn("action", action)
    )
