"""Failure and recovery metrics derived from the logged load results.

Records are aggregated to one row per run before any window function is applied, so window partition
size is bounded by the number of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from lakeferry.functions.durations import seconds_between
from lakeferry.functions.text import error_signature
from lakeferry.model import FAILED, SUCCESS
from lakeferry.operators.combine import join_null_safe
from lakeferry.operators.outcomes import FILE_KEY
from lakeferry.runtime import broadcast_if_small

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The rank error of a percentile is at most the source's file count divided by this value.
_PERCENTILE_ACCURACY = 2_000


def get_file_attempts(load_results_df: DataFrame) -> DataFrame:
    """Return one row per file and run, with whether all its records `succeeded` and the latest finish time."""
    return load_results_df.groupBy(*FILE_KEY, "run_id").agg(
        bool_and(col("status") == SUCCESS).alias("succeeded"),
        F.max("finished_at").alias("finished_at"),
    )


def find_failure_streaks(load_results_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive runs with no successful record, per source and target table."""
    table_key = ["source_system", "target_table"]
    loads_df = load_results_df.groupBy(*table_key, "run_id").agg(
        bool_or(col("status") == SUCCESS).alias("succeeded")
    )
    # Failed loads belong to the same streak if and only if they share the same next successful load.
    latest_first_window = Window.partitionBy(table_key).orderBy(desc("run_id"))
    failed_loads_df = loads_df.withColumn(
        "recovered_run_id",
        F.min(when(col("succeeded"), col("run_id"))).over(latest_first_window),
    ).filter(~col("succeeded"))
    failed_records_df = load_results_df.filter(col("status") != SUCCESS)
    return (
        join_null_safe(
            failed_records_df,
            broadcast_if_small(failed_loads_df),
            [*table_key, "run_id"],
        )
        .groupBy(*table_key, "recovered_run_id")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            count_distinct("run_id").alias("runs"),
            count_distinct("file_id").alias("files"),
            F.min("finished_at").alias("started_at"),
        )
        .select(
            *table_key,
            "first_run_id",
            "last_run_id",
            "runs",
            "files",
            "started_at",
            "recovered_run_id",
        )
    )


def summarize_retries(load_results_df: DataFrame) -> DataFrame:
    """Return attempt counts and time to first recovery for each file that failed at least once."""
    run_id = col("run_id")
    succeeded = col("succeeded")
    first_failed_run = F.min(when(~succeeded, run_id)).over(
        Window.partitionBy(*FILE_KEY)
    )
    is_recovery = succeeded & (run_id > col("first_failed_run"))
    retry_stats_df = (
        get_file_attempts(load_results_df)
        .withColumn("first_failed_run", first_failed_run)
        .filter(col("first_failed_run").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failed_attempts"),
            min_by("finished_at", when(~succeeded, run_id)).alias("first_failed_at"),
            min_by("finished_at", when(is_recovery, run_id)).alias("recovered_at"),
            max_by(succeeded, run_id).alias("ended_well"),
        )
    )
    return retry_stats_df.withColumns(
        {
            "recovery_seconds": seconds_between("first_failed_at", "recovered_at"),
            "last_status": when(col("ended_well"), SUCCESS).otherwise(FAILED),
        }
    ).drop("ended_well")


def group_by_error_signature(load_results_df: DataFrame) -> DataFrame:
    """Group failed records by the first line of their error message, ignoring numbers."""
    return (
        load_results_df.filter(col("status") == FAILED)
        .groupBy(error_signature("message").alias("signature"))
        .agg(
            count("*").alias("failures"),
            count_distinct("file_id").alias("files"),
            count_distinct("run_id").alias("runs"),
            count_distinct("source_system").alias("sources"),
            F.min("finished_at").alias("first_seen"),
            F.max("finished_at").alias("last_seen"),
        )
    )


def compute_latency_percentiles(
    file_log_df: DataFrame, load_results_df: DataFrame
) -> DataFrame:
    """Compute per-source percentiles of the latency from a file's arrival to its first fully successful run."""
    replicated_df = (
        get_file_attempts(load_results_df)
        .filter("succeeded")
        .groupBy(*FILE_KEY)
        .agg(F.min("finished_at").alias("done_at"))
    )
    received_df = (
        file_log_df.withColumnRenamed("parent_batch_id", "batch_id")
        .filter(col("received_at").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )
    latency_seconds = seconds_between("received_at", "done_at")
    percentiles = percentile_approx(
        latency_seconds, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        replicated_df.join(received_df, list(FILE_KEY))
        .groupBy("source_system")
        .agg(
            count("*").alias("files"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max(latency_seconds).alias("max_seconds"),
        )
    )
