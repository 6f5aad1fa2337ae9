"""Validate run parameters and resolve the target database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    max_by,
    upper,
    when,
)

from lakeferry.model import BASE_DATABASE

PRODUCTION = "prod"
COMPLETED = "COMPLETED"

# The properties that a workflow must pass to the job.
REQUIRED_PROPERTIES = (
    "batch_id",
    "source_system",
    "process_name",
    "vendor_bucket",
    "publish_bucket",
    "environment",
    "secret_name",
)


def validate_required_parameters(**parameters: str | None) -> None:
    """Raise ValueError if any parameter is None. Empty and whitespace-padded values are accepted."""
    missing = [name for name, value in parameters.items() if value is None]
    if missing:
        raise ValueError(f"Missing run parameters: {', '.join(missing)}")


def get_target_database(environment: str, base_database: str = BASE_DATABASE) -> str:
    """Return the database for an environment. Production must match `prod` exactly: `PROD` gives `BASE_PROD`."""
    return (
        base_database
        if environment == PRODUCTION
        else f"{base_database}_{environment.upper()}"
    )


def find_latest_unfinished_run(
    workflow_runs_df: DataFrame, environment: str
) -> int | None:
    """Return the ID of the latest run that had all required properties, did not complete and was not retried."""
    latest_runs_df = (
        workflow_runs_df.filter(col("environment") == environment)
        .dropna(subset=REQUIRED_PROPERTIES)
        .groupBy("source_system", "batch_id")
        .agg(
            F.max("run_id").alias("run_id"),
            max_by("run_state", "run_id").alias("run_state"),
        )
    )
    return (
        latest_runs_df.filter(col("run_state") != COMPLETED)
        .agg(F.max("run_id"))
        .first()[0]
    )


def resolve_runs(
    workflow_runs_df: DataFrame,
    file_log_df: DataFrame,
    base_database: str = BASE_DATABASE,
) -> DataFrame:
    """Return each workflow run's missing properties or, if there are none, its database and in-scope file count."""
    file_counts_df = file_log_df.groupBy(
        "source_system", col("parent_batch_id").alias("batch_id")
    ).agg(count_distinct("file_id").alias("files"))
    missing = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_PROPERTIES)
    )
    is_accepted = missing == ""
    suffix = when(col("environment") != PRODUCTION, upper("environment"))
    return workflow_runs_df.join(
        file_counts_df, ["source_system", "batch_id"], "left"
    ).select(
        "run_id",
        is_accepted.alias("accepted"),
        missing.alias("missing"),
        when(is_accepted, concat_ws("_", lit(base_database), suffix)).alias(
            "target_db"
        ),
        when(is_accepted, coalesce("files", lit(0))).alias("files_in_scope"),
    )
