"""Forecast queries that train models on a dataset's earlier batches, save them and score its later batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.forecasts.failure_risk import (
    get_first_attempts,
    train_risk_model,
    with_features,
    with_risk,
)
from lakeferry.forecasts.file_rows import (
    get_file_row_counts,
    train_row_model,
    with_expected_rows,
)
from lakeferry.forecasts.load_time import estimate_catch_up_times, fit_load_times
from lakeferry.operators.outcomes import FILE_KEY
from lakeferry.plans.effects import count_rows_by_slice
from lakeferry.plans.loads import plan_loads
from lakeferry.plans.pending import get_pending_work
from lakeferry.plans.routes import get_dataset_routes
from lakeferry.runtime import materialize, make_scratch_path
from lakeferry.scenario import FIRST_UNSEEN_BATCH
from lakeferry.sources.dataset import Dataset


def load_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model write time as a function of slice size for each source and target."""
    return fit_load_times(Dataset(spark, folder)["load_results"])


def backlog_time_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the duration of pending loads per source and target from logged write times."""
    dataset = Dataset(spark, folder)
    plan_df = plan_loads(
        get_pending_work(dataset.control()), get_dataset_routes(dataset)
    )
    return estimate_catch_up_times(
        plan_df,
        count_rows_by_slice(dataset.published()),
        fit_load_times(dataset["load_results"]),
    )


def file_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted first-attempt failure risk and actual outcome for each holdout file."""
    dataset = Dataset(spark, folder)
    files_df = with_features(
        get_first_attempts(dataset["load_results"]), dataset["file_log"]
    )
    is_training = col("batch_id") < FIRST_UNSEEN_BATCH
    model = train_risk_model(files_df.filter(is_training))
    model.save(make_scratch_path(spark, "failure-risk-model"))
    return with_risk(files_df.filter(~is_training), model).select(
        *FILE_KEY, "failed", "risk"
    )


def expected_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each holdout file's published row count with the count expected for its kind and size."""
    dataset = Dataset(spark, folder)
    files_df = materialize(
        get_file_row_counts(dataset["file_log"], dataset.published())
    )
    is_training = col("parent_batch_id") < FIRST_UNSEEN_BATCH
    model_path = make_scratch_path(spark, "file-rows-model")
    train_row_model(files_df.filter(is_training)).write.parquet(model_path)
    return with_expected_rows(
        files_df.filter(~is_training), spark.read.parquet(model_path)
    ).drop("parent_batch_id")
