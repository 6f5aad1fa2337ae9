"""Predict the probability that a file fails its first replication attempt from its source, pattern and size."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, log, when

from lakeferry.model import SUCCESS
from lakeferry.operators.outcomes import FILE_KEY
from lakeferry.runtime import materialize, create_local_dataframe

FEATURES = ["source_system", "source_object", "size_known", "log_size"]

_HASHED_FEATURES = 2**14
# L2 penalty in units of files. Shrinks coefficients towards zero for sources or objects with few samples.
_PRIOR_FILES = 1.0
_GROUPS_PER_TASK = 1_000_000


def get_first_attempts(load_results_df: DataFrame) -> DataFrame:
    """Return one row per file, with `failed` set if its first run failed for any of its configurations."""
    first_failed_run = F.min(when(col("status") != SUCCESS, col("run_id")))
    return load_results_df.groupBy(*FILE_KEY).agg(
        first_failed_run.eqNullSafe(F.min("run_id")).alias("failed")
    )


def with_features(files_df: DataFrame, file_log_df: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns, all of which are available before a file is loaded."""
    metadata_df = (
        file_log_df.withColumnRenamed("parent_batch_id", "batch_id")
        .groupBy(*FILE_KEY)
        .agg(
            F.min("pattern_name").alias("pattern_name"),
            F.max("file_bytes").alias("file_bytes"),
        )
    )
    size_known = coalesce(col("file_bytes") > 0, lit(False))
    return files_df.join(metadata_df, list(FILE_KEY), "left").select(
        *files_df.columns,
        concat_ws("/", "source_system", "pattern_name").alias("source_object"),
        size_known.alias("size_known"),
        when(size_known, F.round(log(col("file_bytes") / 1024), 1))
        .otherwise(0.0)
        .alias("log_size"),
    )


def train_risk_model(files_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to files with `FEATURES` and a `failed` label.

    Files with identical features and label are aggregated into one weighted row, so each optimiser iteration
    scans less data. One dummy row per class, with null features, keeps the fit defined when a class is missing.
    """
    prior_df = create_local_dataframe(
        files_df.sparkSession, [(False, 1), (True, 1)], "failed boolean, count bigint"
    )
    grouped_df = materialize(
        files_df.groupBy(*FEATURES, "failed")
        .count()
        .unionByName(prior_df, allowMissingColumns=True)
    )
    group_count, file_count = grouped_df.agg(count("*"), F.sum("count")).first()
    # Deterministic partitioning and sorting fix the floating-point summation order, making training reproducible.
    sorted_df = grouped_df.repartition(
        math.ceil(group_count / _GROUPS_PER_TASK), *FEATURES
    ).sortWithinPartitions(grouped_df.columns)
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_FILES / file_count,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    training_df = hasher.transform(sorted_df).withColumn(
        "label", col("failed").cast("double")
    )
    return PipelineModel([hasher, regression.fit(training_df)])


def with_risk(files_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted failure probability as `risk`. The input must contain the `FEATURES` columns."""
    return model.transform(files_df).select(
        *files_df.columns, vector_to_array("probability")[1].alias("risk")
    )
