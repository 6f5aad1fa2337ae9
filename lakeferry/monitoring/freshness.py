"""Replication lag between the lake and the warehouse, measured from table data rather than the ingestion log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from lakeferry.functions.durations import seconds_between
from lakeferry.model import SLICE_COLUMN
from lakeferry.operators.combine import union_with_label
from lakeferry.operators.compare import TablePairs
from lakeferry.runtime import broadcast_if_small


def compute_slice_lag(table_pairs: TablePairs) -> DataFrame:
    """Return each side's latest publish time and the target's lag in rows and seconds, per subject and published slice.

    If a slice is missing from the target, every row with a publish time counts as ahead and `lag_seconds` is null.
    """
    published_df, target_df = (
        union_with_label(
            {subject: pair[side] for subject, pair in table_pairs.items()},
            "subject",
            SLICE_COLUMN,
            "published_at",
        ).dropna()
        for side in range(2)
    )
    watermarks_df = target_df.groupBy("subject", SLICE_COLUMN).agg(
        F.max("published_at").alias("replicated_through")
    )
    is_ahead = coalesce(col("published_at") > col("replicated_through"), lit(True))
    return (
        published_df.join(
            broadcast_if_small(watermarks_df), ["subject", SLICE_COLUMN], "left"
        )
        .groupBy("subject", SLICE_COLUMN, "replicated_through")
        .agg(
            F.max("published_at").alias("published_through"),
            count_if(is_ahead).alias("rows_ahead"),
        )
        .withColumn(
            "lag_seconds", seconds_between("replicated_through", "published_through")
        )
    )
