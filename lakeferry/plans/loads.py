"""Group pending files into table loads: one per source system, batch and published table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, sort_array

from lakeferry.model import SLICE_COLUMN, UNMAPPED, Load
from lakeferry.plans.routes import FEED_COLUMNS, route_to_feed
from lakeferry.runtime import collect_bounded

LOAD_KEY = ("source_system", "batch_id", "publish_tablename")


def join_routes(df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Left join `df` to the routes on source system and published table. Unmatched rows get mode UNMAPPED."""
    return (
        df.withColumn("source_table", col("publish_tablename"))
        .join(routes_df, ["source_system", "source_table"], "left")
        .fillna({"load_mode": UNMAPPED})
    )


def plan_loads(pending_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Aggregate the output of `get_pending_work` to one row per load, with its pending counts and route."""
    loads_df = pending_df.groupBy(*LOAD_KEY).agg(
        F.sum("copies").alias("pending_rows"),
        count_distinct("file_id").alias("files"),
        sort_array(collect_set("src_curated_tablename")).alias("curated_tables"),
    )
    return join_routes(loads_df, routes_df)


def collect_loads(plan_df: DataFrame, first_by: str = "batch_id") -> list[Load]:
    """Collect rows with route columns and a `batch_id` as `Load` objects, in logical execution order.

    Loads are sorted by `first_by`, then source system, then published table.
    """
    order_columns = (first_by, "source_system", "source_table")
    columns = sorted(
        {*order_columns, *FEED_COLUMNS, "load_mode", SLICE_COLUMN, "batch_id"}
    )

    def get_sort_key(row: Row) -> list:
        return [(row[name] is None, row[name]) for name in order_columns]

    return [
        Load(
            route_to_feed(row),
            row.load_mode,
            row[SLICE_COLUMN],
            row.batch_id,
            row.source_system,
        )
        for row in sorted(
            collect_bounded(plan_df.select(columns), "loads"), key=get_sort_key
        )
    ]
