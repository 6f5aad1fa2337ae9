"""Select and validate the mapping and load mode for each source system and published table."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number, when
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.model import (
    ACTIVE,
    FULL,
    INCR,
    INCR_PURGE,
    INVALID,
    SLICE_COLUMN,
    Feed,
    TableRef,
)
from lakeferry.operators.projection import check_select_list
from lakeferry.runtime import collect_bounded, run_in_parallel, create_local_dataframe
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import TableProvider

FEED_COLUMNS = (
    "source_schema",
    "source_table",
    "target_schema",
    "target_table",
    "source_columns",
)
MISSING_FLAG_MESSAGE = "A load flag that the mapping needs has no value"

_YES_VALUES = ("Y", "y")
_MAPPING_KEY = ("source_system", "source_table")
_PRECEDENCE = ("target_schema", "target_table", "partition_column")


def get_active_mappings(replicate_map: DataFrame) -> DataFrame:
    """Return the active mapping rows."""
    return replicate_map.filter(col("data_load_flag") == ACTIVE)


def get_mapped_slices(replicate_map: DataFrame, source_table: str) -> list[str]:
    """Return the slice names referenced by a published table's active mappings."""
    mappings = get_active_mappings(replicate_map).filter(
        col("source_table") == source_table
    )
    return get_route_slices(
        mappings.withColumnRenamed("partition_column", SLICE_COLUMN)
    )


def get_route_slices(routes: DataFrame) -> list[str]:
    """Collect the distinct, non-null slice names in `routes` for predicate pushdown."""
    return [
        row[SLICE_COLUMN]
        for row in collect_bounded(
            routes.select(SLICE_COLUMN).dropna().distinct(), "slices"
        )
    ]


def load_mode(truncate_flag: Column, purge_flag: Column) -> Column:
    """Derive the load mode from a mapping's truncate and purge flags. Full loads ignore the purge flag."""
    return (
        when(truncate_flag.isNull(), INVALID)
        .when(truncate_flag.isin(*_YES_VALUES), FULL)
        .when(purge_flag.isNull(), INVALID)
        .when(purge_flag.isin(*_YES_VALUES), INCR_PURGE)
        .otherwise(INCR)
    )


def choose_routes(replicate_map: DataFrame) -> DataFrame:
    """Select the first active mapping in sort order per source system and published table, with its load mode.

    Despite its name, a mapping's `partition_column` holds the slice value rather than a column name.
    """
    tie_breakers = [
        name
        for name in replicate_map.columns
        if name not in (*_MAPPING_KEY, *_PRECEDENCE)
    ]
    window = Window.partitionBy(*_MAPPING_KEY).orderBy(
        *map(asc_nulls_last, (*_PRECEDENCE, *tie_breakers))
    )
    return (
        get_active_mappings(replicate_map)
        .dropna(subset=_MAPPING_KEY)
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") == 1)
        .select(
            *_MAPPING_KEY,
            "source_schema",
            "target_schema",
            "target_table",
            col("partition_column").alias(SLICE_COLUMN),
            "source_columns",
            load_mode(col("truncate_load_flag"), col("del_flg")).alias("load_mode"),
        )
    )


def filter_routes(routes: DataFrame, source_table: str, target_table: str) -> DataFrame:
    """Return the routes from `source_table` to `target_table`."""
    return routes.filter(
        (col("source_table") == source_table) & (col("target_table") == target_table)
    )


def route_to_feed(route: Row) -> Feed:
    """Build a `Feed` from a row containing `FEED_COLUMNS`."""
    source = TableRef(route.source_schema, route.source_table)
    return Feed(
        source, TableRef(route.target_schema, route.target_table), route.source_columns
    )


def feed_problem(
    spark: SparkSession,
    feed: Feed,
    lake: TableProvider,
    warehouse: TableProvider,
    exact_types: bool,
) -> str | None:
    """Return the validation error message for `feed`, or None if it is valid."""
    source_schema = lake.schema(feed.source)
    if source_schema is None:
        return f"There is no published table {feed.source.name}"
    target_schema = warehouse.schema(feed.target)
    if target_schema is None:
        return f"There is no target table {feed.target.name}"
    return check_select_list(spark, feed, source_schema, target_schema, exact_types)


def validate_routes(
    replicate_map: DataFrame,
    lake: TableProvider,
    warehouse: TableProvider,
    exact_types: bool = True,
) -> DataFrame:
    """Return the routes with a `usable` flag and a `problem` column holding any validation error.

    Select lists must be compiled before any task runs, so each distinct feed is validated once here.
    """
    spark = replicate_map.sparkSession
    routes = choose_routes(replicate_map)
    route_rows = collect_bounded(routes, "routes")
    feeds = list({route_to_feed(route) for route in route_rows})
    checks = [
        partial(feed_problem, spark, feed, lake, warehouse, exact_types)
        for feed in feeds
    ]
    errors = dict(zip(feeds, run_in_parallel(spark, checks), strict=True))
    validated_rows = [
        (
            *route,
            (
                MISSING_FLAG_MESSAGE
                if route.load_mode == INVALID
                else errors[route_to_feed(route)]
            ),
        )
        for route in route_rows
    ]
    schema = StructType([*routes.schema, StructField("problem", StringType())])
    return create_local_dataframe(spark, validated_rows, schema).withColumn(
        "usable", col("problem").isNull()
    )


def get_dataset_routes(dataset: Dataset) -> DataFrame:
    """Return a dataset's routes, validated against its own published and target tables."""
    return validate_routes(
        dataset["replicate_map"], dataset.lake(), dataset.warehouse()
    )
