"""Find the files pending replication and the configurations that apply to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number, trim

from lakeferry.functions.aggregates import single_value_or_null
from lakeferry.functions.predicates import is_pending, is_published
from lakeferry.functions.text import file_stem, strip_white_space
from lakeferry.model import ACTIVE
from lakeferry.operators.combine import look_up, repeat_rows
from lakeferry.sources.control import ControlTables

_CONFIG_GROUP = ("source_system", "source_object_name", "pt_file_name")
_CONFIG_SETTINGS = (
    "primary_key",
    "full_or_incremental_load",
    "s3_publish_path",
    "s3_curated_path",
)
_CONFIG_TABLES = ("curated_tablename", "publish_tablename")


def get_active_configurations(load_config_df: DataFrame) -> DataFrame:
    """Return the active configurations, excluding those without a source system since they can never match."""
    return load_config_df.filter(
        (col("active_flag") == ACTIVE) & col("source_system").isNotNull()
    )


def rank_configurations(load_config_df: DataFrame) -> DataFrame:
    """Deduplicate the active configurations and rank them per source object and file pattern.

    The window orders by all remaining columns, so row numbers are deterministic even with duplicate IDs.
    """
    detail_columns = (
        "configuration_id",
        "domain",
        "sub_domain",
        *_CONFIG_TABLES,
        *_CONFIG_SETTINGS,
    )
    order_columns = (
        "configuration_id",
        *_CONFIG_TABLES,
        "domain",
        "sub_domain",
        *_CONFIG_SETTINGS,
    )
    window = Window.partitionBy(*_CONFIG_GROUP).orderBy(
        *map(asc_nulls_last, order_columns)
    )
    return (
        get_active_configurations(load_config_df)
        .withColumnRenamed("file_name", "pt_file_name")
        .select(*_CONFIG_GROUP, *detail_columns)
        .distinct()
        .select(
            *_CONFIG_GROUP, row_number().over(window).alias("row_num"), *detail_columns
        )
    )


def _join_configurations(files_df: DataFrame, load_config_df: DataFrame) -> DataFrame:
    source_objects_df = files_df.withColumnRenamed("pattern_name", "source_object_name")
    return source_objects_df.join(
        rank_configurations(load_config_df), ["source_system", "source_object_name"]
    )


def pending_rows(control: ControlTables) -> DataFrame:
    """Return one row per file log row, pending journal row and active configuration of the file's source object.

    Duplicate log rows are counted before the join and expanded after it, across multiple tasks for large counts.
    """
    join_keys = ["file_id", "parent_batch_id"]
    grouped_files = control.file_log.groupBy(
        *join_keys, "source_system", "pattern_name", "file_name"
    )
    pending_entries_df = control.ingestion_log.filter(is_pending()).withColumnRenamed(
        "batch_id", "parent_batch_id"
    )
    files_df = grouped_files.agg(count("*").alias("file_rows")).join(
        pending_entries_df.groupBy(*join_keys, "published_location").agg(
            count("*").alias("journal_rows")
        ),
        join_keys,
    )
    expanded_df = repeat_rows(files_df, col("file_rows") * col("journal_rows"))
    return _join_configurations(expanded_df, control.load_config).select(
        trim("file_name").alias("file_name"),
        "file_id",
        "parent_batch_id",
        trim("domain").alias("domain"),
        trim("sub_domain").alias("sub_domain"),
        "source_object_name",
        trim("curated_tablename").alias("src_curated_tablename"),
        "primary_key",
        "publish_tablename",
        "source_system",
        "pt_file_name",
        "configuration_id",
        "full_or_incremental_load",
        "row_num",
        "s3_publish_path",
        "s3_curated_path",
        "published_location",
    )


def get_pending_work(control: ControlTables) -> DataFrame:
    """Return a compact form of `pending_rows` for jobs: one row per file and configuration, counted in `copies`.

    Both logs are aggregated to one row per file before the join, so duplicates cause neither fan-out nor
    skew. A file is `markable` if all its pending journal rows match its source system, since a run only
    updates those rows.
    """
    files_df = control.file_log.groupBy(
        "file_id",
        col("parent_batch_id").alias("batch_id"),
        "source_system",
        "pattern_name",
    ).agg(count("*").alias("file_rows"), F.min(trim("file_name")).alias("file_name"))
    pending_entries_df = (
        control.ingestion_log.filter(is_pending())
        .groupBy("file_id", "batch_id")
        .agg(
            count("*").alias("journal_rows"),
            single_value_or_null(col("data_source")).alias("data_source"),
        )
    )
    return _join_configurations(
        files_df.join(pending_entries_df, ["file_id", "batch_id"]), control.load_config
    ).select(
        "source_system",
        "batch_id",
        "file_id",
        "file_name",
        "configuration_id",
        trim("curated_tablename").alias("src_curated_tablename"),
        "publish_tablename",
        (col("file_rows") * col("journal_rows")).alias("copies"),
        col("data_source").eqNullSafe(col("source_system")).alias("markable"),
    )


def get_published_files(file_log_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Return each published file with its file name stem and whitespace-trimmed location.

    Both logs are deduplicated before the join to avoid fan-out.
    """
    file_names_df = file_log_df.select(
        "source_system",
        col("parent_batch_id").alias("batch_id"),
        "file_id",
        file_stem("file_name").alias("file_stem"),
    )
    locations_df = journal_df.filter(is_published()).select(
        "batch_id",
        "file_id",
        strip_white_space("published_location").alias("published_location"),
    )
    return look_up(
        file_names_df.distinct(),
        locations_df.distinct(),
        ["batch_id", "file_id"],
        "inner",
    ).select(*file_names_df.columns, "published_location")
