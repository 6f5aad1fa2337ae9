"""Split selected rows out of Parquet files, keeping each file's remaining rows together and in order."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, substring_index
from pyspark.sql.types import StructType

from lakeferry.runtime import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_within_limit,
    create_local_dataframe,
    clone_session,
)

FILE, ROW, CHOSEN = "_file", "_row", "_chosen"
_FILE_NUMBER_COLUMN = "_file_number"


def read_with_row_positions(
    spark: SparkSession, root: str, paths: Collection[str], schema: StructType
) -> DataFrame:
    """Read `paths` under `root`, adding each row's `FILE` (`<folder>/<name>`) and `ROW` index within that file."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    df = reader.parquet(*(f"{root}/{path}" for path in sorted(paths)))
    relative_path = substring_index("_metadata.file_path", "/", -2)
    return df.select(
        "*", relative_path.alias(FILE), col("_metadata.row_index").alias(ROW)
    )


def read_and_flag_rows(
    spark: SparkSession,
    root: str,
    schema: StructType,
    positions: DataFrame,
    counts_by_file: Mapping[str, int],
) -> DataFrame:
    """Read the files referenced by `positions` and flag the matching rows as `CHOSEN`. No task mixes files.

    `counts_by_file` holds the number of positions per file. A small set of positions is broadcast to avoid a shuffle.
    Otherwise both sides are repartitioned to one task per file, so key skew does not affect how work is distributed.
    """
    conf_overrides = {
        # Set the file open cost to a full partition so that Spark does not pack multiple files into one task.
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        # Each task writes flagged and unflagged rows concurrently. Spark falls back to sorting on reaching this limit.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    df = read_with_row_positions(
        clone_session(spark, conf_overrides), root, counts_by_file, schema
    )
    file_numbers = create_local_dataframe(
        spark, enumerate(counts_by_file), f"{_FILE_NUMBER_COLUMN} int, {FILE} string"
    )
    df, positions = (
        side.join(
            broadcast_if_within_limit(file_numbers, len(counts_by_file)), FILE
        ).drop(FILE)
        for side in (df, positions)
    )
    if sum(counts_by_file.values()) <= BROADCAST_ROW_LIMIT:
        positions = broadcast(positions)
    else:
        df, positions = (
            side.repartitionById(len(counts_by_file), _FILE_NUMBER_COLUMN).hint("merge")
            for side in (df, positions)
        )
    joined_df = df.join(
        positions.withColumn(CHOSEN, lit(True)), [_FILE_NUMBER_COLUMN, ROW], "left"
    )
    return joined_df.select(*schema.names, col(CHOSEN).isNotNull().alias(CHOSEN))
