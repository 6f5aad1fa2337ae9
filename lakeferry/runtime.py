"""Cluster-safe utilities for shared scratch space, checkpointing, and size-limited collects and broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# DataFrames with one row per mapping, load or batch stay well below this limit, regardless of data volume.
CONTROL_ROW_LIMIT = 500_000
# With a few short columns, this many rows take about 100 MB on each executor.
BROADCAST_ROW_LIMIT = 1_000_000
PARALLEL_JOBS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    A temporary folder stands in only when Spark runs on one machine and the setting is absent.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lakeferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_bounded(
    df: DataFrame, description: str, limit: int = CONTROL_ROW_LIMIT
) -> list[Row]:
    """Collect a small DataFrame, raising ValueError rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}; narrow the run")
    return rows


def broadcast_if_within_limit(
    df: DataFrame, max_row_count: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Mark a narrow DataFrame of at most `max_row_count` rows for broadcast. Above `limit`, joins shuffle instead."""
    return broadcast(df) if max_row_count <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint a narrow aggregate and mark it for broadcast if its row count is within `limit`.

    Spark cannot tell that an aggregate of a large table is small, and would shuffle the other side
    of the join before finding out.
    """
    checkpointed_df = materialize(df)
    return broadcast_if_within_limit(checkpointed_df, checkpointed_df.count(), limit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and no Python worker is needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, without affecting other threads' queries."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""

    def run_task(task: Callable[[], T]) -> T:
        # A new thread has no active session, which Spark needs to look up registered data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return task()

    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_task), task)
            for task in tasks
        ]
        return [future.result() for future in futures]
