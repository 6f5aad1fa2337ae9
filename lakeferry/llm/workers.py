"""Utilities for running this package's Arrow code on Spark's Python workers."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from lakeferry.llm.columns import text_or_empty
from lakeferry.runtime import make_scratch_path
from lakeferry.sources.files import Folder

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2 << 20

_registered_contexts = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc in _registered_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was submitted with the application and is already on the executors.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, make_scratch_path(spark, "code"))
        archive_name = f"{package_dir.name}-workers.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{archive_name}")
    _registered_contexts.add(sc)


def map_texts(
    frame: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run `task` on each partition in batches of about `batch_bytes` of `text`. Individual texts are never split.

    Before `task` runs, null texts are replaced with empty strings and invalid UTF-8 bytes with U+FFFD.
    """
    distribute_package(frame.sparkSession)
    sanitized_df = frame.withColumn("text", make_valid_utf8(text_or_empty()))
    return sanitized_df.mapInArrow(
        lambda batches: task(_resize_batches(batches, batch_bytes)), schema
    )


def _resize_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        _, starts, lengths = np.unique(
            end_offsets // batch_bytes, return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)
