"""Sums the parameter tables from many training tasks without collecting each table to the driver."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS_SCHEMA = "first long, cells binary"

_BLOCK_CELLS = 2048


def as_blocks(table: np.ndarray) -> pa.RecordBatch:
    """Split one task's table into `BLOCKS_SCHEMA` rows, omitting all-zero blocks."""
    values = table.ravel()
    return _to_record_batch(
        {
            start: values[start : start + _BLOCK_CELLS]
            for start in range(0, len(values), _BLOCK_CELLS)
        }
    )


def sum_tables(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum all tasks' tables. Blocks are shuffled by offset and summed on executors, so only one table is collected."""
    totals = np.zeros(shape, np.float32).ravel()
    for start, block in (
        blocks.repartition("first").mapInArrow(_sum_blocks, BLOCKS_SCHEMA).collect()
    ):
        totals[start : start + _BLOCK_CELLS] = np.frombuffer(block, np.float32)
    return totals.reshape(shape)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(np.float64)
    for batch in batches:
        for start, block in zip(
            batch["first"].to_pylist(), batch["cells"], strict=True
        ):
            sums[start] += np.frombuffer(block.as_buffer(), np.float32).astype(
                np.float64
            )
    yield _to_record_batch(sums)


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_blocks = {
        start: block.astype(np.float32).tobytes()
        for start, block in blocks.items()
        if block.any()
    }
    return pa.record_batch(
        {
            "first": pa.array(nonzero_blocks.keys(), pa.int64()),
            "cells": pa.array(nonzero_blocks.values(), pa.binary()),
        }
    )
