"""Run-length encoded bitmaps that mark which lines of a document to keep.

A bitmap is an array of run lengths that alternate between kept and dropped lines, starting with kept
ones: `[0, 2, 5]` drops the first two of seven lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    concat,
    flatten,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from lakeferry.llm.columns import bind, total


def keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Build a bitmap of `n_lines` lines that excludes the zero-based `dropped_positions`."""

    def encode_runs(positions: Column) -> Column:
        next_positions = transform(positions, lambda position: position + 1)
        boundaries = sort_array(
            concat(
                array_except(positions, next_positions),
                array_except(next_positions, positions),
            )
        )
        return bind(
            boundaries,
            lambda offsets: zip_with(
                array_append(offsets, n_lines), array_prepend(offsets, 0), _difference
            ),
        )

    return bind(dropped_positions, encode_runs)


def dropped_count(runs: Column) -> Column:
    return total(F.filter(runs, lambda _, i: i % 2 == 1))


def apply_line_bitmap(text: Column, runs: Column) -> Column:
    """Filter the lines of `text` by the bitmap. A null bitmap keeps all lines."""
    keep_mask = flatten(
        transform(runs, lambda length, i: array_repeat(i % 2 == 0, length))
    )
    lines = bind(
        keep_mask, lambda mask: F.filter(split(text, "\n"), lambda _, i: mask[i])
    )
    return when(size(runs) > 1, array_join(lines, "\n")).otherwise(text)


def _difference(end: Column, start: Column) -> Column:
    return end - start
