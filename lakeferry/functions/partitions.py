"""Partition filters and folder names for tables partitioned by string columns."""

import hashlib
import math
import operator
import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, md5, when

from lakeferry.functions.sql_text import quoted, text_literal

# One value per partition column. None represents null.
Partition = tuple[str | None, ...]

_PATH_SAFE_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"
_NULL_FOLDER = "is.null"


def is_one_of(column: str, values: Collection[str | None]) -> Column:
    """Match rows where `column` is in `values`, with None matching null. Supports predicate pushdown."""
    in_values = _is_in_literals(quoted(column), set(values) - {None})
    return in_values | col(column).isNull() if None in values else in_values


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Match rows in any of `partitions`.

    Per-column IN filters are pushed down to prune the scan. If they also match unrequested combinations,
    an exact filter is added that costs one hash lookup per row, regardless of the number of partitions.
    """
    partitions = set(partitions)
    if not partitions:
        return lit(False)
    values_by_column = [
        set(column_values) for column_values in zip(*partitions, strict=True)
    ]
    pushdown_filter = reduce(operator.and_, map(is_one_of, columns, values_by_column))
    if len(partitions) == math.prod(map(len, values_by_column)):
        return pushdown_filter
    return pushdown_filter & _is_in_literals(
        _partition_key_sql(columns), set(map(_key, partitions))
    )


def folder_name(value: str | None) -> str:
    """Return the folder name for `value`, hashing values that are not path-safe (e.g. empty or non-ASCII)."""
    if value is None:
        return _NULL_FOLDER
    if re.fullmatch(_PATH_SAFE_PATTERN, value):
        return value
    return f"md5.{hashlib.md5(value.encode(), usedforsecurity=False).hexdigest()}"


def row_folder_name(value: Column) -> Column:
    """Build the column expression equivalent of `folder_name`."""
    fallback_name = coalesce(concat(lit("md5."), md5(value)), lit(_NULL_FOLDER))
    return when(value.rlike(rf"\A{_PATH_SAFE_PATTERN}\z"), value).otherwise(
        fallback_name
    )


def partition_folder_name(partition: Partition) -> str:
    """Return a single folder name derived from all of a partition's values."""
    return folder_name(_key(partition))


def row_partition_folder_name(columns: Sequence[str]) -> Column:
    """Build the column expression equivalent of `partition_folder_name`."""
    return row_folder_name(expr(_partition_key_sql(columns)))


def _is_in_literals(expression: str, values: Collection[str]) -> Column:
    return (
        expr(f"{expression} in ({', '.join(map(text_literal, sorted(values)))})")
        if values
        else lit(False)
    )


def _key(partition: Partition) -> str:
    """Encode a partition as a string key. Length prefixes stop ('ab', 'c') from colliding with ('a', 'bc')."""
    return "".join(
        "-" if value is None else f"{len(value)}:{value}" for value in partition
    )


def _partition_key_sql(columns: Sequence[str]) -> str:
    """Build the SQL expression that computes `_key` for each row's partition."""
    key_parts = (
        f"coalesce(length({name}) || ':' || {name}, '-')"
        for name in map(quoted, columns)
    )
    return f"concat({', '.join(key_parts)})"
