"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id_as_long() -> Column:
    """Cast `doc_id` from any integer type to long, to match the schema that Arrow tasks declare."""
    return col("doc_id").cast("long")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold_zero(n_folds: int) -> Column:
    """Check whether `doc_id` hashes to the first of `n_folds` deterministic folds. True for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns. The struct is evaluated once, even if a later filter uses its fields."""
    return inline(array(struct_col))


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, apply_step)

    return bind(values, scan)
