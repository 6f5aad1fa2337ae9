"""Aggregate expressions that select one row or value per group.

They use partial aggregation before the shuffle, so even heavily skewed keys add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, isnull, struct, when


def order_text_columns_last(df: DataFrame, key_columns: Sequence[str]) -> list[str]:
    """Return `key_columns` with string columns last, the fastest grouping order for these aggregates.

    Spark uses sort-based aggregation for them, and only the first column gets a cheap prefix comparison.
    Low-cardinality columns such as slice or source make a poor sort prefix.
    """
    dtypes = dict(df.dtypes)
    return sorted(key_columns, key=lambda name: dtypes[name] == "string")


def min_row(*order_by: str) -> Column:
    """Return the group's minimum row as a struct of the `order_by` columns. Nulls sort highest."""
    return F.min(
        struct(*(field for name in order_by for field in (isnull(name), name)))
    )


def max_row(*order_by: str) -> Column:
    """Return the group's maximum row as a struct of the `order_by` columns. Nulls sort lowest."""
    return F.max(struct(*order_by))


def single_value_or_null(column: Column) -> Column:
    """Return the group's only distinct value, or null if the values differ or any is null."""
    return when(
        bool_and(column.isNotNull()) & (F.min(column) == F.max(column)), F.min(column)
    )
