"""Arithmetic on timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds, independent of the session time zone."""
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double")
