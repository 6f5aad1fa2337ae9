"""Helpers for joining per-document decisions back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, struct, when, xxhash64

from lakeferry.llm.columns import text_or_empty


def row_key(*extra_columns: str) -> Column:
    """Build a null-safe join key from `doc_id` and a hash of the text and `extra_columns`. Duplicates share a key."""
    return struct(
        col("doc_id"), xxhash64(text_or_empty(), *extra_columns).alias("content")
    ).alias("row")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: Column, how: str
) -> DataFrame:
    """Wrap each document in a `doc` struct and join it to `decisions` on the `row` key.

    The shuffle hash join builds on the narrow `decisions` side, so texts are shuffled once and never sorted.
    """
    return docs.select(struct("*").alias("doc"), join_key).join(
        decisions.hint("shuffle_hash"), "row", how
    )


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Expand the `doc` struct with its text replaced. Null text stays null, and `n_chars` is recomputed if present."""
    updated_doc = col("doc").withField("text", when(col("doc.text").isNotNull(), text))
    docs = df.select(inline(array(updated_doc)))
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
