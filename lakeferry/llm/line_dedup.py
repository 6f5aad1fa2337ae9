"""Corpus-wide removal of repeated lines, by sorting line hashes. Built-in functions only.

Texts are split at `\\n`. A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. A key that is long enough and found in enough documents stays only in the document with
the largest id, as often as it occurs there.

A null or empty text is one empty line. Rows with the same id count as one document, as do all rows
with a null id, which is the smallest; each row is still treated by its own text, of any length.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    length,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from lakeferry.llm.bitmaps import dropped_count, keep_runs, apply_line_bitmap
from lakeferry.llm.columns import WHITESPACE, ascii_lower, text_or_empty
from lakeferry.llm.documents import replace_text, row_key, join_decisions
from lakeferry.runtime import materialize

# 96 bits in all, so that even a trillion distinct lines are unlikely to hold a collision.
_HASH_COLUMNS = ("hash", "check")


@dataclass(frozen=True)
class LineDedupSettings:
    """Keys of `min_chars` code points in `min_documents` documents repeat. `stripes` tasks may share one key."""

    min_chars: int = 20
    min_documents: int = 3
    stripes: int = 256


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """`row` (see `row_key`) and `keep_runs` (see `bitmaps`) of every document that loses a line.

    Only hashes are shuffled. A line's occurrences are first sorted in stripes, so that no task gets a
    frequent line whole. Whatever follows the first `min_documents` documents of a stripe is dropped
    there and then; those first documents meet in a second sort, which finds the first of all.
    """
    stripe = pmod(xxhash64("row"), lit(rule.stripes)).cast("int")
    striped = _rank_documents(
        materialize(_hash_line_occurrences(docs, rule.min_chars)).withColumn(
            "stripe", stripe
        ),
        *_HASH_COLUMNS,
        "stripe"
    )
    leads = col("rank") <= rule.min_documents

    leaders = _rank_documents(striped.filter(leads).drop("rank"), *_HASH_COLUMNS)
    leaders = leaders.withColumn(
        "documents", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS))
    )
    outranked = leaders.filter(
        (col("documents") >= rule.min_documents) & (col("rank") > 1)
    )

    dropped = striped.filter(~leads).unionByName(outranked.drop("documents"))
    by_document = dropped.groupBy("row", "n_lines").agg(
        collect_set("position").alias("positions")
    )
    return by_document.select(
        "row", keep_runs(col("positions"), col("n_lines")).alias("keep_runs")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_lines` before dropping, `n_dropped` and the `text` that its bitmap keeps."""
    text = coalesce(col("doc.text"), lit(""))
    runs = col("keep_runs")
    return join_decisions(
        docs.select("doc_id", "text"), bitmaps, row_key(), "left"
    ).select(
        "doc.doc_id",
        size(F.split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(dropped_count(runs), lit(0)).alias("n_dropped"),
        apply_line_bitmap(text, runs).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """All rows and columns of `docs`, without the repeated lines in their texts."""
    decided = join_decisions(docs, build_keep_bitmaps(docs, rule), row_key(), "left")
    return replace_text(decided, apply_line_bitmap(col("doc.text"), col("keep_runs")))


def _hash_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    split = docs.select(row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    counted = split.withColumn("n_lines", size("lines"))
    lines = counted.select(
        "row", "n_lines", posexplode("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    keyed = lines.filter(length(stripped) >= min_chars).withColumn(
        "key", ascii_lower(stripped)
    )
    return keyed.select(
        xxhash64("key").alias("hash"),
        F.hash("key").alias("check"),
        "row",
        "n_lines",
        "position",
    )


def _rank_documents(occurrences: DataFrame, *group: str) -> DataFrame:
    """Number the documents of each group from the largest id down, while streaming over sorted ranges."""
    newest_first = desc("doc_id")
    ranges = occurrences.repartitionByRange(*group).withColumn(
        "doc_id", col("row.doc_id")
    )
    ordered = ranges.sortWithinPartitions(*group, newest_first, "position")
    return ordered.withColumn(
        "rank", dense_rank().over(Window.partitionBy(*group).orderBy(newest_first))
    )
