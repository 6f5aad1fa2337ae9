"""Quality rules based on text statistics and per-host boilerplate line frequency. Uses built-in functions only.

Every input row gets one result regardless of its id; duplicate rows get the same result. A null text has no
words and fails. Rows with a null host are grouped as one host. Texts are never truncated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from lakeferry.llm.bitmaps import keep_runs, apply_line_bitmap
from lakeferry.llm.columns import WORD_PATTERN, bind, fields, text_or_empty, total
from lakeferry.llm.documents import replace_text, row_key, join_decisions
from lakeferry.runtime import broadcast_if_small, materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_DOUBLINGS = (1, 2, 4)
_WINDOW_WORDS = 8
# Matches runs of digits and whitespace, except a single space, which is already normalized.
_DIGITS_AND_WHITESPACE_PATTERN = r"[\x20\x09-\x0D0-9]{2,}|[\x09-\x0D0-9]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-text checks, boilerplate detection, and the content left after boilerplate removal."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is boilerplate if it exceeds both limits within its host.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document that had lines removed is dropped if its remaining text is below either limit.
    min_kept_chars: int = 50
    min_kept_share: float = 0.2
    # Caps the document count that max_line_share allows for a line, regardless of host size.
    line_documents_ceiling: int = 100


def evaluate_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `kept`, `n_boilerplate_lines`, `keep_runs` and `row` per row.

    Lines are compared in lower case, with runs of digits and whitespace collapsed to one space. Exact duplicates
    count as one document, so a duplicated page is not flagged as boilerplate. Texts are read once
    and not shuffled.
    """
    text = text_or_empty()
    profiles = materialize(
        docs.select(
            row_key(host),
            xxhash64(host).alias("host"),
            xxhash64(text).alias("content"),
            transform(split(text, "\n"), _line_profile).alias("lines"),
            fields(text_statistics(text)),
        )
    )
    lines = profiles.select("row", "host", "content", inline("lines")).filter(
        col("line").isNotNull()
    )
    boilerplate = broadcast_if_small(_find_frequent_lines(lines, profiles, limits))
    removed_lines = (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .groupBy("row")
        .agg(collect_set(struct("position", "chars")).alias("removed"))
    )

    doc_stats = profiles.select(
        "row",
        *STATISTICS,
        size("lines").alias("n_lines"),
        total(col("lines.chars")).alias("chars"),
    )
    kept_chars = col("chars") - total(col("removed.chars"))
    too_short = (kept_chars < limits.min_kept_chars) | (
        kept_chars < limits.min_kept_share * col("chars")
    )
    boilerplate_failed = col("removed").isNotNull() & too_short
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < limits.min_words) | too_repetitive
    removed_positions = coalesce(col("removed.position"), array())
    return doc_stats.join(removed_lines, "row", "left").select(
        "row.doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~boilerplate_failed).alias("kept"),
        size(removed_positions).cast("long").alias("n_boilerplate_lines"),
        keep_runs(removed_positions, col("n_lines")).alias("keep_runs"),
        "row",
    )


def clean_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows of `docs` that pass the rules, with all columns preserved and boilerplate lines removed."""
    passed = (
        evaluate_quality_rules(docs, limits, host)
        .filter("kept")
        .select("row", "keep_runs")
        .dropDuplicates(["row"])
    )
    joined = join_decisions(docs, passed, row_key(host), "inner")
    return replace_text(joined, apply_line_bitmap(col("doc.text"), col("keep_runs")))


def text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS`.

    The fields count words, code points in words, symbol characters, duplicate lines that contain a word
    (excluding first occurrences), and words covered by 8-word windows that occur more than once in the text.
    """
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_statistics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            bind(lines_with_words, _count_duplicates),
            when(
                size(words) > _WINDOW_WORDS,
                bind(_window_hashes(words), _count_words_in_repeated_windows),
            ).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_statistics)


def _line_profile(line: Column, position: Column) -> Column:
    normalized = trim(regexp_replace(lower(line), _DIGITS_AND_WHITESPACE_PATTERN, " "))
    line_hash = bind(normalized, lambda value: when(value != "", xxhash64(value)))
    return struct(
        line_hash.alias("line"), position.alias("position"), length(line).alias("chars")
    )


def _find_frequent_lines(
    lines: DataFrame, profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (`host`, `line`) pairs whose document frequency exceeds the boilerplate thresholds.

    Distinct counts are partitioned by document before they are summed, so a hot host or line does not cause skew.
    Host sizes are materialized first: joining directly to the aggregate would prevent splitting a skewed partition.
    """
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    host_counts = profiles.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    max_documents = least(
        limits.max_line_share * col("host_documents"),
        lit(limits.line_documents_ceiling),
    )
    return (
        line_counts.filter(col("documents") > limits.max_line_documents)
        .join(broadcast_if_small(host_counts), "host")
        .filter(col("documents") > max_documents)
        .select("host", "line")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash every 8-word window by combining the hashes of its two halves."""

    def double_window(halves: Column, width: int) -> Column:
        def hash_pairs(hashes: Column) -> Column:
            count = size(hashes) - width
            first = F.slice(hashes, 1, count)
            second = F.slice(hashes, 1 + width, count)
            return zip_with(first, second, lambda left, right: xxhash64(left, right))

        return bind(halves, hash_pairs)

    windows = words
    for width in _WINDOW_DOUBLINGS:
        windows = double_window(windows, width)
    return windows


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Each repeated window adds only the words the previous one did not cover.
    """

    def find_repeated_starts(ordered: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (get(ordered, i - 1)["hash"] == window["hash"]) | (
                get(ordered, i + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(ordered, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
            )
        )

    sorted_windows = sort_array(
        transform(
            windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    return when(
        _count_duplicates(windows) > 0,
        bind(bind(sorted_windows, find_repeated_starts), count_covered_words),
    ).otherwise(0)
