"""Detect and mask credentials with fixed patterns and a randomness model. Uses built-in functions only.

Scanning is a projection and requires no shuffle. Rows are scanned independently and without truncation, so ids
may be null or duplicated. A null or empty text has no secrets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    exists,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lakeferry.llm.columns import bind, fields, prefix_scan, text_or_empty
from lakeferry.llm.documents import replace_text
from lakeferry.llm.randomness import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_BITS_PER_CHARACTER = 0.5

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = MIN_BITS_PER_CHARACTER
) -> DataFrame:
    """Return `doc_id` and `spans` for each row. See `secret_spans` for the span format."""
    return docs.select(
        "doc_id",
        fields(struct(secret_spans(text_or_empty(), model, min_bits).alias("spans"))),
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS_PER_CHARACTER,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value with `mask`, preserving all rows and columns. Overlapping secrets share one mask."""
    text = col("doc.text")
    masked = bind(
        secret_spans(text, model, min_bits),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return replace_text(docs.select(struct("*").alias("doc")), masked)


def secret_spans(
    text: Column, model: RandomnessModel, min_bits: float = MIN_BITS_PER_CHARACTER
) -> Column:
    """Return an array of (`kind`, `start`, `end`, `value_start`) structs, sorted by start and then in `KINDS` order.

    Positions are zero-based code point offsets and `end` is exclusive. An assignment span includes the key name;
    its secret begins at `value_start`. A token of 20 characters or more is `random` if its log-likelihood ratio
    is at least `min_bits` per character and it is not already an access or hex key.
    """

    def extract_assigned_value(match: Column) -> Column:
        value = regexp_extract(match, _ASSIGNMENT_PATTERN, 2)
        return when(length(value) >= _MIN_ASSIGNED_CHARS, value)

    def extract_random_value(match: Column) -> Column:
        is_known_format = match.rlike(f"^({_ACCESS_KEY_PATTERN}|{_HEX_KEY_PATTERN})$")
        return when(
            ~is_known_format & (model.bits_per_character(match) >= min_bits), match
        )

    spans = concat(
        _find_pattern_spans(
            text, "assign", _ASSIGNMENT_PATTERN, extract_assigned_value
        ),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN, lambda match: match),
        _find_pattern_spans(text, "hex", _HEX_KEY_PATTERN, lambda match: match),
        _find_pattern_spans(text, "random", _LONG_TOKEN_PATTERN, extract_random_value),
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "value_start")
            )
        ),
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, extract_secret: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that end in a secret. Offsets are cumulative sums of match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - match["chars"]).alias("start"),
            lit(KINDS.index(kind)).alias("order"),
            lit(kind).alias("kind"),
            end.alias("end"),
            (end - match["secret_chars"]).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["chars"]
        )
        spans = zip_with(
            matches,
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            build_span,
        )
        has_secret = exists(matches, lambda match: match["secret_chars"].isNotNull())
        return when(
            has_secret, F.filter(spans, lambda span: span["value_start"].isNotNull())
        ).otherwise(array())

    match_lengths = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda match: struct(
            length(match).alias("chars"),
            length(extract_secret(match)).alias("secret_chars"),
        ),
    )
    return bind(match_lengths, locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments around secret values with `mask`, merging values that overlap or are adjacent."""

    def find_gaps(values: Column) -> Column:
        starts = array_prepend(prefix_scan(values["end"], greatest), 0)
        ends = array_append(values["start"], length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (i == 0) | (i == size(values)) | (gap["start"] < gap["end"]),
        )

    def build_masked_text(characters: Column) -> Column:
        # Indexing a character array keeps this linear; substring would rescan the text from the start each time.
        def extract_segment(gap: Column) -> Column:
            base_offsets = array_repeat(gap["start"], gap["end"] - gap["start"])
            return array_join(
                transform(base_offsets, lambda start, i: characters[start + i]), ""
            )

        return array_join(
            transform(bind(sorted_values, find_gaps), extract_segment), mask
        )

    sorted_values = sort_array(
        transform(
            spans,
            lambda span: struct(
                span["value_start"].alias("start"), span["end"].alias("end")
            ),
        )
    )
    return bind(split(text, ""), build_masked_text)
