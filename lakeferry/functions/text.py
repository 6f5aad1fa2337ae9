"""Text handling for file names, locations, error messages and nested values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    length,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring_index,
    to_json,
    translate,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType

# Options under which a nested value loses nothing as JSON text.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def as_text(value: Column, data_type: DataType) -> Column:
    """A value as text that loses nothing: bytes in hexadecimal, nested values as JSON."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, AtomicType):
        return value.cast("string")
    return to_json(value, LOSSLESS_JSON_OPTIONS)


def from_text(text: Column, data_type: DataType) -> Column:
    """The value that `as_text` wrote."""
    if isinstance(data_type, BinaryType):
        return unhex(text)
    if isinstance(data_type, AtomicType):
        return text.cast(data_type)
    return from_json(text, data_type, LOSSLESS_JSON_OPTIONS)


def strip_white_space(text: Column | str) -> Column:
    """Remove all Unicode white space at both ends, where `trim` removes only plain spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def file_stem(file_name: Column | str) -> Column:
    """The trimmed name before its first dot: `a.v2.csv` gives `a`, `.hidden` gives the empty text."""
    return substring_index(trim(file_name), ".", 1)


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    # `lower` is several times faster, and does the same to text that is all ASCII.
    exact = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(exact)


def error_signature(message: Column | str) -> Column:
    """The first line of an error text without what changes between occurrences: case, numbers, spacing."""
    first_line = regexp_extract(message, r"\A[^\r\n]*", 0)
    without_numbers = regexp_replace(lower_ascii(first_line), "[0-9]+", "#")
    return trim(regexp_replace(without_numbers, r"[ \t]+", " "))
