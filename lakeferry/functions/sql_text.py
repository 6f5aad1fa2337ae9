"""Escape identifiers and literals for use in Spark SQL.

Building a `Column` costs several JVM calls per operand, so expressions with hundreds of
operands are built as SQL strings and passed to Spark in a single call.
"""

import re


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a SQL string constant equal to `text`, hex-encoded if it contains special characters."""
    if re.fullmatch(r"[A-Za-z0-9_:-]*", text):
        return f"'{text}'"
    return f"cast(x'{text.encode().hex()}' as string)"
