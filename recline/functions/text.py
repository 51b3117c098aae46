"""Column expressions for reading dirty delimited text.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation; no Python runs per row. Patterns are anchored
at the true end of input: Java's ``$`` would also match before a trailing
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then digits only (no padding, no decimals).
INT_TOKEN = r"[+-]?[0-9]+"
# A decimal number as written in the score fields (plain or scientific form).
DECIMAL_TOKEN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Spellings of a missing score: the question mark, or a literal NaN.
MISSING_TOKEN = r"\?|[+-]?NaN"


def int32(token: Column) -> Column:
    """The token as an INT when it is a well-formed integer within 32 bits, else NULL."""
    return F.when(token.rlike(rf"^{INT_TOKEN}\z"), token.try_cast("int"))


def is_int32(token: Column) -> Column:
    """True when ``int32(token)`` gives a value; never NULL."""
    return F.coalesce(int32(token).isNotNull(), F.lit(False))


def strip_trailing(text: Column, delimiter: str) -> Column:
    """Drop trailing empty fields, as a split that discards them would."""
    return F.regexp_replace(text, rf"(?:{_escape(delimiter)})+\z", "")


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, controls).

    Spark's own ``trim`` removes spaces only.
    """
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _escape(delimiter: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in delimiter)
