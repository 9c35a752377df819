"""Lenient and strict parsing of raw text cells into typed values.

Raw feeds carry counts like ``12``, `` 7``, ``12.0``, ``3000000000`` or ``--`` and rates like
``0.306``, ``.306`` or ``NaN``. A lenient cast reads any plain decimal number (outer white
space ignored), truncates toward zero for integers, and gives NULL for junk, NaN and values
beyond the integer range. A strict cast raises on the first such value instead.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen and
does not depend on ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may hold: digits, sign, point, exponent and outer white
# space. Spark's string-to-double cast trims white space itself, but also takes "NaN",
# "Infinity", hex floats and a trailing "d"/"f"; any other character marks the text as junk,
# and the check is a character translation, not a regular expression.
_NUMBER_CHARS = "0123456789+-.eE \t\n\r"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_nan_text(c: Column) -> Column:
    """True where the text reads NaN in any letter case (outer spaces ignored)."""
    return F.lower(F.trim(c)) == F.lit("nan")


def _only_number_chars(c: Column) -> Column:
    return F.length(F.translate(c, _NUMBER_CHARS, "")) == 0


def parse_double(c: Column) -> Column:
    """Text to double; NULL unless the text is a plain decimal number (outer space allowed)."""
    d = c.try_cast("double")
    return F.when(_only_number_chars(c) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_int(c: Column) -> Column:
    """Text to int: decimal read, truncated toward zero, NULL outside the int range."""
    return F.when(_only_number_chars(c), c.try_cast("double").try_cast("int"))


def parse_strict_int_text(c: Column) -> Column:
    """Text holding only an optional sign and digits (outer space allowed), as int."""
    return c.try_cast("int")


def lenient(c: Column, kind: str, source_type: str = "string") -> Column:
    """Cast a raw column to ``kind`` ("string", "int", "double") leniently.

    Non-string inputs (a CSV read with inference) are cast directly with ``try_cast``; NaN
    and infinities become NULL there as well.
    """
    if kind == "string":
        return c.cast("string")
    if source_type == "string":
        return parse_int(c) if kind == "int" else parse_double(c)
    if kind == "double":
        d = c.try_cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
    d = c.try_cast("double")
    ok = ~F.isnan(d) & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(ok, d.cast("int"))


def fails_cast(c: Column, kind: str, source_type: str = "string") -> Column:
    """True where a present value does not survive the lenient cast to ``kind``."""
    if kind == "string":
        return F.lit(False)
    return c.isNotNull() & lenient(c, kind, source_type).isNull()


def strict(c: Column, kind: str, column_name: str, source_type: str = "string") -> Column:
    """Like :func:`lenient`, but raises on the first present value that does not parse."""
    value = lenient(c, kind, source_type)
    if kind == "string":
        return value
    message = F.concat(
        F.lit(f"bad value for {column_name} ({kind}): '"), c.cast("string"), F.lit("'")
    )
    return F.when(c.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
