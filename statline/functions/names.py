"""Player name keys.

A player key folds the ways one name gets delivered: Unicode composed or decomposed forms
(NFC), outer white space, doubled inner spaces and letter case.

Spark SQL has no Unicode normalization function, but Spark ships ICU4J, whose static
``Normalizer.compose`` / ``decompose`` the built-in ``reflect`` expression can call. So the
whole key stays inside the JVM (no Python worker, no Arrow round trip), and only names that
hold non-ASCII characters pay for the normalization call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(text: Column) -> Column:
    """Unicode NFC (canonical composition) of a string column."""
    return F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("compose"), text, F.lit(False))


def nfd(text: Column) -> Column:
    """Unicode NFD (canonical decomposition) of a string column."""
    return F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("decompose"), text, F.lit(False))


def _has_non_ascii(text: Column) -> Column:
    return F.length(text) != F.octet_length(text)


def strip_outer(name: Column) -> Column:
    """Remove outer white space of any kind, as ``player_key`` does."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def player_key(name: Column) -> Column:
    """NFC, outer white space removed, inner runs collapsed to one space, lower case."""
    composed = F.when(_has_non_ascii(name), nfc(name)).otherwise(name)
    return F.lower(F.trim(F.regexp_replace(composed, r"(?U)\s+", " ")))


def letters_key(key: Column) -> Column:
    """Accent-free, letters-only form of a key: decomposed, marks and non-letters dropped."""
    decomposed = F.when(_has_non_ascii(key), nfd(key)).otherwise(key)
    return F.regexp_replace(decomposed, r"[^\p{L}]", "")
