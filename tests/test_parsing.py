"""Lenient and strict casts, NaN tests and player keys on hand-made values."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from statline.functions.names import letters_key, player_key
from statline.functions.parsing import is_nan_text, parse_double, parse_int, strict
from statline.functions.rates import outs_from_innings_text, outs_from_innings_value

INT_CASES = [
    ("12", 12), (" 7", 7), ("12.0", 12), ("12.7", 12), ("-12.7", -12), ("+5", 5),
    ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("--", None), ("NaN", None), ("inf", None), ("Infinity", None), ("1.5d", None),
    ("0x10", None), ("", None), ("  ", None), ("1e2", 100), (None, None), ("1 2", None),
]

DOUBLE_CASES = [
    ("0.306", 0.306), (".306", 0.306), (" 0.5 ", 0.5), ("NaN", None), ("nan", None),
    ("--", None), ("1.5f", None), ("12", 12.0), ("-0.25", -0.25), (None, None),
]


def test_parse_int(spark):
    df = spark.createDataFrame([(v,) for v, _ in INT_CASES], "v string")
    got = [r[0] for r in df.select(parse_int(F.col("v"))).collect()]
    assert got == [e for _, e in INT_CASES]


def test_parse_double(spark):
    df = spark.createDataFrame([(v,) for v, _ in DOUBLE_CASES], "v string")
    got = [r[0] for r in df.select(parse_double(F.col("v"))).collect()]
    assert got == [e for _, e in DOUBLE_CASES]


def test_casts_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([(v,) for v, _ in INT_CASES], "v string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([r[0] for r in df.select(parse_int(F.col("v"))).collect()])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


def test_strict_cast_raises_on_bad_value(spark):
    df = spark.createDataFrame([("12",), ("--",)], "v string")
    with pytest.raises(Exception, match="bad value"):
        df.select(strict(F.col("v"), "int", "Games")).collect()
    ok = spark.createDataFrame([("12",), (None,)], "v string")
    assert [r[0] for r in ok.select(strict(F.col("v"), "int", "Games")).collect()] == [12, None]


def test_nan_text(spark):
    df = spark.createDataFrame([("NaN",), (" nan ",), ("NAN",), ("0.3",), (None,)], "v string")
    assert [r[0] for r in df.select(is_nan_text(F.col("v"))).collect()] == [True, True, True, False, None]


def test_player_key_folds_case_space_and_unicode_form(spark):
    composed = "José  Ångström "
    decomposed = unicodedata.normalize("NFD", composed)
    names = [composed, decomposed, "  K THAROND", "k  tharond", None]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(player_key(F.col("v"))).collect()]
    expected = "josé ångström"
    assert got == [expected, expected, "k tharond", "k tharond", None]


def test_letters_key_drops_accents_and_non_letters(spark):
    df = spark.createDataFrame([("josé o'neil",), ("jose oneil",)], "v string")
    got = [r[0] for r in df.select(letters_key(F.col("v"))).collect()]
    assert got == ["joseoneil", "joseoneil"]


def test_outs_from_innings(spark):
    df = spark.createDataFrame([("200.1",), ("65.2",), ("7",), ("7.0",), ("7.3",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(outs_from_innings_text(F.col("v"))).collect()] == [601, 197, 21, 21, None, None, None]
    values = spark.createDataFrame([(200.1,), (65.2,), (42.2,), (0.0,)], "v double")
    assert [r[0] for r in values.select(outs_from_innings_value(F.col("v"))).collect()] == [601, 197, 128, 0]
