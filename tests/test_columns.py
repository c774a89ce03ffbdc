"""Strict typing, rounding and key functions on hand-made edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions import columns as C


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("12", 12), (" 12 ", 12), ("+5", 5), ("-0007", -7), ("2147483647", 2147483647),
])
def test_integers_accepted(spark, raw, expected):
    assert one(spark, raw, C.strict_integer) == expected


@pytest.mark.parametrize("raw", [" ", "12.0", "2147483648", "1e2", "thirty", "0x1F", "1_000"])
def test_integers_rejected(spark, raw):
    assert one(spark, raw, C.lenient_integer) is None
    with pytest.raises(PySparkException):
        one(spark, raw, C.strict_integer)


@pytest.mark.parametrize("raw,expected", [
    ("2.675", Decimal("2.675")), (" -2.675 ", Decimal("-2.675")), ("1e2", Decimal("100")),
    (".5", Decimal("0.5")),
])
def test_decimals_accepted(spark, raw, expected):
    assert one(spark, raw, C.strict_decimal) == expected


@pytest.mark.parametrize("raw", ["NaN", "Infinity", "N/A", "1,5", "123456789012345678901.5"])
def test_decimals_rejected(spark, raw):
    with pytest.raises(PySparkException):
        one(spark, raw, C.strict_decimal)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.675"),), (Decimal("-2.675"),), (Decimal("2.665"),)],
                               "v decimal(38,18)")
    got = [r[0] for r in df.select(C.rescale("v", T.DecimalType(12, 2))).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("2.67")]


def test_rounding_overflow_fails(spark):
    df = spark.createDataFrame([(Decimal("99.95"),)], "v decimal(38,18)")
    with pytest.raises(PySparkException):
        df.select(C.rescale("v", T.DecimalType(3, 1))).collect()


@pytest.mark.parametrize("raw,expected", [
    ("5/4/2021", dt.date(2021, 5, 4)), ("05/04/2021", dt.date(2021, 5, 4)),
    ("2/29/2020", dt.date(2020, 2, 29)), ("12/31/2021", dt.date(2021, 12, 31)),
])
def test_dates_accepted(spark, raw, expected):
    assert one(spark, raw, C.strict_date) == expected


@pytest.mark.parametrize("raw", ["2/30/2021", "5/4/21", "5-4-2021", "2024-02-03", " 5/4/2021",
                                 "005/4/2021", "5/4/-2021", "13/1/2021"])
def test_dates_rejected(spark, raw):
    assert one(spark, raw, C.lenient_date) is None
    with pytest.raises(PySparkException):
        one(spark, raw, C.strict_date)


def test_blank_to_null_keeps_white_space(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(C.blank_to_null("v")).collect()] == [None, " ", None, "x"]


def test_hash_key_keeps_null_slots(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert df.select(C.hash_key("x", "y", "z")).first()[0] == "8e4350bbfbeaae12c71013d7e16e6603"


def test_date_key_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2021, 12, 31),)], "d date")
    row = df.select(C.date_key("d").alias("k"), *C.date_parts("d")).first()
    assert (row.k, row.year, row.month, row.day, row.quarter) == (20211231, 2021, 12, 31, 4)


def test_normalize_text_trims_and_lowercases(spark):
    df = spark.createDataFrame([(" \tCats\n",), ("ÉCOLE ",)], "v string")
    assert [r[0] for r in df.select(C.normalize_text("v")).collect()] == ["cats", "école"]
