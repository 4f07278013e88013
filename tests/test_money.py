"""Money arithmetic: exact, rounded half away from zero, overflow fails."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.money import add_money, split_amount, with_tax

SCHEMA = T.StructType([T.StructField("amount", T.DecimalType(12, 2))])


def _one(spark, amount, expr):
    return spark.createDataFrame([(amount,)], SCHEMA).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "amount,taxed",
    [
        ("20.00", "22.00"),
        ("20.37", "22.41"),
        ("21.85", "24.04"),
        ("35.17", "38.69"),
        ("95.63", "105.19"),
        ("-0.05", "-0.06"),
        ("0.00", "0.00"),
    ],
)
def test_tax_rounds_half_away_from_zero(spark, amount, taxed):
    assert _one(spark, Decimal(amount), with_tax("amount")) == Decimal(taxed)


@pytest.mark.parametrize(
    "amount,line",
    [("20.00", "10.00"), ("20.37", "10.19"), ("21.85", "10.93"), ("35.17", "17.59"), ("-0.05", "-0.03")],
)
def test_line_split_rounds_half_away_from_zero(spark, amount, line):
    assert _one(spark, Decimal(amount), split_amount("amount", 2)) == Decimal(line)


def test_null_amount_stays_null(spark):
    assert _one(spark, None, with_tax("amount")) is None
    assert _one(spark, None, split_amount("amount")) is None


def test_tax_overflow_fails(spark):
    with pytest.raises(Exception):
        _one(spark, Decimal("9999999999.99"), with_tax("amount"))


def test_amount_overflow_fails(spark):
    with pytest.raises(Exception):
        _one(spark, Decimal("9999999999.99"), add_money("amount", F.lit(Decimal("1.00"))))


def test_three_way_split_uses_decimal_division(spark):
    assert _one(spark, Decimal("10.00"), split_amount("amount", 3)) == Decimal("3.33")
