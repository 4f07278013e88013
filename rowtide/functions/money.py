"""Exact decimal arithmetic for money columns.

Amounts are DECIMAL(12,2).  Products and quotients are computed exactly in a
wider decimal, rounded half away from zero to cents (Spark's ``round`` on a
decimal is HALF_UP, which rounds ties away from zero for negatives too), and
cast back to DECIMAL(12,2).  A result that does not fit raises, whatever the
session's ANSI setting: silently turning money into NULL is never right.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
# Largest magnitude a DECIMAL(12,2) holds, exclusive.
MONEY_LIMIT = Decimal("10000000000")


def checked_money(value: Column, what: str) -> Column:
    """Cast an exact decimal to DECIMAL(12,2), failing the job on overflow."""
    too_big = F.abs(value) >= F.lit(MONEY_LIMIT)
    return (
        F.when(too_big, F.raise_error(F.lit(f"{what} does not fit decimal(12,2)")))
        .otherwise(value)
        .cast(MONEY)
    )


def with_tax(amount: Column | str, rate: Decimal = Decimal("0.10")) -> Column:
    """``amount * (1 + rate)`` rounded half away from zero to cents; NULL stays NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    factor = F.lit(Decimal(1) + Decimal(rate))
    return checked_money(F.round(amount * factor, 2), "amount_with_tax")


def split_amount(amount: Column | str, n: int = 2) -> Column:
    """``amount / n`` rounded half away from zero to cents, the same for every line.

    Division by ``n`` is done as multiplication by the exact decimal ``1/n``
    when that is finite (n = 2 gives 0.5); otherwise Spark's decimal division.
    The lines need not add up to the amount: the remainder is never spread.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    inverse = Decimal(1) / Decimal(n)
    if inverse * n == 1:
        share = amount * F.lit(inverse)
    else:
        share = amount / F.lit(Decimal(n))
    return checked_money(F.round(share, 2), "line_amount")


def add_money(amount: Column | str, delta: Column | str) -> Column:
    """``amount + delta`` as DECIMAL(12,2), failing on overflow; NULL stays NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    delta = F.col(delta) if isinstance(delta, str) else delta
    return checked_money(amount.cast("decimal(38,2)") + delta.cast("decimal(38,2)"), "amount")
