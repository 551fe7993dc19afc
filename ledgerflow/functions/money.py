"""Exact decimal arithmetic. Monetary amounts are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(38, 2)
HUNDREDTH = Decimal("0.01")


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``. With no values, the sum is null, not zero."""
    if isinstance(amount, str):
        amount = col(amount)
    return F.sum(amount if where is None else when(where, amount)).cast(WIDE_MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0).cast(WIDE_MONEY))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` to two places, half away from zero; null if ``total`` is zero.

    Spark rounds a quotient of wide decimals to six places. Dividing by ``total * 100`` makes that
    sixth place the second place of the percentage, which avoids double rounding: 1234.96 of
    100000 gives 1.23, whereas rounding the plain quotient again would give 1.24.
    """
    quotient = try_divide(part.cast(WIDE_MONEY), total.cast(WIDE_MONEY) * 100)
    return (quotient * 10_000).cast(WIDE_MONEY)


def discounted_line_amount(price: Column, qty: Column, discount: Column) -> Column:
    """Return the order line amount after a percentage discount, rounded once to cents."""
    return (price * qty * (100 - discount) * lit(HUNDREDTH)).cast(WIDE_MONEY)


def divide_money(amount: Column, divisor: Column) -> Column:
    """Return ``amount / divisor`` rounded to the nearest cent, half away from zero."""
    return (amount.cast(MONEY) / divisor.cast(DecimalType(10, 0))).cast(MONEY)
