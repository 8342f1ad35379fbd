"""Exact decimal arithmetic for monetary amounts, with no floating-point conversion."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from ledgermark.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")

FeeMode = Literal["subtract", "rate"]


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount column, ignoring nulls.

    Spark adds ten digits of precision to a sum, which a trillion decimal(6,2) orders can overflow.
    Adding a higher-precision zero widens the sum to 18 digits, the most that Spark still sums as longs.
    """
    return F.sum(as_column(amount) + lit(0).cast("decimal(7,2)"))


def sum_fees(
    total: ColumnOrName = "total", fee: ColumnOrName = "payment_fee"
) -> Column:
    """Sum each order's total multiplied by its fee rate, without rounding."""
    return F.sum(as_column(total) * as_column(fee))


def net_revenue(
    total: ColumnOrName = "total",
    fee: ColumnOrName = "payment_fee",
    fee_mode: FeeMode = "subtract",
) -> Column:
    """Return a group's summed totals minus its fees, or null if all totals or all fees are null.

    The standard reports subtract the stored fee directly (``"subtract"``), although it is a rate.
    ``"rate"`` multiplies it by the order total and rounds once, after summing. Totals and fees are
    summed separately so that an order with a null fee still contributes its total.
    """
    if fee_mode not in ("subtract", "rate"):
        raise ValueError(f"fee_mode must be 'subtract' or 'rate', not {fee_mode!r}")
    fees = money_sum(fee) if fee_mode == "subtract" else sum_fees(total, fee)
    return (money_sum(total) - fees).cast(MONEY_TYPE)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Divide a decimal by a positive count and round once to two places, half away from zero.

    Decimal division already rounds to as few as six places, and double rounding can be off by a cent.
    Integer division avoids the intermediate rounding. Returns null unless ``count`` is positive.
    """
    divisor = when(count > 0, count.cast("decimal(20,0)"))
    rounding_offset = when(amount < 0, -divisor).otherwise(divisor)
    cents = call_function("div", amount * 200 + rounding_offset, divisor * 2)
    return (cents * lit(CENT)).cast(MONEY_TYPE)


def mean_decimal(amount: ColumnOrName, count: ColumnOrName | None = None) -> Column:
    """Return the exact mean of the non-null amounts, rounded once to two places.

    For pre-aggregated input, ``count`` is the number of amounts summed into each row.
    """
    return divide_to_cents(
        money_sum(amount), F.count(amount) if count is None else F.sum(count)
    )
