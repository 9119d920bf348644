"""Exact decimal arithmetic on amounts, balances and tax."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, when

from holdback.schemas import MONEY_TYPE, TOTAL_TYPE, WIDE_TOTAL_TYPE


def to_money(number: Column, money_type: str = MONEY_TYPE) -> Column:
    """Round a spreadsheet number's decimal representation to cents, with ties away from zero.

    Returns null if the value is not finite or overflows ``money_type``.
    """
    return number.try_cast(money_type)


def total(amount: Column | str, money_type: str = TOTAL_TYPE) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(money_type)


def net_balance(net_movement: Column, opening_balance: Column) -> Column:
    """Add the month's net movement to the opening balance; null if either is null."""
    return (net_movement + opening_balance).cast(TOTAL_TYPE)


def reportable_amount(balance: Column) -> Column:
    """Return the absolute balance, since tax owed is a ledger credit but is reported unsigned."""
    return F.abs(balance)


def taxable_base(amount: Column, rate: Column) -> Column:
    """Divide the tax amount by the rate, rounding half-even to cents; 0 if the rate is 0."""
    # A higher-precision dividend would leave the quotient too little scale to detect exact ties.
    quotient = amount.cast(TOTAL_TYPE) / rate
    return when(rate == 0, 0).otherwise(bround(quotient, 2)).cast(WIDE_TOTAL_TYPE)


def tax_on(base: Column, rate: Column) -> Column:
    """Compute the tax due on a base amount, rounding half-even to cents."""
    return bround(base.cast(TOTAL_TYPE) * rate, 2).cast(TOTAL_TYPE)


def signed_withholding(amount: Column, sign: Column) -> Column:
    """Multiply the amount by its rule's sign, which is -1 for refunded tax."""
    return (amount * sign).cast(TOTAL_TYPE)


def round_to_thousand(amount: Column) -> Column:
    """Round half-even to the nearest multiple of 1000, as reported on tax returns."""
    return bround(amount, -3).cast("long")
