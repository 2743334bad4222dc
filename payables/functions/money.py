"""Exact decimal money arithmetic.

Amounts are ``decimal(15,2)`` and rates ``decimal(10,6)``.  The gross amount
of an installment times a product of two rates fits exactly in
``decimal(38,14)``, so rounding to cents happens once, half away from zero,
with no intermediate loss (doubles would round 0.35 x 0.1 to 0.03).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 2)
FACTOR = T.DecimalType(21, 12)


def cents(value: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(38,2)``."""
    return F.round(value, 2).cast(AMOUNT)


def local_factor(currency_id: Column, local_currency_id: Column, exchange_rate: Column, foreign_rate: Column) -> Column:
    """1 for a document in the company's local currency, else both rates multiplied.

    A NULL currency (document or company) is converted, not treated as local.
    """
    return (
        F.when(currency_id == local_currency_id, F.lit(1).cast(FACTOR))
        .otherwise((exchange_rate * foreign_rate).cast(FACTOR))
    )


def converted(gross: Column, factor: Column) -> Column:
    """``round(gross x factor, 2)``; NULL when either input is NULL."""
    return cents(gross * factor)


def gate(amount: Column, gated: Column, counts: Column) -> Column:
    """Zero an amount when ``gated`` is true and ``counts`` is not true.

    A NULL ``gated`` test passes the amount (a document of unknown type is
    not an exchange-difference document); a NULL ``counts`` test zeroes it
    (an unknown currency is not the reporting currency).  NULL amounts stay
    NULL.
    """
    zero = F.coalesce(gated, F.lit(False)) & ~F.coalesce(counts, F.lit(False))
    return F.when(zero & amount.isNotNull(), F.lit(0)).otherwise(amount).cast(AMOUNT)


def nz(value: Column) -> Column:
    """NULL as zero."""
    return F.coalesce(value, F.lit(0).cast(AMOUNT))
