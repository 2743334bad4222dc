"""Aging: bucket open items by days to due and total them per document label.

The report groups by six labels (supplier id and name, type label,
warehouse receipt, document label and shown date), not by document id, so
documents with identical labels merge.  All measures come from one
aggregation, which Spark combines map-side before the shuffle, so a
document with millions of installments still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.money import AMOUNT

REPORT_KEY = ["supplier_id", "supplier_name", "doc_type", "warehouse_receipt", "document", "effective_date"]

# Overdue and upcoming buckets: (column, lowest day, highest day); None is open-ended.
OVERDUE_BUCKETS = [
    ("overdue_30", -30, -1),
    ("overdue_60", -60, -31),
    ("overdue_90", -90, -61),
    ("overdue_120", -120, -91),
    ("overdue_more", None, -121),
]
UPCOMING_BUCKETS = [
    ("upcoming_30", 0, 30),
    ("upcoming_60", 31, 60),
    ("upcoming_90", 61, 90),
    ("upcoming_120", 91, 120),
    ("upcoming_more", 121, None),
]

OVERDUE_COLUMNS = [name for name, _, _ in OVERDUE_BUCKETS] + ["overdue_total"]
UPCOMING_COLUMNS = [name for name, _, _ in UPCOMING_BUCKETS] + ["upcoming_total"]
BALANCE_COLUMNS = ["balance", "unapplied_debit", "net_balance"]
REPORT_COLUMNS = REPORT_KEY + OVERDUE_COLUMNS + UPCOMING_COLUMNS + BALANCE_COLUMNS


def _in_range(days: Column, low, high) -> Column:
    """Bucket membership.  Open ends use strict bounds so fractional days
    between two buckets (e.g. -120.5) fall in no closed bucket, as in the
    source reports; ``overdue_more`` is ``days < -120`` and ``upcoming_more``
    is ``days > 120``."""
    if low is None:
        return days < F.lit(high + 1)
    if high is None:
        return days > F.lit(low - 1)
    return days.between(low, high)


def bucket_name(days: Column) -> Column:
    """Name of the bucket that holds ``days``; NULL where none does."""
    return F.coalesce(*[F.when(_in_range(days, lo, hi), F.lit(name)) for name, lo, hi in OVERDUE_BUCKETS + UPCOMING_BUCKETS])


def _bucket_sum(cond: Column) -> Column:
    """Sum of ``amount + paid`` over rows meeting ``cond``; NULL amounts add nothing."""
    value = F.col("amount") + F.col("paid")
    return F.sum(F.when(cond & value.isNotNull(), value).otherwise(F.lit(0))).cast(AMOUNT)


def overdue_measures() -> list[Column]:
    days = F.col("days")
    cols = [_bucket_sum(_in_range(days, lo, hi)).alias(name) for name, lo, hi in OVERDUE_BUCKETS]
    return cols + [_bucket_sum(days < 0).alias("overdue_total")]


def upcoming_measures() -> list[Column]:
    days = F.col("days")
    cols = [_bucket_sum(_in_range(days, lo, hi)).alias(name) for name, lo, hi in UPCOMING_BUCKETS]
    return cols + [_bucket_sum(days >= 0).alias("upcoming_total")]


def balance_measures() -> list[Column]:
    """Balance, unapplied debit and net balance.

    Each sum skips NULLs and is NULL when every value is NULL, so a group
    whose amounts are all NULL has a NULL balance even when it was paid.
    """
    amount, paid, debit = F.sum("amount"), F.sum("paid"), F.sum("debit")
    return [
        F.round(amount + paid, 2).cast(AMOUNT).alias("balance"),
        debit.cast(AMOUNT).alias("unapplied_debit"),
        F.round(amount + paid + debit, 2).cast(AMOUNT).alias("net_balance"),
    ]


def overdue_buckets(items: DataFrame, key: list[str] = REPORT_KEY) -> DataFrame:
    """Five overdue buckets and their total per label group."""
    return items.groupBy(*key).agg(*overdue_measures())


def upcoming_buckets(items: DataFrame, key: list[str] = REPORT_KEY) -> DataFrame:
    """Five not-yet-overdue buckets and their total per label group."""
    return items.groupBy(*key).agg(*upcoming_measures())


def document_balances(items: DataFrame, key: list[str] = REPORT_KEY) -> DataFrame:
    """Balance, unapplied debit and net balance per label group, settled ones included."""
    return items.groupBy(*key).agg(*balance_measures())


def aging_measures(items: DataFrame, key: list[str] = REPORT_KEY) -> DataFrame:
    """All fifteen measures per label group in a single aggregation."""
    return items.groupBy(*key).agg(*overdue_measures(), *upcoming_measures(), *balance_measures())


def drop_settled(df: DataFrame) -> DataFrame:
    """Drop groups whose rounded net balance is zero or NULL."""
    return df.where(F.col("net_balance") != 0)


def settled(df: DataFrame) -> DataFrame:
    """Only the groups ``drop_settled`` removes."""
    return df.where(F.col("net_balance").isNull() | (F.col("net_balance") == 0))
