"""Settlement: net payments against installments and collect unapplied debits.

Payments match installments on ``installment_id`` alone (within a company),
whatever the supplier or currency.  Payments are summed per installment
before the join, so the join never fans out.  Lines that name no installment
(advances) and lines whose installment is not among the in-scope charges
become debits of their own payment document.  Advances all share the NULL
key, so they are split off before any join on ``installment_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import days_between, ts_lit
from payables.functions.money import AMOUNT, nz

# Columns that identify a document in the settlement rows.
DOCUMENT_COLUMNS = [
    "company_id",
    "supplier_id",
    "supplier_name",
    "document_id",
    "document",
    "effective_date",
    "currency_id",
    "warehouse_receipt",
    "doc_type_id",
    "doc_type_name",
    "doc_type",
]

OPEN_ITEM_COLUMNS = DOCUMENT_COLUMNS + ["due_date", "days", "installment_id", "amount", "paid", "debit"]

_MATCH_KEY = ["company_id", "installment_id"]


def paid_per_installment(payments: DataFrame) -> DataFrame:
    """Total paid per named installment, NULL amounts as 0 (combined map-side)."""
    return (
        payments.where(F.col("installment_id").isNotNull())
        .groupBy(*_MATCH_KEY)
        .agg(F.sum(nz(F.col("amount"))).cast(AMOUNT).alias("paid_total"), F.count(F.lit(1)).alias("paid_lines"))
    )


def installment_balances(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Each installment with ``value`` and the negated total ``paid`` (0 if unpaid)."""
    paid = paid_per_installment(payments)
    return (
        charges.join(paid, _MATCH_KEY, "left")
        .withColumn("value", F.col("amount"))
        .withColumn("paid", (-F.coalesce(F.col("paid_total"), F.lit(0))).cast(AMOUNT))
        .withColumn("paid_lines", F.coalesce(F.col("paid_lines"), F.lit(0)))
        .withColumn("open", (F.col("value") + F.col("paid")).cast(AMOUNT))
    )


def days_to_due(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add signed, possibly fractional ``days`` from the cutoff to ``due_date``."""
    return df.withColumn("days", days_between(ts_lit(as_of), F.col("due_date")))


def _debits(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DOCUMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"),
        (-F.sum(nz(F.col("amount")))).cast(AMOUNT).alias("debit"),
    )


def orphan_debits(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment document, lines naming an installment outside the in-scope charges."""
    named = payments.where(F.col("installment_id").isNotNull())
    orphans = named.join(charges.select(*_MATCH_KEY), _MATCH_KEY, "left_anti")
    return _debits(orphans)


def unassigned_debits(payments: DataFrame) -> DataFrame:
    """Per payment document, advance lines that name no installment."""
    return _debits(payments.where(F.col("installment_id").isNull()))


def open_items(charges: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows the aging report buckets.

    Installment rows carry ``amount`` (value), ``paid`` and ``days`` with
    ``debit`` 0; debit rows carry ``debit`` with ``amount`` and ``paid`` 0
    and no due date, days or installment.
    """
    zero = F.lit(0).cast(AMOUNT)
    installments = days_to_due(installment_balances(charges, payments), as_of).select(
        *DOCUMENT_COLUMNS,
        "due_date",
        "days",
        "installment_id",
        F.col("value").alias("amount"),
        "paid",
        zero.alias("debit"),
    )

    def as_items(debits: DataFrame) -> DataFrame:
        return debits.select(
            *DOCUMENT_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("due_date"),
            F.lit(None).cast("double").alias("days"),
            F.lit(None).cast("bigint").alias("installment_id"),
            zero.alias("amount"),
            zero.alias("paid"),
            "debit",
        )

    return installments.unionByName(as_items(orphan_debits(charges, payments))).unionByName(
        as_items(unassigned_debits(payments))
    )
