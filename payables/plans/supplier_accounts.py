"""Work with single suppliers: statements of account, payment proposals, revaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import month_start, ts_lit
from payables.functions.money import AMOUNT, cents, nz
from payables.functions.windows import running_total
from payables.operators.context import company_context
from payables.operators.movements import charge_movements, payment_movements
from payables.params import Currency, Params
from payables.plans.entity_groups import supplier_entity_groups
from payables.plans.reports import aging_report_all_companies
from payables.sources.tables import Tables

#: Digits that an amount may have for its product with a rate to stay exact.
EXACT_AMOUNT = "decimal(27,2)"


def supplier_statement(ledger: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Opening balance, documents from ``start`` to ``end`` and closing balance of every supplier.

    ``ledger`` holds the movements up to ``end``.  Charges raise the balance and
    payments lower it; each document has one row with the balance after it.
    """
    amount = nz(F.col("amount"))
    in_period = F.col("effective_date") >= ts_lit(start)
    # Everything before the period folds into one row per supplier, which leads its documents.
    lines = (
        ledger.select(
            "supplier_id",
            "supplier_name",
            *[F.when(in_period, F.col(c)).alias(c) for c in ("kind", "document_id", "doc_type_name", "document", "effective_date")],
            F.when(F.col("kind") == "C", amount).otherwise(-amount).alias("signed"),
        )
        .groupBy("supplier_id", "supplier_name", "kind", "document_id", "doc_type_name", "document", "effective_date")
        .agg(F.sum("signed").cast(AMOUNT).alias("amount"))
    )
    order = [F.col("effective_date").asc_nulls_first(), F.col("kind").desc(), F.col("document_id")]
    movements = running_total(lines, ["supplier_id"], order, "amount", "balance", month_start(F.col("effective_date")))
    movements = movements.where(F.col("document_id").isNotNull()).withColumn("line_type", F.lit("movement"))

    def edge(name: str, day: dt.datetime, balance: str) -> F.Column:
        return F.struct(F.lit(name).alias("line_type"), ts_lit(day).alias("effective_date"), F.col(balance).alias("balance"))

    totals = lines.groupBy("supplier_id", "supplier_name").agg(
        F.sum(F.when(F.col("document_id").isNull(), F.col("amount")).otherwise(F.lit(0))).cast(AMOUNT).alias("before"),
        F.sum("amount").cast(AMOUNT).alias("after"),
    )
    edges = totals.select(
        "supplier_id", "supplier_name", F.inline(F.array(edge("opening", start, "before"), edge("closing", end, "after")))
    )
    return edges.unionByName(movements, allowMissingColumns=True).select(
        "supplier_id",
        "supplier_name",
        "line_type",
        "kind",
        "document_id",
        "doc_type_name",
        "document",
        "effective_date",
        "amount",
        "balance",
    )


def due_installments(balances: DataFrame, pay_on: dt.date) -> DataFrame:
    """Installments with an open amount that fall due by the end of ``pay_on``, overdue ones included."""
    return balances.where((F.col("open") > 0) & (F.col("due_date").cast("date") <= F.lit(pay_on))).select(
        "supplier_id", "currency_id", "document_id", "document", "installment_id", "due_date", "open"
    )


def payment_run_proposal(due: DataFrame, unassigned: DataFrame) -> DataFrame:
    """What to pay each supplier per document currency, after its unassigned advances in that currency.

    ``due`` comes from :func:`due_installments`.  A missing currency is a group
    of its own, for installments and advances alike.
    """
    proposed = due.groupBy("supplier_id", "currency_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.min("due_date").alias("earliest_due"),
        F.sum("open").cast(AMOUNT).alias("due_total"),
    )
    advances = unassigned.groupBy(F.col("supplier_id").alias("_supplier"), F.col("currency_id").alias("_currency")).agg(
        (-F.sum("debit")).alias("_paid_ahead")
    )
    same = (F.col("supplier_id") == F.col("_supplier")) & F.col("currency_id").eqNullSafe(F.col("_currency"))
    available = F.greatest(nz(F.col("_paid_ahead")), F.lit(0)).cast(AMOUNT)
    return (
        proposed.join(advances, same, "left")
        .withColumn("advances", available)
        .withColumn("advances_used", F.least("due_total", "advances"))
        .withColumn("to_pay", (F.col("due_total") - F.col("advances_used")).cast(AMOUNT))
        .drop("_supplier", "_currency", "_paid_ahead")
    )


def closing_rates(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per company, the exchange rate of its latest charge up to ``as_of`` that has one."""
    known = t.charges.where((F.col("doc_date") <= ts_lit(as_of)) & F.col("exchange_rate").isNotNull())
    return known.groupBy("company_id").agg(F.max_by("exchange_rate", F.struct("doc_date", "charge_id")).alias("closing_rate"))


def fx_revaluation(t: Tables, p: Params, fx_difference_type: int) -> DataFrame:
    """Open installments in other currencies, valued at the closing rate.

    ``difference`` is the exchange difference still to be booked, positive when
    more is owed than the books show.  Documents of ``fx_difference_type`` record
    such differences themselves and are left out, as are settled installments.
    """
    currencies = company_context(t, p.company_id).select("company_id", "local_currency_id")
    charges = charge_movements(t, p).where(F.col("doc_type_id") != fx_difference_type).join(F.broadcast(currencies), "company_id")
    charges = charges.where(~F.coalesce(F.col("currency_id") == F.col("local_currency_id"), F.lit(False)))
    paid = (
        payment_movements(t, p)
        .where(F.col("installment_id").isNotNull())
        .groupBy("company_id", "installment_id")
        .agg(F.sum("amount_local").alias("paid_local"), F.sum("amount_foreign").alias("paid_foreign"))
    )
    rates = closing_rates(t, p.as_of).where(F.col("company_id") == p.company_id)
    rows = charges.join(paid, ["company_id", "installment_id"], "left").join(F.broadcast(rates), "company_id", "left")
    rows = rows.select(
        "installment_id",
        "supplier_id",
        "currency_id",
        (F.col("amount_local") - nz(F.col("paid_local"))).cast(AMOUNT).alias("open_local"),
        (F.col("amount_foreign") - nz(F.col("paid_foreign"))).cast(AMOUNT).alias("open_foreign"),
        "closing_rate",
    )
    settled = (F.col("open_local") == 0) & (F.col("open_foreign") == 0)
    return (
        rows.where(~F.coalesce(settled, F.lit(False)))
        .withColumn("revalued", cents(F.col("open_foreign").cast(EXACT_AMOUNT) * F.col("closing_rate")))
        .withColumn("difference", (F.col("revalued") - F.col("open_local")).cast(AMOUNT))
    )


def creditor_exposure(t: Tables, p: Params) -> DataFrame:
    """What all companies owe each creditor, per foreign currency of the reporting companies.

    Suppliers that belong together are one creditor, known by the smallest of
    their ids.  Amounts in different currencies are never added up.
    """
    report = aging_report_all_companies(t, p.with_(currency=Currency.FOREIGN))
    currencies = F.broadcast(t.companies.select("company_id", F.col("foreign_currency_id").alias("currency_id")))
    groups = supplier_entity_groups(t).select("supplier_id", "group_id")
    rows = report.join(currencies, "company_id").join(groups, "supplier_id", "left")
    amounts = ["overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"]
    return rows.groupBy(F.coalesce("group_id", "supplier_id").alias("creditor_id"), "currency_id").agg(
        F.countDistinct("company_id").alias("companies"),
        F.countDistinct("supplier_id").alias("suppliers"),
        *[F.sum(c).cast(AMOUNT).alias(c) for c in amounts],
    )
