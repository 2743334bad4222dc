"""Analyses built on the aging report, the ledger and the settlement rows.

Each function takes already-computed frames (report rows, ledger rows,
installment balances) so a caller can share one evaluation between several
analyses; all aggregation is partial (map-side) before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.dates import ts_lit
from payables.functions.money import AMOUNT, nz
from payables.functions.storage import WorkingTables
from payables.functions.windows import descending_rank, running_total

TOTALS = ["overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"]


def _sums(cols):
    return [F.sum(c).cast(AMOUNT).alias(c) for c in cols]


def supplier_aging_summary(report: DataFrame) -> DataFrame:
    """Per supplier: report rows and the sum of each total, signs kept."""
    return report.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).alias("documents"),
        *_sums(TOTALS),
    )


def aging_by_doc_type(report: DataFrame) -> DataFrame:
    """Per document-type label (compared as stored): rows and totals."""
    return report.groupBy("doc_type").agg(F.count(F.lit(1)).alias("documents"), *_sums(TOTALS))


def company_aging_totals(report_all: DataFrame) -> DataFrame:
    """Per company of the stacked report: suppliers, rows and totals in its own currency."""
    return report_all.groupBy("company_id").agg(
        F.countDistinct("supplier_id").alias("suppliers"),
        F.count(F.lit(1)).alias("documents"),
        *_sums(TOTALS),
    )


def aging_rollup(report: DataFrame) -> DataFrame:
    """Totals per (supplier, type), per supplier and overall, tagged by ``level``; the overall row is there without documents too."""
    measures = ["overdue_total", "upcoming_total", "net_balance"]
    rows = report.select("supplier_id", "doc_type", *measures, F.lit(1).alias("_document"))
    # A row that counts for nothing, so that an empty report has something to total.
    nothing = report.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[:-1]], F.lit(0).alias("_document")
    )
    rolled = rows.unionByName(nothing).rollup("supplier_id", "doc_type").agg(
        F.grouping_id().alias("_gid"), F.sum("_document").alias("documents"), *_sums(measures)
    )
    rolled = rolled.where((F.col("documents") > 0) | (F.col("_gid") == 3))
    level = (
        F.when(F.col("_gid") == 0, "supplier_doc_type").when(F.col("_gid") == 1, "supplier").otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "supplier_id",
        "doc_type",
        "documents",
        "overdue_total",
        "upcoming_total",
        "net_balance",
    )


def top_overdue_suppliers(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` suppliers with the most overdue money (ties by supplier id).

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge of
    at most ``n`` rows per task, so no task sees more than its own input.
    """
    top = summary.orderBy(F.col("overdue_total").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()).limit(n)
    order = Window.orderBy(F.col("overdue_total").desc_nulls_last(), F.col("supplier_id").asc_nulls_last())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "supplier_id", "supplier_name", "overdue_total"
    )


def supplier_overdue_rank(summary: DataFrame) -> DataFrame:
    """Every supplier's rank by overdue money and its cumulative share of the total.

    The summary is written once, as ranking looks at it several times.
    """
    summary = WorkingTables(summary.sparkSession, "overdue-rank").save(summary.select("supplier_id", "overdue_total"), "summary")
    ranked = descending_rank(summary, "overdue_total", "overdue_rank", "_cum")
    total = summary.agg(F.sum("overdue_total").alias("_total")).withColumn("_one", F.lit(1))
    out = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    share = F.when(F.col("_total") == 0, None).otherwise(F.col("_cum").cast("double") / F.col("_total").cast("double"))
    return out.select("supplier_id", "overdue_total", "overdue_rank", share.alias("cumulative_share"))


def balance_reconciliation(ledger: DataFrame, report: DataFrame) -> DataFrame:
    """One row reconciling report net balances with ledger charges minus payments.

    The three sums come from a union of partial rows and one global
    aggregate, so no join is needed.
    """
    zero = F.lit(0).cast(AMOUNT)
    charge = F.when(F.col("kind") == "C", F.col("amount"))
    payment = F.when(F.col("kind") == "A", nz(F.col("amount")))
    parts = ledger.select(charge.alias("c"), payment.alias("a"), zero.alias("n")).unionByName(
        report.select(zero.alias("c"), zero.alias("a"), F.col("net_balance").alias("n"))
    )
    sums = parts.agg(
        F.coalesce(F.sum("c"), zero).cast(AMOUNT).alias("ledger_charges"),
        F.coalesce(F.sum("a"), zero).cast(AMOUNT).alias("ledger_payments"),
        F.coalesce(F.sum("n"), zero).cast(AMOUNT).alias("report_net"),
    )
    return sums.withColumn(
        "difference", (F.col("report_net") - (F.col("ledger_charges") - F.col("ledger_payments"))).cast(AMOUNT)
    )


def stale_open_items(items: DataFrame, days: int = 365) -> DataFrame:
    """Installments overdue by more than ``days`` with a non-zero open amount."""
    open_ = (F.col("amount") + F.col("paid")).cast(AMOUNT)
    return (
        items.where(F.col("installment_id").isNotNull() & (F.col("days") < -days))
        .withColumn("open", open_)
        .where(F.col("open").isNotNull() & (F.col("open") != 0))
        .select("installment_id", "supplier_id", "document", "due_date", "days", "open")
    )


def cash_requirements_forecast(balances: DataFrame, as_of: dt.datetime, weeks: int = 13) -> DataFrame:
    """Open amounts falling due in each Monday-to-Sunday week after the cutoff.

    The first week starts on the first Monday after the cutoff day.

    Every week appears, even with nothing due.  The week calendar is a
    ``weeks``-row frame joined to the per-week aggregate.
    """
    first = as_of.date() + dt.timedelta(days=7 - as_of.weekday())
    start = dt.datetime.combine(first, dt.time())
    end = start + dt.timedelta(days=7 * weeks)
    spark = balances.sparkSession
    calendar = spark.range(weeks).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("week_start"))
    due = balances.where((F.col("due_date") >= ts_lit(start)) & (F.col("due_date") < ts_lit(end)))
    per_week = due.groupBy(F.date_trunc("week", F.col("due_date")).cast("date").alias("week_start")).agg(
        F.count(F.when(F.col("open").isNotNull() & (F.col("open") != 0), F.lit(1))).alias("installments"),
        F.sum("open").cast(AMOUNT).alias("due_open"),
    )
    return calendar.join(F.broadcast(per_week), "week_start", "left").select(
        "week_start",
        F.coalesce("installments", F.lit(0)).cast("bigint").alias("installments"),
        F.coalesce("due_open", F.lit(0)).cast(AMOUNT).alias("due_open"),
    )


def fx_exposure(balances: DataFrame) -> DataFrame:
    """Open amounts per document currency, exchange-difference rows included."""
    return (
        balances.where(F.col("open").isNotNull())
        .groupBy("currency_id")
        .agg(F.count(F.lit(1)).alias("installments"), F.sum("open").cast(AMOUNT).alias("open_local"))
    )


def overpaid_installments(balances: DataFrame) -> DataFrame:
    """Installments whose payments exceed their value."""
    paid_total = (-F.col("paid")).cast(AMOUNT)
    return (
        balances.where(F.col("value").isNotNull() & (paid_total > F.col("value")))
        .select(
            "installment_id",
            F.col("document_id").alias("charge_id"),
            "value",
            paid_total.alias("paid_total"),
            (paid_total - F.col("value")).cast(AMOUNT).alias("excess"),
        )
    )


def advances_by_supplier(unassigned: DataFrame) -> DataFrame:
    """Per supplier: advance documents, lines, amount and the oldest date."""
    return unassigned.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("lines").alias("lines"),
        (-F.sum("debit")).cast(AMOUNT).alias("amount"),
        F.min("effective_date").alias("oldest_date"),
    )


def supplier_running_balance(ledger: DataFrame) -> DataFrame:
    """Each ledger movement with the supplier's running balance after it.

    Order per supplier: date, charges before payments, document, then
    installment with NULLs last; rows tied on all of these share a value.
    """
    signed = F.when(F.col("kind") == "C", nz(F.col("amount"))).otherwise(-nz(F.col("amount"))).cast(AMOUNT)
    rows = ledger.select(
        "supplier_id", "kind", "document_id", "installment_id", "effective_date", signed.alias("signed")
    )
    order = [
        F.col("effective_date").asc_nulls_first(),
        F.col("kind").desc(),
        F.col("document_id").asc_nulls_first(),
        F.col("installment_id").asc_nulls_last(),
    ]
    return running_total(rows, ["supplier_id"], order, "signed", "running_balance", F.trunc("effective_date", "month"))


def installment_running_balance(ledger: DataFrame) -> DataFrame:
    """Each payment of an in-scope installment with the amount still open after it."""
    charges = ledger.where(F.col("kind") == "C").select("installment_id", F.col("amount").alias("charge_amount"))
    payments = ledger.where((F.col("kind") == "A") & F.col("installment_id").isNotNull()).select(
        "installment_id", "document_id", "effective_date", "amount"
    )
    rows = payments.join(charges, "installment_id")
    order = Window.partitionBy("installment_id").orderBy(
        F.col("effective_date").asc_nulls_first(), F.col("document_id").asc_nulls_first()
    )
    paid_so_far = F.sum(nz(F.col("amount"))).over(order)
    return rows.select(
        "installment_id",
        "document_id",
        "effective_date",
        "amount",
        (F.col("charge_amount") - paid_so_far).cast(AMOUNT).alias("remaining"),
    )
