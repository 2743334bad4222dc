"""Data-quality and control checks over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import ts_lit
from payables.functions.money import AMOUNT, nz
from payables.operators.movements import valid_payments
from payables.sources.tables import Tables


def installment_schedule_check(t: Tables) -> DataFrame:
    """Charges with repeated or missing installment numbers, or missing amounts.

    Installments are counted per charge and number, then per charge, and only
    the broken schedules are looked up among the charges: no join has more
    than one row of a charge, however many installments it has.
    """
    per_number = t.installments.where(F.col("charge_id").isNotNull()).groupBy("charge_id", "installment_no").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count(F.when(F.col("principal").isNull() | F.col("vat").isNull(), F.lit(1))).alias("missing"),
    )
    per_charge = per_number.groupBy("charge_id").agg(
        F.sum("uses").alias("installments"),
        F.max("installment_no").alias("max_no"),
        F.count(F.when(F.col("installment_no").isNotNull() & (F.col("uses") > 1), F.lit(1))).alias("repeated_numbers"),
        F.count(F.when(F.col("installment_no") >= 1, F.lit(1))).alias("_used"),
        F.sum("missing").alias("missing_amounts"),
    )
    gaps = F.greatest(F.coalesce(F.col("max_no"), F.lit(0)) - F.col("_used"), F.lit(0))
    out = per_charge.select(
        "charge_id",
        F.col("installments").cast("bigint"),
        F.col("max_no").cast("int"),
        F.col("repeated_numbers").cast("bigint"),
        gaps.cast("bigint").alias("gaps"),
        F.col("missing_amounts").cast("bigint"),
    )
    broken = out.where((F.col("repeated_numbers") > 0) | (F.col("gaps") > 0) | (F.col("missing_amounts") > 0))
    return broken.join(t.charges.select("charge_id"), "charge_id", "left_semi")


def series_key(series) -> F.Column:
    """Series with surrounding white space removed and letters upper-cased; NULL as ''."""
    trimmed = F.regexp_replace(F.coalesce(series, F.lit("")), r"^\s+|\s+$", "")
    return F.upper(trimmed)


def repeated_invoice_detection(t: Tables) -> DataFrame:
    """Charges sharing company, supplier, normalised series and number."""
    rows = t.charges.where(F.col("number").isNotNull() & F.col("supplier_id").isNotNull()).select(
        "charge_id", "company_id", "supplier_id", series_key(F.col("series")).alias("series_key"), "number"
    )
    groups = rows.groupBy("company_id", "supplier_id", "series_key", "number").agg(
        F.count(F.lit(1)).alias("charges"), F.array_sort(F.collect_list("charge_id")).alias("charge_ids")
    )
    return groups.where(F.col("charges") >= 2)


def repeated_payment_detection(t: Tables) -> DataFrame:
    """Valid payments to one supplier on one day for the same total."""
    totals = t.payment_lines.groupBy("payment_id").agg(F.sum(nz(F.col("paid_local"))).cast(AMOUNT).alias("total"))
    rows = valid_payments(t.payments).join(totals, "payment_id").select(
        "payment_id", "company_id", "supplier_id", "currency_id", F.col("doc_date").cast("date").alias("pay_day"), "total"
    )
    groups = rows.groupBy("company_id", "supplier_id", "currency_id", "pay_day", "total").agg(
        F.count(F.lit(1)).alias("payments"), F.array_sort(F.collect_list("payment_id")).alias("payment_ids")
    )
    return groups.where(F.col("payments") >= 2)


def unposted_documents(t: Tables, company_id: int, as_of: dt.datetime) -> DataFrame:
    """Documents dated up to the cutoff without a usable journal of the company by then."""
    cut = ts_lit(as_of)
    cols = ["doc_date", "journal_id"]
    charges = t.charges.where((F.col("company_id") == company_id) & (F.col("doc_date") <= cut)).select(
        F.lit("C").alias("kind"), F.col("charge_id").alias("document_id"), *cols
    )
    payments = t.payments.where((F.col("company_id") == company_id) & (F.col("doc_date") <= cut)).select(
        F.lit("A").alias("kind"), F.col("payment_id").alias("document_id"), *cols
    )
    journals = t.journals.select(
        "journal_id", F.col("company_id").alias("j_company"), "journal_date", F.lit(True).alias("_found")
    )
    docs = charges.unionByName(payments).join(journals, "journal_id", "left")
    reason = (
        F.when(F.col("journal_id").isNull(), "no_journal")
        .when(F.col("_found").isNull(), "missing_journal")
        .when(~F.coalesce(F.col("j_company") == company_id, F.lit(False)), "other_company")
        .when(F.col("journal_date").isNull(), "journal_date_missing")
        .when(F.col("journal_date") > cut, "journal_after_cutoff")
    )
    return docs.select("kind", "document_id", "doc_date", "journal_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def voided_payment_audit(t: Tables) -> DataFrame:
    """Payments with lines that do not count: voided, unapplied or unknown status."""
    lines = t.payment_lines.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(nz(F.col("paid_local"))).cast(AMOUNT).alias("paid_local")
    )
    valid = (F.col("applied") == 1) & (F.col("voided") == 0)
    status = (
        F.when(F.col("voided") == 1, "voided").when(F.col("applied") == 0, "unapplied").otherwise("unknown")
    )
    return (
        t.payments.where(~F.coalesce(valid, F.lit(False)))
        .join(lines, "payment_id")
        .select("payment_id", "company_id", "supplier_id", status.alias("status"), "lines", "paid_local")
    )


def cross_supplier_payments(lines: DataFrame) -> DataFrame:
    """Matched lines paying an installment of another supplier."""
    return lines.where(F.col("pay_supplier_id") != F.col("chg_supplier_id")).select(
        "line_id",
        "payment_id",
        "installment_id",
        F.col("pay_supplier_id").alias("payment_supplier_id"),
        F.col("chg_supplier_id").alias("charge_supplier_id"),
        F.col("paid_local").cast(AMOUNT),
    )


def currency_mismatch_payments(lines: DataFrame) -> DataFrame:
    """Matched lines whose payment currency differs from the charge currency."""
    return lines.where(F.col("pay_currency_id") != F.col("chg_currency_id")).select(
        "line_id",
        F.col("pay_currency_id").alias("payment_currency_id"),
        F.col("chg_currency_id").alias("charge_currency_id"),
        F.col("paid_local").cast(AMOUNT),
        F.col("paid_foreign").cast(AMOUNT),
    )
