"""Charge and payment movements: filters, labels and amounts.

``charge_movements`` gives one valued row per installment of every in-scope
charge; ``payment_movements`` gives one row per line of every in-scope valid
payment.  Together they are the ledger.  Both keep ``company_id`` so that
several companies can be processed in one job, each in its own context.

Join plan: headers are filtered first (company, cutoff and id lists are
plain column predicates that reach the Parquet scan), then joined to the
broadcast company context and document types, to the supplier names
(broadcast by Spark only when its measured size allows), and last to their
lines.  Journals are joined only when a journal date is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import ts_lit
from payables.functions.money import AMOUNT, cents, converted, gate, local_factor
from payables.functions.text import doc_type_label, document_label
from payables.operators.context import company_context, journals_as_of, scope_predicate, supplier_names
from payables.params import Currency, DateBasis, IdFilter, Params
from payables.sources.tables import Tables

LEDGER_COLUMNS = [
    "document_id",
    "supplier_id",
    "supplier_name",
    "doc_type_id",
    "doc_type_name",
    "warehouse_receipt",
    "document",
    "currency_id",
    "effective_date",
    "due_date",
    "kind",
    "installment_id",
    "installment_no",
    "amount",
]


# ---------------------------------------------------------------- filters


def doc_type_filter(df: DataFrame, id_filter: IdFilter, column: str = "doc_type_id") -> DataFrame:
    """Keep rows whose document type passes the id-list filter."""
    return df if id_filter.is_everything else df.where(id_filter.predicate(column))


def supplier_filter(df: DataFrame, id_filter: IdFilter, column: str = "supplier_id") -> DataFrame:
    """Keep rows whose supplier passes the id-list filter."""
    return df if id_filter.is_everything else df.where(id_filter.predicate(column))


def cutoff_predicate(basis: DateBasis, as_of: dt.datetime) -> Column:
    """Whether a document falls on or before the cutoff under a date basis.

    Document and journal dates compare with their time of day (15:00 on the
    cutoff day is out); the operation date compares by calendar date (an
    entry at 15:00 on the cutoff day is in).  The journal basis expects a
    ``journal_date`` column already limited to the consulted journals.
    """
    if basis == DateBasis.DOCUMENT:
        return F.col("doc_date") <= ts_lit(as_of)
    if basis == DateBasis.OPERATION:
        return F.col("created_at").cast("date") <= F.lit(as_of.date())
    return F.col("journal_date") <= ts_lit(as_of)


def effective_date(basis: DateBasis) -> Column:
    """The date a report shows for a document under a date basis."""
    return F.col({DateBasis.DOCUMENT: "doc_date", DateBasis.OPERATION: "created_at", DateBasis.JOURNAL: "journal_date"}[basis])


def valid_payments(payments: DataFrame) -> DataFrame:
    """Payments that count now: applied and not voided (a NULL flag fails)."""
    return payments.where((F.col("applied") == 1) & (F.col("voided") == 0))


# ---------------------------------------------------------------- labels


def document_labels(df: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Join the document type and add the printable labels.

    Adds ``doc_type_name``, ``document`` (series then number, ``0`` for a
    missing number) and ``doc_type`` (``<id>-<name>``).  Rows whose type is
    unknown are dropped.  Document types are a fixed-size table: broadcast.
    """
    return (
        df.join(F.broadcast(doc_types), "doc_type_id")
        .withColumn("document", document_label(F.col("series"), F.col("number")))
        .withColumn("doc_type", doc_type_label(F.col("doc_type_id"), F.col("doc_type_name")))
    )


# ---------------------------------------------------------------- amounts


def charge_amounts(df: DataFrame) -> DataFrame:
    """Add ``amount_local`` and ``amount_foreign`` of each installment.

    ``gross = principal + vat`` is converted once and rounded to cents: the
    local factor is 1 in the company's local currency and
    ``exchange_rate x foreign_rate`` otherwise; the foreign factor is always
    ``foreign_rate``.  Expects ``local_currency_id`` from the context.
    """
    gross = F.col("principal") + F.col("vat")
    factor = local_factor(F.col("currency_id"), F.col("local_currency_id"), F.col("exchange_rate"), F.col("foreign_rate"))
    return df.withColumn("amount_local", converted(gross, factor)).withColumn(
        "amount_foreign", converted(gross, F.col("foreign_rate"))
    )


def fx_difference_gate(df: DataFrame) -> DataFrame:
    """Zero exchange-difference charges that are not in the reporting currency.

    For charges of the company's exchange-difference type, the local amount
    counts only in the local currency and the foreign amount only in the
    foreign currency; a NULL currency counts in neither.  The row stays, so
    it can still absorb payments.  Apply after rounding: the result is the
    same and the decimal scale stays exact.
    """
    is_fx = F.col("doc_type_id") == F.col("fx_doc_type_id")
    return df.withColumn(
        "amount_local", gate(F.col("amount_local"), is_fx, F.col("currency_id") == F.col("local_currency_id"))
    ).withColumn(
        "amount_foreign", gate(F.col("amount_foreign"), is_fx, F.col("currency_id") == F.col("foreign_currency_id"))
    )


def payment_amounts(df: DataFrame) -> DataFrame:
    """Name the stored local and foreign paid amounts; payments are not converted."""
    return df.withColumn("amount_local", F.col("paid_local").cast(AMOUNT)).withColumn(
        "amount_foreign", F.col("paid_foreign").cast(AMOUNT)
    )


def _reporting_amount(currency: Currency) -> Column:
    return F.col("amount_local" if currency == Currency.LOCAL else "amount_foreign")


# ---------------------------------------------------------------- headers


def _context(t: Tables, p: Params, companies: DataFrame | None) -> DataFrame:
    ctx = companies if companies is not None else company_context(t, p.company_id)
    return ctx.select(
        "company_id",
        "local_currency_id",
        "foreign_currency_id",
        F.col("country_id").alias("company_country_id"),
        "fx_doc_type_id",
    )


def _headers(
    headers: DataFrame,
    t: Tables,
    p: Params,
    companies: DataFrame | None,
) -> DataFrame:
    """Filter document headers and attach context, type labels, supplier and journal."""
    if companies is None:
        headers = headers.where(F.col("company_id") == F.lit(p.company_id))
    if p.date_basis != DateBasis.JOURNAL:
        headers = headers.where(cutoff_predicate(p.date_basis, p.as_of))
    headers = doc_type_filter(headers, p.doc_types)
    headers = supplier_filter(headers, p.suppliers)

    headers = headers.join(F.broadcast(_context(t, p, companies)), "company_id")
    headers = document_labels(headers, t.doc_types)
    names = supplier_names(t, p.name_style).withColumnRenamed("country_id", "supplier_country_id")
    headers = headers.join(names, "supplier_id").where(scope_predicate(p.scope))

    if p.needs_journals:
        if companies is None or p.journal_company_id is not None:
            journals = journals_as_of(t, p, p.journals_company).select("journal_id", "journal_date")
            headers = headers.join(journals, "journal_id", "left")
        else:
            journals = journals_as_of(t, p, None)
            headers = headers.join(journals, ["journal_id", "company_id"], "left")
        if p.date_basis == DateBasis.JOURNAL:
            headers = headers.where(cutoff_predicate(DateBasis.JOURNAL, p.as_of))
    return headers.withColumn("effective_date", effective_date(p.shown))


# ---------------------------------------------------------------- movements


def charge_movements(t: Tables, p: Params, companies: DataFrame | None = None) -> DataFrame:
    """One valued, labelled row per installment of each in-scope charge.

    Every due date counts, past or future.  ``amount`` is in the reporting
    currency, rounded to cents, zero for exchange-difference charges in the
    other currency, and NULL when principal, VAT or a needed rate is NULL.
    """
    charges = _headers(t.charges, t, p, companies)
    rows = charges.join(t.installments, "charge_id")
    rows = fx_difference_gate(charge_amounts(rows))
    return rows.select(
        "company_id",
        F.col("charge_id").alias("document_id"),
        "supplier_id",
        "supplier_name",
        "doc_type_id",
        "doc_type_name",
        "doc_type",
        "warehouse_receipt",
        "document",
        "currency_id",
        "effective_date",
        "due_date",
        F.lit("C").alias("kind"),
        "installment_id",
        "installment_no",
        _reporting_amount(p.currency).alias("amount"),
        "amount_local",
        "amount_foreign",
        "created_at",
    )


def payment_movements(t: Tables, p: Params, companies: DataFrame | None = None) -> DataFrame:
    """One labelled row per line of each in-scope valid payment.

    ``installment_id`` is the line's own (NULL for advances) and may name an
    installment of another supplier, currency or period; ``amount`` is the
    stored paid amount in the reporting currency.
    """
    payments = _headers(valid_payments(t.payments), t, p, companies)
    rows = payment_amounts(payments.join(t.payment_lines, "payment_id"))
    return rows.select(
        "company_id",
        F.col("payment_id").alias("document_id"),
        "line_id",
        "supplier_id",
        "supplier_name",
        "doc_type_id",
        "doc_type_name",
        "doc_type",
        F.lit(None).cast("string").alias("warehouse_receipt"),
        "document",
        "currency_id",
        "effective_date",
        F.lit(None).cast("timestamp_ntz").alias("due_date"),
        F.lit("A").alias("kind"),
        "installment_id",
        F.lit(None).cast("int").alias("installment_no"),
        _reporting_amount(p.currency).alias("amount"),
        "amount_local",
        "amount_foreign",
        "created_at",
    )


def amount_context(t: Tables, company_id: int | None = None) -> DataFrame:
    """Currencies and exchange-difference type per company, without the country.

    Valuing a charge needs only the company's currencies and configured
    exchange-difference type (0 when it has none), so this skips the city
    and department lookups that the full reporting context requires.
    """
    companies = t.companies
    if company_id is not None:
        companies = companies.where(F.col("company_id") == F.lit(company_id))
    return companies.join(F.broadcast(t.ap_config), "company_id", "left").select(
        "company_id",
        "local_currency_id",
        "foreign_currency_id",
        F.coalesce("fx_doc_type_id", F.lit(0).cast("bigint")).alias("fx_doc_type_id"),
    )


def valued_installments(t: Tables, company_id: int | None = None, gated: bool = True) -> DataFrame:
    """Every installment of a company's charges (any date), valued both ways.

    Returns the charge columns with ``amount_local`` and ``amount_foreign``;
    with ``gated`` the exchange-difference gate is applied.
    """
    charges = t.charges
    if company_id is not None:
        charges = charges.where(F.col("company_id") == F.lit(company_id))
    rows = charges.join(F.broadcast(amount_context(t, company_id)), "company_id").join(t.installments, "charge_id")
    rows = charge_amounts(rows)
    return fx_difference_gate(rows) if gated else rows
