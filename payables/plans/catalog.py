"""Runnable jobs: each reads a data location and returns one result DataFrame.

Every function takes ``(spark, location)``, loads the twelve source tables
under ``location`` and evaluates one query with the standard parameters of
its purpose (company 100 at the 2024-06-30 cutoff unless it says otherwise).
Results are lazy; the caller collects or writes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payables.functions.storage import WorkingTables
from payables.operators import aging, context, ledger, movements, settlement
from payables.params import Currency, DateBasis, IdFilter, Params, Scope
from payables.plans import (
    allocation,
    amount_shifts,
    analysis,
    approximate,
    audits,
    debit_matches,
    entity_groups,
    invoice_checks,
    models,
    month_end_changes,
    payment_behaviour,
    payment_patterns,
    reports,
    snapshots,
    supplier_accounts,
)
from payables.session import scratch_path
from payables.sources import ingest
from payables.streaming import jobs as streaming_jobs
from payables.sources.tables import load_tables

BASE = Params()


# ------------------------------------------------------------ context


def company_context(spark: SparkSession, location: str) -> DataFrame:
    return context.company_context(load_tables(spark, location))


def journals_as_of(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return context.journals_as_of(t, BASE, BASE.company_id).select("journal_id", "journal_date")


def supplier_names(spark: SparkSession, location: str) -> DataFrame:
    return context.supplier_names(load_tables(spark, location)).select("supplier_id", "supplier_name")


def supplier_scope(spark: SparkSession, location: str) -> DataFrame:
    return context.supplier_scope(load_tables(spark, location), BASE.company_id)


# ------------------------------------------------------------ ledger


def ap_ledger(spark: SparkSession, location: str) -> DataFrame:
    return ledger.ledger(load_tables(spark, location), BASE)


def ap_ledger_ordered(spark: SparkSession, location: str) -> DataFrame:
    return ledger.ordered_ledger(ap_ledger(spark, location))


def ledger_sql_view(spark: SparkSession, location: str) -> DataFrame:
    view = ledger.ledger_view(spark, load_tables(spark, location), BASE, "ap_ledger_view")
    return ledger.ledger_charges_sql(spark, view)


# ------------------------------------------------------------ reports


def aging_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE)


def aging_report_ordered(spark: SparkSession, location: str) -> DataFrame:
    return reports.ordered_report(aging_report(spark, location))


def aging_report_by_currency(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report_by_currency(load_tables(spark, location), BASE)


def aging_report_posted(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report_posted(load_tables(spark, location), BASE, journal_company_id=100)


def aging_report_foreign_currency(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE.with_(currency=Currency.FOREIGN))


def aging_report_operation_basis(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE.with_(date_basis=DateBasis.OPERATION))


def aging_report_journal_basis(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE.with_(date_basis=DateBasis.JOURNAL))


def aging_report_local_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE.with_(scope=Scope.LOCAL))


def aging_report_foreign_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report(load_tables(spark, location), BASE.with_(scope=Scope.FOREIGN))


def aging_report_supplier_list(spark: SparkSession, location: str) -> DataFrame:
    p = BASE.with_(suppliers=IdFilter.from_csv(",101,120,", 1))
    return reports.aging_report(load_tables(spark, location), p)


def aging_report_doc_type_list(spark: SparkSession, location: str) -> DataFrame:
    p = BASE.with_(doc_types=IdFilter.from_csv(",1,", 0))
    return reports.aging_report(load_tables(spark, location), p)


def aging_report_all_companies(spark: SparkSession, location: str) -> DataFrame:
    return reports.aging_report_all_companies(load_tables(spark, location), BASE)


# ------------------------------------------------------------ filters and labels


def doc_type_filter(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    include = IdFilter.from_csv(",6,1,", 1)
    exclude = IdFilter.from_csv(",6,1,", 0)
    empty = IdFilter.from_csv("", 1)
    return t.doc_types.select(
        "doc_type_id",
        include.predicate("doc_type_id").alias("kept_include"),
        exclude.predicate("doc_type_id").alias("kept_exclude"),
        empty.predicate("doc_type_id").alias("kept_empty"),
    )


def supplier_filter(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    include = IdFilter.from_csv(",101,120,", 1)
    exclude = IdFilter.from_csv(",101,120,", 0)
    null_flag = IdFilter.from_csv(",101,120,", None)
    return t.suppliers.select("supplier_id").distinct().select(
        "supplier_id",
        include.predicate("supplier_id").alias("kept_include"),
        exclude.predicate("supplier_id").alias("kept_exclude"),
        null_flag.predicate("supplier_id").alias("kept_null_flag"),
    )


def _documents_with_journal(t, p: Params, company_id: int) -> DataFrame:
    """Company charges and payments (any status) with the date of their usable journal."""
    journals = context.journals_as_of(t, p, company_id).select("journal_id", "journal_date")
    cols = ["document_id", "doc_date", "created_at", "journal_id"]
    charges = t.charges.where(F.col("company_id") == company_id).select(
        F.lit("C").alias("kind"), F.col("charge_id").alias("document_id"), *cols[1:]
    )
    payments = t.payments.where(F.col("company_id") == company_id).select(
        F.lit("A").alias("kind"), F.col("payment_id").alias("document_id"), *cols[1:]
    )
    return charges.unionByName(payments).join(journals, "journal_id", "left")


def cutoff_filter(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    docs = _documents_with_journal(t, BASE, BASE.company_id)

    def flag(test):
        return F.coalesce(test, F.lit(False))

    return docs.select(
        "kind",
        "document_id",
        flag(movements.cutoff_predicate(DateBasis.DOCUMENT, BASE.as_of)).alias("in_document"),
        flag(movements.cutoff_predicate(DateBasis.OPERATION, BASE.as_of)).alias("in_operation"),
        flag(movements.cutoff_predicate(DateBasis.JOURNAL, BASE.as_of)).alias("in_journal"),
    )


def effective_dates(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    docs = _documents_with_journal(t, BASE, BASE.company_id)
    return docs.select(
        "kind",
        "document_id",
        movements.effective_date(DateBasis.DOCUMENT).alias("date_document"),
        movements.effective_date(DateBasis.OPERATION).alias("date_operation"),
        movements.effective_date(DateBasis.JOURNAL).alias("date_journal"),
    )


def valid_payments(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return movements.valid_payments(t.payments).select(
        "payment_id", "company_id", "supplier_id", "doc_type_id", "doc_date"
    )


def document_labels(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    charges = t.charges.select(
        F.lit("C").alias("kind"), F.col("charge_id").alias("document_id"), "doc_type_id", "series", "number", "warehouse_receipt"
    )
    payments = t.payments.select(
        F.lit("A").alias("kind"),
        F.col("payment_id").alias("document_id"),
        "doc_type_id",
        "series",
        "number",
        F.lit(None).cast("string").alias("warehouse_receipt"),
    )
    labelled = movements.document_labels(charges.unionByName(payments), t.doc_types)
    return labelled.select("kind", "document_id", "doc_type_name", "document", "warehouse_receipt", "doc_type")


# ------------------------------------------------------------ amounts and movements


def charge_amounts(spark: SparkSession, location: str) -> DataFrame:
    rows = movements.valued_installments(load_tables(spark, location), BASE.company_id, gated=False)
    return rows.select("installment_id", "charge_id", "amount_local", "amount_foreign")


def fx_difference_gate(spark: SparkSession, location: str) -> DataFrame:
    rows = movements.valued_installments(load_tables(spark, location), BASE.company_id, gated=True)
    return rows.select("installment_id", "charge_id", "amount_local", "amount_foreign")


def payment_amounts(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    payments = t.payments.where(F.col("company_id") == BASE.company_id).select("payment_id")
    rows = movements.payment_amounts(payments.join(t.payment_lines, "payment_id"))
    return rows.select("line_id", "payment_id", "installment_id", "amount_local", "amount_foreign")


def _charges(t) -> DataFrame:
    return movements.charge_movements(t, BASE)


def _payments(t) -> DataFrame:
    return movements.payment_movements(t, BASE)


def charge_movements(spark: SparkSession, location: str) -> DataFrame:
    return _charges(load_tables(spark, location)).select(
        "installment_id",
        F.col("document_id").alias("charge_id"),
        "supplier_id",
        "doc_type_id",
        "document",
        "currency_id",
        "effective_date",
        "due_date",
        "installment_no",
        "amount",
    )


def payment_movements(spark: SparkSession, location: str) -> DataFrame:
    return _payments(load_tables(spark, location)).select(
        "line_id",
        F.col("document_id").alias("payment_id"),
        "supplier_id",
        "doc_type_id",
        "document",
        "currency_id",
        "effective_date",
        "installment_id",
        "amount",
    )


# ------------------------------------------------------------ settlement


def installment_balances(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return settlement.installment_balances(_charges(t), _payments(t)).select(
        "installment_id", F.col("document_id").alias("charge_id"), "value", "paid", "open"
    )


def days_to_due(spark: SparkSession, location: str) -> DataFrame:
    rows = settlement.days_to_due(_charges(load_tables(spark, location)), BASE.as_of)
    return rows.select("installment_id", "due_date", "days")


_DEBIT_COLUMNS = ["document_id", "supplier_id", "document", "effective_date", "lines", "debit"]


def orphan_debits(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return settlement.orphan_debits(_charges(t), _payments(t)).select(*_DEBIT_COLUMNS)


def unassigned_debits(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return settlement.unassigned_debits(_payments(t)).select(*_DEBIT_COLUMNS)


_OPEN_ITEM_OUTPUT = [
    "supplier_id",
    "supplier_name",
    "document_id",
    "document",
    "effective_date",
    "currency_id",
    "warehouse_receipt",
    "doc_type_id",
    "doc_type_name",
    "due_date",
    "days",
    "installment_id",
    "amount",
    "paid",
    "debit",
]


def open_items(spark: SparkSession, location: str) -> DataFrame:
    return reports.report_items(load_tables(spark, location), BASE).select(*_OPEN_ITEM_OUTPUT)


# ------------------------------------------------------------ aging parts


def overdue_buckets(spark: SparkSession, location: str) -> DataFrame:
    return aging.overdue_buckets(reports.report_items(load_tables(spark, location), BASE))


def upcoming_buckets(spark: SparkSession, location: str) -> DataFrame:
    return aging.upcoming_buckets(reports.report_items(load_tables(spark, location), BASE))


def document_balances(spark: SparkSession, location: str) -> DataFrame:
    return aging.document_balances(reports.report_items(load_tables(spark, location), BASE))


def settled_documents(spark: SparkSession, location: str) -> DataFrame:
    return aging.settled(document_balances(spark, location))


# ------------------------------------------------------------ analyses of the report


def _report(t) -> DataFrame:
    return reports.aging_report(t, BASE)


def supplier_aging_summary(spark: SparkSession, location: str) -> DataFrame:
    return analysis.supplier_aging_summary(_report(load_tables(spark, location)))


def aging_by_doc_type(spark: SparkSession, location: str) -> DataFrame:
    return analysis.aging_by_doc_type(_report(load_tables(spark, location)))


def company_aging_totals(spark: SparkSession, location: str) -> DataFrame:
    return analysis.company_aging_totals(reports.aging_report_all_companies(load_tables(spark, location), BASE))


def aging_rollup(spark: SparkSession, location: str) -> DataFrame:
    return analysis.aging_rollup(_report(load_tables(spark, location)))


def top_overdue_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return analysis.top_overdue_suppliers(supplier_aging_summary(spark, location), 20)


def supplier_overdue_rank(spark: SparkSession, location: str) -> DataFrame:
    return analysis.supplier_overdue_rank(supplier_aging_summary(spark, location))


def balance_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return analysis.balance_reconciliation(ledger.ledger(t, BASE), _report(t))


def stale_open_items(spark: SparkSession, location: str) -> DataFrame:
    return analysis.stale_open_items(reports.report_items(load_tables(spark, location), BASE))


def _balances(t) -> DataFrame:
    return settlement.installment_balances(_charges(t), _payments(t))


def cash_requirements_forecast(spark: SparkSession, location: str) -> DataFrame:
    return analysis.cash_requirements_forecast(_balances(load_tables(spark, location)), BASE.as_of, 13)


def fx_exposure(spark: SparkSession, location: str) -> DataFrame:
    return analysis.fx_exposure(_balances(load_tables(spark, location)))


def overpaid_installments(spark: SparkSession, location: str) -> DataFrame:
    return analysis.overpaid_installments(_balances(load_tables(spark, location)))


def advances_by_supplier(spark: SparkSession, location: str) -> DataFrame:
    return analysis.advances_by_supplier(settlement.unassigned_debits(_payments(load_tables(spark, location))))


def supplier_running_balance(spark: SparkSession, location: str) -> DataFrame:
    return analysis.supplier_running_balance(ap_ledger(spark, location))


def installment_running_balance(spark: SparkSession, location: str) -> DataFrame:
    return analysis.installment_running_balance(ap_ledger(spark, location))


# ------------------------------------------------------------ payment behaviour


def payment_delay_by_supplier(spark: SparkSession, location: str) -> DataFrame:
    lines = payment_behaviour.matched_lines(load_tables(spark, location), BASE.company_id)
    return payment_behaviour.payment_delay_by_supplier(lines)


def late_payment_lines(spark: SparkSession, location: str) -> DataFrame:
    lines = payment_behaviour.matched_lines(load_tables(spark, location), BASE.company_id)
    return payment_behaviour.late_payment_lines(lines)


def payment_terms_profile(spark: SparkSession, location: str) -> DataFrame:
    return payment_behaviour.payment_terms_profile(load_tables(spark, location), BASE.company_id)


def payment_cycle_times(spark: SparkSession, location: str) -> DataFrame:
    return payment_behaviour.payment_cycle_times(load_tables(spark, location), BASE.company_id)


def vat_by_month(spark: SparkSession, location: str) -> DataFrame:
    return payment_behaviour.vat_by_month(load_tables(spark, location))


def period_activity(spark: SparkSession, location: str) -> DataFrame:
    return payment_behaviour.period_activity(load_tables(spark, location))


# ------------------------------------------------------------ audits


def installment_schedule_check(spark: SparkSession, location: str) -> DataFrame:
    return audits.installment_schedule_check(load_tables(spark, location))


def repeated_invoice_detection(spark: SparkSession, location: str) -> DataFrame:
    return audits.repeated_invoice_detection(load_tables(spark, location))


def repeated_payment_detection(spark: SparkSession, location: str) -> DataFrame:
    return audits.repeated_payment_detection(load_tables(spark, location))


def unposted_documents(spark: SparkSession, location: str) -> DataFrame:
    return audits.unposted_documents(load_tables(spark, location), BASE.company_id, BASE.as_of)


def voided_payment_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.voided_payment_audit(load_tables(spark, location))


def cross_supplier_payments(spark: SparkSession, location: str) -> DataFrame:
    return audits.cross_supplier_payments(payment_behaviour.matched_lines(load_tables(spark, location)))


def currency_mismatch_payments(spark: SparkSession, location: str) -> DataFrame:
    return audits.currency_mismatch_payments(payment_behaviour.matched_lines(load_tables(spark, location)))


# ------------------------------------------------------------ grouping, allocation, approximate


def supplier_entity_groups(spark: SparkSession, location: str) -> DataFrame:
    return entity_groups.supplier_entity_groups(load_tables(spark, location))


def advance_fifo_allocation(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    balances = _balances(t).where(F.col("open") > 0).select("supplier_id", "installment_id", "due_date", "open")
    advances = settlement.unassigned_debits(_payments(t)).select(
        "supplier_id", "document_id", "effective_date", (-F.col("debit")).alias("amount")
    ).where(F.col("amount") > 0)
    return allocation.fifo_allocation(balances, advances).select("supplier_id", "document_id", "installment_id", "allocated")


def approx_distinct_suppliers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_distinct_suppliers_by_month(load_tables(spark, location))


def approx_payment_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    lines = payment_behaviour.matched_lines(load_tables(spark, location), same_company=True)
    return approximate.approx_payment_delay_quantiles(lines)


def approx_heavy_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_heavy_suppliers(load_tables(spark, location), BASE.company_id, 0.01)


# ------------------------------------------------------------ pipelines

DATA_START = dt.date(2019, 1, 1)
DATA_END = dt.date(2025, 12, 31)


def _run_folder(spark: SparkSession, job: str, state: str | None = None) -> str:
    """The folder in which a job keeps its state: the given one, from which it goes on, or else a fresh one."""
    return state or scratch_path(spark, job, uuid.uuid4().hex)


def source_ingest_validation(spark: SparkSession, location: str) -> DataFrame:
    ingest.write_clean_tables(spark, location, _run_folder(spark, "clean_tables"))
    return ingest.validate_sources(spark, location)


def orphan_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return ingest.write_quarantine(load_tables(spark, location), _run_folder(spark, "quarantine"))


def ledger_snapshot_merge(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    root = _run_folder(spark, "ledger_snapshots", state)
    for cutoff in (dt.datetime(2024, 3, 31), dt.datetime(2024, 6, 30)):
        rows = snapshots.ledger_with_line_ids(t, BASE.with_(as_of=cutoff))
        table = snapshots.merge_ledger_snapshot(spark, root, rows, cutoff.date())
    return table


def monthly_aging_snapshots(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    return snapshots.write_monthly_snapshots(t, BASE, _run_folder(spark, "monthly_aging", state), DATA_START, DATA_END)


def dpo_monthly(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.dpo_monthly(load_tables(spark, location), BASE, DATA_START, DATA_END)


def aging_roll_rates(spark: SparkSession, location: str) -> DataFrame:
    return month_end_changes.aging_roll_rates(load_tables(spark, location), BASE, DATA_START, DATA_END)


def month_end_restatement(spark: SparkSession, location: str) -> DataFrame:
    return month_end_changes.month_end_restatement(load_tables(spark, location), BASE, DATA_START, DATA_END)


# ------------------------------------------------------------ supplier accounts


def supplier_statement_as_of(spark: SparkSession, location: str) -> DataFrame:
    return supplier_accounts.supplier_statement(ap_ledger(spark, location), dt.datetime(2024, 1, 1), BASE.as_of)


def payment_run_proposal(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    """Proposed payments for 2024-07-15; the due installments behind them are written to ``state``."""
    t = load_tables(spark, location)
    folder = f"{_run_folder(spark, 'payment_run', state)}/due_installments"
    supplier_accounts.due_installments(_balances(t), dt.date(2024, 7, 15)).write.mode("overwrite").parquet(folder)
    return supplier_accounts.payment_run_proposal(spark.read.parquet(folder), settlement.unassigned_debits(_payments(t)))


def fx_revaluation(spark: SparkSession, location: str) -> DataFrame:
    return supplier_accounts.fx_revaluation(load_tables(spark, location), BASE, fx_difference_type=5)


def creditor_exposure(spark: SparkSession, location: str) -> DataFrame:
    return supplier_accounts.creditor_exposure(load_tables(spark, location), BASE)


def debit_installment_matches(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    # Balances and both kinds of debits read the movements, which are worked out once.
    tables = WorkingTables(spark, "debit-movements")
    charges = tables.save(_charges(t).select("company_id", "supplier_id", "installment_id", "amount"), "charges")
    payments = tables.save(_payments(t).select(*settlement.DOCUMENT_COLUMNS, "installment_id", "amount"), "payments")
    debits = settlement.orphan_debits(charges, payments).unionByName(settlement.unassigned_debits(payments))
    return debit_matches.debit_installment_matches(settlement.installment_balances(charges, payments), debits)


# ------------------------------------------------------------ patterns


def invoice_number_typos(spark: SparkSession, location: str) -> DataFrame:
    return invoice_checks.invoice_number_typos(load_tables(spark, location))


def charge_rate_check(spark: SparkSession, location: str) -> DataFrame:
    return invoice_checks.charge_rate_check(load_tables(spark, location))


def double_paid_invoices(spark: SparkSession, location: str) -> DataFrame:
    return invoice_checks.double_paid_invoices(load_tables(spark, location))


def time_to_pay_curve(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    charges, payments = _charges(t), _payments(t)
    return payment_patterns.time_to_pay_curve(settlement.installment_balances(charges, payments), payments, BASE.as_of)


def payment_bursts(spark: SparkSession, location: str) -> DataFrame:
    return payment_patterns.payment_bursts(load_tables(spark, location))


def supplier_amount_shifts(spark: SparkSession, location: str) -> DataFrame:
    return amount_shifts.supplier_amount_shifts(load_tables(spark, location), BASE.company_id)


def cross_payment_cycles(spark: SparkSession, location: str) -> DataFrame:
    return payment_patterns.cross_payment_cycles(cross_supplier_payments(spark, location))


# ------------------------------------------------------------ streaming


def streaming_installment_paid(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    return streaming_jobs.installment_paid(spark, location, _run_folder(spark, "stream_installment_paid", state))


def streaming_daily_payments(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    return streaming_jobs.daily_payments(spark, location, _run_folder(spark, "stream_daily_payments", state))


def streaming_supplier_open_balance(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    root = _run_folder(spark, "stream_supplier_open_balance", state)
    return streaming_jobs.supplier_open_balance(spark, location, root, BASE.company_id)


# ------------------------------------------------------------ models


def late_payment_risk(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return models.late_payment_risk(t, BASE.company_id, dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))


def payment_date_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return models.payment_date_forecast(_balances(t), t, BASE.company_id, BASE.as_of)


def charge_amount_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return models.charge_amount_anomalies(load_tables(spark, location))
