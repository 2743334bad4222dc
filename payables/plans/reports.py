"""The aging report and its variants.

``aging_report`` runs ledger -> settlement -> aging for one company;
``aging_report_all_companies`` runs every company in one job, each in its
own context, by carrying ``company_id`` through every key instead of looping
on the driver.  ``write_report`` stores a result under
``company_id=<id>/as_of=<date>`` folders and replaces only those partitions
on a rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.operators.aging import REPORT_COLUMNS, REPORT_KEY, aging_measures, drop_settled
from payables.operators.context import company_context
from payables.operators.movements import charge_movements, payment_movements
from payables.operators.settlement import open_items
from payables.params import Params
from payables.sources.tables import Tables


def report_items(t: Tables, p: Params, companies: DataFrame | None = None) -> DataFrame:
    """Open items of the report: installments with payments, plus debits."""
    return open_items(charge_movements(t, p, companies), payment_movements(t, p, companies), p.as_of)


def aging_groups(t: Tables, p: Params, companies: DataFrame | None = None) -> DataFrame:
    """Every label group with its fifteen measures, settled groups included."""
    key = (["company_id"] if companies is not None else []) + REPORT_KEY
    return aging_measures(report_items(t, p, companies), key)


def aging_report(t: Tables, p: Params) -> DataFrame:
    """The 21-column aging report of one company at the cutoff (unsorted)."""
    return drop_settled(aging_groups(t, p)).select(*REPORT_COLUMNS)


def ordered_report(report: DataFrame) -> DataFrame:
    """A report in the order in which its readers get it: by supplier."""
    return report.orderBy("supplier_id")


def aging_report_by_currency(t: Tables, p: Params) -> DataFrame:
    """The aging report with documents of different currencies kept apart.

    Amounts stay in the reporting currency.  An installment and all payments on
    it count under the charge's currency, debits under that of their payment.
    """
    groups = aging_measures(report_items(t, p), ["currency_id", *REPORT_KEY])
    return drop_settled(groups).select("currency_id", *REPORT_COLUMNS)


def aging_report_posted(t: Tables, p: Params, journal_company_id: int = 100) -> DataFrame:
    """The posted variant: local currency, journal date shown, journals of one company.

    Documents are still selected by the report's date basis; the journal
    date shown is NULL when the document has no such journal by the cutoff.
    """
    return aging_report(t, p.posted(journal_company_id))


def aging_report_all_companies(t: Tables, p: Params) -> DataFrame:
    """The aging report of every company, stacked with a ``company_id`` column.

    Companies whose city or department is missing have no context and give
    no rows.  The context is a fixed-size reference frame, broadcast to
    every join.
    """
    companies = company_context(t)
    groups = aging_groups(t, p, companies)
    return drop_settled(groups).select("company_id", *REPORT_COLUMNS)


def write_report(df: DataFrame, root: str, as_of: dt.date, company_id: int | None = None) -> None:
    """Write a report under ``root/as_of=<date>/company_id=<id>/``.

    A rerun for a company and cutoff replaces that folder, also when the new
    report is empty.  Without ``company_id`` the report has a column of that
    name, and the whole cutoff is replaced, companies that no longer occur
    included.  Rows are sorted by supplier within each file.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    folder = f"{root.rstrip('/')}/as_of={day.isoformat()}"
    if company_id is None:
        writer = df.sortWithinPartitions("company_id", "supplier_id").write.partitionBy("company_id")
    else:
        writer, folder = df.sortWithinPartitions("supplier_id").write, f"{folder}/company_id={company_id}"
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
