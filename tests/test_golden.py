import datetime as dt
from decimal import Decimal as D

import pytest

from payables.operators.ledger import ledger, ordered_ledger
from payables.operators.context import supplier_names
from payables.params import Currency, DateBasis, IdFilter, Params, Scope
from payables.plans.reports import aging_report, aging_report_posted
from tests.golden import golden_tables

BASE = Params(company_id=100, as_of=dt.datetime(2024, 6, 30))


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def net_by_document(df):
    return {r.document: r.net_balance for r in df.collect()}


def test_supplier_names_repeat_first_surname(t):
    names = {r.supplier_id: r.supplier_name for r in supplier_names(t).collect()}
    assert names == {1: "ACME", 2: "PazPazAna", 3: "Solo"}


def test_ledger_has_installments_and_payment_lines(t):
    rows = ledger(t, BASE).collect()
    assert sum(r.kind == "C" for r in rows) == 6
    assert sum(r.kind == "A" for r in rows) == 5


def test_ordered_ledger_lists_payments_after_their_installment(t):
    rows = ordered_ledger(ledger(t, BASE)).collect()
    keys = [(r.installment_id, r.kind) for r in rows]
    assert keys[0] == (11, "C") and keys[1:3] == [(11, "A"), (11, "A")]
    assert rows[1].effective_date > rows[2].effective_date
    assert keys[-1] == (None, "A")


def test_base_report(t):
    rows = {r.document: r for r in aging_report(t, BASE).collect()}
    assert set(rows) == {"F1", "P2", "F2", "F4", "F6"}
    f1 = rows["F1"]
    assert (f1.overdue_30, f1.upcoming_30, f1.balance, f1.net_balance) == (D("62"), D("224"), D("286"), D("286"))
    assert f1.overdue_total + f1.upcoming_total == f1.balance
    assert (rows["P2"].unapplied_debit, rows["P2"].net_balance, rows["P2"].balance) == (D("-24"), D("-24"), D("0"))
    assert rows["F2"].overdue_more == D("77.66")
    assert rows["F4"].upcoming_60 == D("5")
    assert rows["F6"].upcoming_more == D("40")
    assert rows["F1"].doc_type == "1-INVOICE"


@pytest.mark.parametrize(
    "change, expected",
    [
        ({"currency": Currency.FOREIGN}, {"F1": D("35.75"), "P2": D("-3"), "F2": D("10.02"), "F6": D("5")}),
        ({"scope": Scope.LOCAL}, {"F1": D("286"), "P2": D("-24")}),
        ({"scope": Scope.FOREIGN}, {"F2": D("77.66"), "F4": D("5")}),
        ({"suppliers": IdFilter.from_csv(",2,1,", 1)}, {"F2": D("77.66"), "F4": D("5")}),
        ({"suppliers": IdFilter.from_csv(",2,1,", 0)}, {"F6": D("40")}),
        (
            {"doc_types": IdFilter.from_csv(",1,", 1)},
            {"F1": D("336"), "F3": D("56"), "F2": D("77.66"), "F6": D("40")},
        ),
        ({"doc_types": IdFilter.from_csv(",1,", 0)}, {"P1": D("-86"), "P2": D("-44"), "F4": D("5")}),
        (
            {"date_basis": DateBasis.JOURNAL},
            {"F1": D("286"), "P2": D("-24"), "F2": D("77.66"), "F4": D("5")},
        ),
    ],
)
def test_report_variations(t, change, expected):
    assert net_by_document(aging_report(t, BASE.with_(**change))) == expected


def test_operation_basis_shows_entry_time(t):
    rows = aging_report(t, BASE.with_(date_basis=DateBasis.OPERATION)).collect()
    assert {r.document for r in rows} == {"F1", "P2", "F2", "F4", "F6"}
    assert all(r.effective_date.hour == 10 for r in rows)


def test_posted_variant_shows_journal_date_or_null(t):
    rows = {r.document: r for r in aging_report_posted(t, BASE).collect()}
    assert set(rows) == {"F1", "P2", "F2", "F4", "F6"}
    assert rows["F6"].effective_date is None
    assert rows["F1"].effective_date == dt.datetime(2024, 3, 1)


def test_unknown_company_gives_nothing(t):
    assert aging_report(t, BASE.with_(company_id=999)).count() == 0
