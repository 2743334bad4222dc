"""Hand-worked statements, payment proposals and revaluations of the small data set."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest

from payables.operators.ledger import ledger
from payables.operators.movements import charge_movements, payment_movements
from payables.operators.settlement import installment_balances, unassigned_debits
from payables.params import Currency, Params
from payables.plans import supplier_accounts as accounts
from payables.plans.reports import aging_report, aging_report_by_currency, ordered_report
from tests.golden import golden_tables

BASE = Params(company_id=100, as_of=dt.datetime(2024, 6, 30))


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def test_statement_runs_from_opening_to_closing_balance(t):
    rows = accounts.supplier_statement(ledger(t, BASE), dt.datetime(2024, 4, 1), BASE.as_of).collect()
    found = {(r.supplier_id, r.line_type, r.document): (r.amount, r.balance) for r in rows}
    assert len(rows) == len(found)
    assert found == {
        (1, "opening", None): (None, D("336")),
        (1, "movement", "F3"): (D("56"), D("392")),
        (1, "movement", "P1"): (D("-86"), D("306")),
        (1, "movement", "P2"): (D("-44"), D("262")),
        (1, "closing", None): (None, D("262")),
        (2, "opening", None): (None, D("77.66")),
        (2, "movement", "F4"): (D("5"), D("82.66")),
        (2, "closing", None): (None, D("82.66")),
        (3, "opening", None): (None, D("0")),
        (3, "movement", "F6"): (D("40"), D("40")),
        (3, "closing", None): (None, D("40")),
    }


def test_payment_run_nets_advances_of_the_same_supplier_and_currency(t):
    payments = payment_movements(t, BASE)
    due = accounts.due_installments(installment_balances(charge_movements(t, BASE), payments), dt.date(2024, 7, 15))
    rows = accounts.payment_run_proposal(due, unassigned_debits(payments)).collect()
    assert {(r.supplier_id, r.currency_id): (r.installments, r.earliest_due, r.due_total, r.advances, r.to_pay) for r in rows} == {
        (1, 1): (2, dt.datetime(2024, 5, 31), D("286"), D("8"), D("278")),
        (2, 2): (1, dt.datetime(2024, 3, 1), D("77.66"), D("0"), D("77.66")),
    }


def test_revaluation_uses_the_latest_rate_for_other_currencies(t):
    (row,) = accounts.fx_revaluation(t, BASE, fx_difference_type=5).collect()
    assert (row.installment_id, row.open_local, row.open_foreign) == (21, D("77.66"), D("10.02"))
    assert (row.closing_rate, row.revalued, row.difference) == (D("8"), D("80.16"), D("2.50"))


def test_report_by_currency_is_delivered_by_supplier(t):
    rows = ordered_report(aging_report_by_currency(t, BASE)).collect()
    assert [r.supplier_id for r in rows] == [1, 1, 2, 2, 3]
    assert {r.document: r.currency_id for r in rows} == {"F1": 1, "P2": 1, "F2": 2, "F4": 1, "F6": 1}


def test_exposure_takes_suppliers_of_one_entity_together(spark, t):
    joined = replace(t, suppliers=spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 3, None)], t.suppliers.schema))
    found = {r.creditor_id: r for r in accounts.creditor_exposure(joined, BASE).collect()}
    report = aging_report(joined, BASE.with_(currency=Currency.FOREIGN)).collect()
    assert set(found) == {1, 3} and {r.supplier_id for r in report} == {1, 2, 3}
    for creditor, suppliers in ((1, (1, 2)), (3, (3,))):
        row, own = found[creditor], [r for r in report if r.supplier_id in suppliers]
        assert (row.currency_id, row.companies, row.suppliers) == (2, 1, len(suppliers))
        for amount in ("overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"):
            assert row[amount] == sum(r[amount] for r in own)
