"""Checks of invoices against each other, on a few rows each."""

import datetime as dt
from decimal import Decimal as D
from itertools import combinations

import pytest

from payables.plans.invoice_checks import charge_rate_check, double_paid_invoices, invoice_number_typos
from tests.small_tables import small_tables


def one_slip(a, b):
    """One edit or one swap of neighbours, tried out in every place."""
    digits = "0123456789"
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + d + a[i:] for i in range(len(a) + 1) for d in digits}
    edits |= {a[:i] + d + a[i + 1 :] for i in range(len(a)) for d in digits}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in edits


def test_mistyped_numbers_equal_a_comparison_of_all_pairs(spark):
    numbers = [1234, 1243, 1324, 124, 12345, 11234, 1234, 5, 50, 55, 0, 1, 10, 100, 21, 12, 1200, 2100, 120, -12, None, 9234, 12034]
    charges = [
        {"charge_id": i, "company_id": 1, "supplier_id": 1 + i % 2, "currency_id": 1, "number": n, "doc_date": f"2024-01-{i + 1:02} 10:00"}
        for i, n in enumerate(numbers * 2)
        if i < 31
    ]
    charges += [{**charges[0], "charge_id": 90, "number": 1235, "doc_date": None}, {**charges[0], "charge_id": 91, "number": 1236, "currency_id": None}]
    # The last ones have another amount, no amount, a missing part, and no installment at all.
    amounts = {c["charge_id"]: (10, 2) for c in charges} | {28: (11, 2), 29: (0, 0), 27: (10, None), 26: None}
    installments = [{"installment_id": i, "charge_id": i, "principal": a[0], "vat": a[1]} for i, a in amounts.items() if a]
    found = invoice_number_typos(small_tables(spark, charges=charges, installments=installments * 2)).collect()
    usable = [c for c in charges if amounts[c["charge_id"]] == (10, 2) and (c["number"] or 0) >= 0 and c["number"] is not None and c["currency_id"]]
    want = {
        (a["charge_id"], b["charge_id"], a["number"], b["number"])
        for a, b in combinations(usable, 2)
        if a["supplier_id"] == b["supplier_id"] and one_slip(str(a["number"]), str(b["number"]))
    }
    assert len(want) > 10 and len(found) == len(want)
    assert {(r.charge_id, r.other_charge_id, r.number, r.other_number) for r in found} == want
    days = {(r.charge_id, r.other_charge_id): r.days_apart for r in found}
    assert all(apart is None if 90 in pair else apart == pair[1] - pair[0] for pair, apart in days.items())


def test_rates_are_compared_with_the_latest_earlier_one(spark):
    def charge(i, date, rate, company=1, currency=2):
        return {"charge_id": i, "company_id": company, "currency_id": currency, "doc_date": date, "exchange_rate": rate}

    charges = [
        charge(1, "2024-01-05", 8),
        charge(2, "2024-01-05", 7),  # the same moment: neither is earlier
        charge(3, "2024-01-05 12:00", 7.5, currency=1),  # a local charge has no row but gives a rate
        charge(4, "2024-03-01", None),  # takes the rate of an earlier month and gives none
        charge(5, "2024-03-02", 9),
        charge(6, None, 5),
        charge(7, "2024-03-03", 9, currency=None),
        charge(8, "2024-04-01", 4, company=3),  # another company, of unknown currency
        charge(9, "2024-04-02", 4, company=2),  # no such company
        charge(10, "2024-01-05 09:00", 6),
        charge(11, "2024-05-01", 0),
        charge(12, "2024-05-02", 3),
    ]
    companies = [{"company_id": 1, "local_currency_id": 1}, {"company_id": 3}]
    found = {r.charge_id: (r.previous_rate, r.change) for r in charge_rate_check(small_tables(spark, charges=charges, companies=companies)).collect()}
    assert found == {
        1: (None, None),
        2: (None, None),
        10: (D(7), pytest.approx(6 / 7 - 1)),
        4: (D("7.5"), None),
        5: (D("7.5"), pytest.approx(0.2)),
        6: (None, None),
        7: (D(9), 0),
        8: (None, None),
        11: (D(9), -1),
        12: (D(0), None),
    }


def test_double_payments_leave_the_largest_one(spark):
    charge = {"company_id": 1, "supplier_id": 7, "number": 5}
    charges = [
        {**charge, "charge_id": 1, "series": "a "},
        {**charge, "charge_id": 2, "series": "A"},
        {**charge, "charge_id": 3, "series": "A"},  # entered a third time, but never paid
        {**charge, "charge_id": 4, "series": "B"},
        {**charge, "charge_id": 5, "series": "B"},  # paid by another company only
    ]
    installments = [{"installment_id": 10 * i + k, "charge_id": i} for i in range(1, 6) for k in (1, 2)]
    payments = [{"payment_id": p, "company_id": c, "applied": 1, "voided": v} for p, c, v in ((1, 1, 0), (2, 2, 0), (3, 1, 1))]
    lines = [(1, 11, 30), (1, 12, 20), (1, 21, 45), (1, 22, None), (3, 31, 99), (1, 41, 10), (2, 51, 10)]
    rows = [{"line_id": i, "payment_id": p, "installment_id": k, "paid_local": a} for i, (p, k, a) in enumerate(lines)]
    (row,) = double_paid_invoices(small_tables(spark, charges=charges, installments=installments, payments=payments, payment_lines=rows * 2)).collect()
    assert (row.series_key, row.charge_ids, row.paid_total, row.reclaimable) == ("A", [1, 2], D(95), D(45))
