"""Shifts of a supplier's usual amounts, against a comparison of all pairs."""

import random
from statistics import median

from payables.plans.amount_shifts import supplier_amount_shifts
from tests.small_tables import small_tables


def expected(charges):
    """Month number, share and medians of each shift, from all pairs of charges."""
    shifts = {}
    for supplier in {c[0] for c in charges}:
        own = [(m, v) for s, m, v in charges if s == supplier]
        for at in range(0, 40):
            before, after = ([v for m, v in own if low <= m < low + 6] for low in (at - 6, at))
            if len(before) >= 6 and len(after) >= 6:
                share = sum((b < a) + (b == a) / 2 for b in before for a in after) / (len(before) * len(after))
                if share >= 0.875 or share <= 0.125:
                    shifts[supplier, at] = (share, median(before), median(after))

    def beaten(supplier, at):
        share = shifts[supplier, at][0]
        for (other_supplier, other), (other_share, *_) in shifts.items():
            if other_supplier == supplier and other != at and abs(other - at) < 6 and (share > 0.5) == (other_share > 0.5):
                if (abs(other_share - 0.5), -other) > (abs(share - 0.5), -at):
                    return True
        return False

    return {key: found for key, found in shifts.items() if not beaten(*key)}


def test_shifts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    charges = []
    for supplier in range(12):
        level, at = rng.randint(5, 40), rng.randint(8, 26)
        for month in range(36):
            for _ in range(rng.randint(0, 3)):
                charges.append((supplier, month, level + rng.randint(0, 12) + (rng.choice([25, -4, 60]) if month >= at else 0)))
    charges = [(s, m, max(v, 1)) for s, m, v in charges]
    rows = [
        {"charge_id": i, "company_id": 1, "supplier_id": s, "currency_id": 1, "doc_type_id": 1, "doc_date": f"{2020 + m // 12}-{m % 12 + 1:02}-{1 + i % 28:02}"}
        for i, (s, m, _) in enumerate(charges)
    ]
    # Other companies' charges, and charges without a supplier, date or positive value, change nothing.
    extra = [{**rows[0], "charge_id": 9000, "company_id": 2}, {**rows[0], "charge_id": 9001, "supplier_id": None}, {**rows[0], "charge_id": 9002, "doc_date": None}, {**rows[0], "charge_id": 9003}]
    values = {i: v for i, (_, _, v) in enumerate(charges)} | {9000: 9, 9001: 9, 9002: 9, 9003: -5}
    parts = [{"installment_id": 2 * i + k, "charge_id": i, "principal": v - 1 if k else 0.5, "vat": 0 if k else 0.5} for i, v in values.items() for k in (0, 1)]
    t = small_tables(spark, companies=[{"company_id": 1, "local_currency_id": 1}], charges=rows + extra, installments=parts)
    found = {(r.supplier_id, (r.month.year - 2020) * 12 + r.month.month - 1): (r.higher_share, r.median_before, r.median_after) for r in supplier_amount_shifts(t, 1).collect()}
    want = expected(charges)
    assert len(want) > 3
    assert found == want
