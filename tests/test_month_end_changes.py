"""Month-end series against ledgers and balances computed for single cutoffs."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from payables.operators.aging import bucket_name
from payables.operators.movements import charge_movements, payment_movements
from payables.operators.settlement import days_to_due, installment_balances
from payables.params import Params
from payables.plans.month_end_changes import aging_roll_rates, month_end_restatement
from payables.sources.tables import load_tables

FIRST, LAST = dt.date(2019, 1, 1), dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def at(day: dt.date) -> Params:
    return Params(company_id=100, as_of=dt.datetime.combine(day, dt.time()))


def states(t, day):
    p = at(day)
    rows = days_to_due(installment_balances(charge_movements(t, p), payment_movements(t, p)), p.as_of)
    rows = rows.withColumn("bucket", bucket_name(rows.days)).where("open IS NOT NULL")
    return {r.installment_id: ("settled" if r.open == 0 else r.bucket or "other", r.open) for r in rows.collect()}


def test_roll_rates_equal_balances_at_both_cutoffs(t):
    found = defaultdict(dict)
    for r in aging_roll_rates(t, Params(company_id=100), FIRST, LAST).collect():
        found[r.as_of][r.from_state, r.to_state] = (r.installments, r.open_before, r.open_after)
    for before, after in ((dt.date(2019, 1, 31), dt.date(2019, 2, 28)), (dt.date(2024, 1, 31), dt.date(2024, 2, 29)), (dt.date(2025, 11, 30), LAST)):
        old, new = states(t, before), states(t, after)
        count, sums = Counter(), defaultdict(lambda: [0, 0])
        for key, (state, amount) in new.items():
            from_state, from_amount = old.get(key, ("new", 0))
            if (from_state, state) != ("settled", "settled"):
                count[from_state, state] += 1
                sums[from_state, state][0] += from_amount
                sums[from_state, state][1] += amount
        assert found[after] == {move: (n, *sums[move]) for move, n in count.items()}


def test_restatement_equals_the_ledger_of_each_cutoff(t):
    found = {r.as_of: r for r in month_end_restatement(t, Params(company_id=100), FIRST, LAST).collect()}
    assert len(found) == 84
    for day in (dt.date(2019, 1, 31), dt.date(2023, 5, 31), LAST):
        late, documents, total = Counter(), defaultdict(set), 0
        for kind, rows, sign in (("C", charge_movements(t, at(day)), 1), ("A", payment_movements(t, at(day)), -1)):
            for r in rows.select("document_id", "created_at", "amount").collect():
                total += sign * (r.amount or 0)
                if r.created_at and r.created_at.date() > day:
                    documents[kind].add(r.document_id)
                    late[kind] += r.amount or 0
        row = found[day]
        assert (row.late_charges, row.late_payments) == (len(documents["C"]), len(documents["A"]))
        assert (row.late_charge_amount, row.late_payment_amount) == (late["C"], late["A"])
        assert (row.restated_balance, row.reported_balance) == (total, total - late["C"] + late["A"])
