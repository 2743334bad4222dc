"""Matches of debits with installments, against a search over all combinations."""

import random
from itertools import combinations

import numpy as np

from payables.plans.debit_matches import Installments, best_match, debit_installment_matches


def all_matches(values, total):
    for size in (1, 2, 3):
        found = [c for c in combinations(range(len(values)), size) if sum(values[i] for i in c) == total]
        if found:
            return list(found[0]), len(found) == 1
    return None


def test_best_match_equals_a_search_over_all_combinations():
    rng = random.Random(5)
    for _ in range(3000):
        values = [rng.randint(1, rng.choice([4, 30, 400])) for _ in range(rng.randint(0, 12))]
        total = rng.randint(1, 60)
        assert best_match(np.array(values, np.int64), total) == all_matches(values, total), (values, total)


def test_many_matches_are_searched_in_the_order_of_ids(monkeypatch):
    monkeypatch.setattr(Installments, "LISTED", 2)
    monkeypatch.setattr(Installments, "STEP", 3)
    test_best_match_equals_a_search_over_all_combinations()


def test_a_debit_without_match_looks_only_at_amounts_that_could_be_its_largest(monkeypatch):
    searched = []
    pairs = Installments._pairs
    monkeypatch.setattr(Installments, "_pairs", lambda self, total: searched.append(total) or pairs(self, total))
    amounts = Installments(np.array([*range(2, 4002, 2), 900_000], np.int64))
    assert amounts.best_match(1_000_001) is None
    assert len(searched) <= 2


def test_debits_meet_the_installments_of_their_supplier(spark):
    rng = random.Random(6)
    balances = [(rng.choice([1, 1, 1, 2, None]), i, rng.randint(-20, 900) / 100) for i in range(1, 120)]
    debits = [(100 + i, rng.choice([1, 1, 2, 3, None]), -rng.randint(-100, 2500) / 100) for i in range(150)]
    # A payment may be in debit twice: for an advance and for an unknown installment.
    debits += [(100, debits[0][1], -1.0)]
    found = debit_installment_matches(
        spark.createDataFrame(balances, "supplier_id long, installment_id long, open double").selectExpr("supplier_id", "installment_id", "cast(open AS decimal(38,2)) AS open"),
        spark.createDataFrame(debits, "document_id long, supplier_id long, debit double").selectExpr("document_id", "supplier_id", "cast(debit AS decimal(38,2)) AS debit"),
    )
    totals = {}
    for document, supplier, debit in debits:
        totals[document, supplier] = totals.get((document, supplier), 0) - round(debit * 100)
    want = {}
    for (document, supplier), total in totals.items():
        own = [(i, round(value * 100)) for s, i, value in balances if s == supplier and s is not None and value > 0]
        match = all_matches([value for _, value in own], total) if total > 0 else None
        if match:
            want[document] = ([own[i][0] for i in match[0]], match[1], total)
    assert len(want) > 50
    assert {r.document_id: (r.installment_ids, r.only_match, int(r.amount * 100)) for r in found.collect()} == want
