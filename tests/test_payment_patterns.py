"""Payment bursts, the time-to-pay curve and payment circles, on a few rows each."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from payables.plans.payment_patterns import cross_payment_cycles, payment_bursts, time_to_pay_curve
from tests.small_tables import small_tables


def test_a_burst_ends_after_a_gap_of_more_than_three_days(spark):
    days = {1: "05", 2: "05 23:00", 3: "08 01:00", 4: "12", 5: "15", 6: "25", 7: "05", 8: "05", 9: "28"}
    payments = [{"payment_id": i, "company_id": 1, "supplier_id": 1, "doc_date": f"2024-01-{d}", "applied": 1, "voided": 0} for i, d in days.items()]
    payments[6]["voided"] = 1
    payments[7]["supplier_id"] = None
    # Payment 9 lies three days after payment 6 but has no line.
    lines = [{"line_id": i, "payment_id": i, "paid_local": i} for i in range(1, 9)] + [{"line_id": 20, "payment_id": 1, "paid_local": 5}, {"line_id": 21, "payment_id": 2}]
    found = payment_bursts(small_tables(spark, payments=payments, payment_lines=lines * 2)).collect()
    assert sorted((r.first_day.day, r.last_day.day, r.payments, r.paid_total, r.largest) for r in found) == [
        (5, 8, 3, D(11), D(6)),
        (12, 15, 2, D(9), D(5)),
    ]


def test_open_installments_are_at_risk_as_long_as_they_are_observed(spark):
    day = lambda d: dt.datetime(2024, 6, d, 8)
    balances = [(1, 10, day(10)), (2, 10, day(10)), (3, 10, day(20)), (4, 10, day(28)), (5, 0, day(1)), (6, 10, None), (7, 10, dt.datetime(2024, 7, 1)), (8, 10, day(30))]
    payments = [
        (1, 4, day(5)), (1, 6, day(14)),  # paid in full four days late
        (2, 9, day(9)), (2, None, day(10)),  # one short: open for 20 days
        (3, 25, day(2)),  # paid before it was due
        (5, 1, day(1)), (None, 5, day(1)),
    ]
    money = lambda df, c: df.withColumn(c, df[c].cast("decimal(38,2)"))
    curve = time_to_pay_curve(
        money(spark.createDataFrame(balances, "installment_id long, value int, due_date timestamp_ntz"), "value"),
        money(spark.createDataFrame(payments, "installment_id long, amount int, effective_date timestamp_ntz"), "amount"),
        dt.datetime(2024, 6, 30),
    )
    # Times: 4 paid, 20 open, 0 paid, 2 open, 0 open.
    assert [tuple(r) for r in curve.orderBy("days").collect()] == [(0, 5, 1, pytest.approx(0.8)), (4, 2, 1, pytest.approx(0.4))]


def test_circles_equal_mutual_reachability(spark):
    rng = random.Random(2)
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(48)] + [(100, 101), (101, 102), (102, 100), (102, 103), (99, 100), (5, None), (7, 7)]
    reach = {a: {a} for a in range(200)}
    for _ in range(60):
        for a, b in links:
            if b is not None:
                for known in reach.values():
                    if a in known:
                        known.add(b)
    want = {a: (min(group), len(group)) for a in reach if len(group := [b for b in reach[a] if a in reach[b]]) > 1}
    found = cross_payment_cycles(spark.createDataFrame(links * 2, "payment_supplier_id long, charge_supplier_id long"))
    assert len({group for group, _ in want.values()}) > 1
    assert sorted(tuple(r) for r in found.collect()) == sorted((a, *group) for a, group in want.items())


def test_no_links_give_no_circles(spark):
    assert cross_payment_cycles(spark.createDataFrame([(1, 2)], "payment_supplier_id long, charge_supplier_id long")).isEmpty()
