"""A small hand-worked payables data set (made up for the tests).

Company 100 (local currency 1, foreign 2, exchange-difference type 5) in
country 1; three suppliers (local, foreign, no country); six charges and
four payments in 2024.  Expected results were worked out by hand.
"""

import datetime as dt
from decimal import Decimal as D

from payables.sources.tables import SCHEMAS, tables_from_frames


def day(month, d, hour=0):
    return dt.datetime(2024, month, d, hour)


CHARGES = [
    # id, supplier, type, currency, date, exchange_rate, foreign_rate
    (1, 1, 1, 1, day(3, 1), D("8"), D("0.125")),
    (2, 2, 1, 2, day(1, 15), D("7.75"), D("1")),
    (3, 1, 1, 1, day(4, 1), D("8"), D("0.125")),
    (4, 2, 5, 1, day(6, 1), D("8"), D("0.125")),
    (5, 1, 1, 1, day(7, 5), D("8"), D("0.125")),
    (6, 3, 1, 1, day(6, 10), D("8"), D("0.125")),
]
INSTALLMENTS = [
    # id, charge, number, due, principal, vat
    (11, 1, 1, day(5, 31), D("100"), D("12")),
    (12, 1, 2, day(6, 30), D("200"), D("24")),
    (21, 2, 1, day(3, 1), D("10"), D("0.02")),
    (31, 3, 1, day(5, 1), D("50"), D("6")),
    (41, 4, 1, day(7, 31), D("5"), D("0")),
    (51, 5, 1, day(8, 4), D("80"), D("0")),
    (61, 6, 1, day(10, 29), D("40"), D("0")),
]
PAYMENTS = [
    # id, supplier, date, voided
    (1, 1, day(6, 1), 0),
    (2, 1, day(6, 15), 0),
    (3, 2, day(6, 20), 1),
    (4, 1, day(7, 1), 0),
]
LINES = [
    # id, payment, installment, local, foreign
    (101, 1, 11, D("30"), D("3.75")),
    (102, 1, 31, D("56"), D("7")),
    (103, 2, 11, D("20"), D("2.50")),
    (104, 2, 51, D("16"), D("2")),
    (105, 2, None, D("8"), D("1")),
    (106, 3, 21, D("77.66"), D("10.02")),
    (107, 4, 12, D("224"), D("28")),
]


def golden_tables(spark):
    rows = {
        "companies": [(100, 1, 2, 1)],
        "cities": [(1, 1)],
        "departments": [(1, 1)],
        "ap_config": [(100, 5)],
        "doc_types": [(1, "INVOICE"), (5, "FX DIFF"), (6, "CHEQUE")],
        "suppliers": [(1, 1, 1), (2, 2, 2), (3, 3, None)],
        "entities": [(1, 0, "ACME", None, None), (2, 1, "Paz", "Ana", None), (3, 0, None, "Solo", None)],
        "charges": [
            (cid, 100, sup, typ, cur, "F", cid, None, date, date + dt.timedelta(hours=10),
             None if cid == 6 else 1000 + cid, rate, frate)
            for cid, sup, typ, cur, date, rate, frate in CHARGES
        ],
        "installments": INSTALLMENTS,
        "payments": [
            (pid, 100, sup, 6, 1, "P", pid, date, date + dt.timedelta(hours=10), 2000 + pid, 1, voided)
            for pid, sup, date, voided in PAYMENTS
        ],
        "payment_lines": LINES,
        "journals": [(1000 + c[0], 100, c[4]) for c in CHARGES if c[0] != 6]
        + [(2000 + p[0], 100, p[2]) for p in PAYMENTS],
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return tables_from_frames(frames)
