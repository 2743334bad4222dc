import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from payables.params import Params
from payables.plans import analysis, catalog, reports, snapshots
from payables.plans.entity_groups import supplier_entity_groups, supplier_links
from payables.session import scratch_path
from payables.sources.tables import SCHEMAS, load_tables
from payables.streaming import jobs
from tests.conftest import rows_of

BASE = Params()
TOTALS = ["overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"]


def test_month_end_totals_equal_reports_at_each_cutoff(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    series = snapshots.month_end_aging_totals(t, BASE, dt.date(2019, 1, 1), dt.date(2025, 12, 31)).collect()
    assert len(series) == 84
    by_date = {r.as_of: r for r in series}
    for cutoff in [dt.date(2019, 3, 31), dt.date(2021, 2, 28), dt.date(2024, 6, 30), dt.date(2025, 12, 31)]:
        report = reports.aging_report(t, BASE.with_(as_of=dt.datetime.combine(cutoff, dt.time())))
        got = report.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in TOTALS]).collect()[0]
        row = by_date[cutoff]
        assert row.documents == got.n
        for c in TOTALS:
            assert row[c] == (got[c] or 0), (cutoff, c)


def test_monthly_snapshots_resume_without_duplicates(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    root = scratch_path(spark, "test-monthly", uuid.uuid4().hex)
    first = snapshots.write_monthly_snapshots(t, BASE, root, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert first.count() == 3
    again = snapshots.write_monthly_snapshots(t, BASE, root, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    assert again.count() == 6
    assert again.select("as_of").distinct().count() == 6


def test_ledger_merge_is_idempotent(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    root = scratch_path(spark, "test-merge", uuid.uuid4().hex)
    early = snapshots.ledger_with_line_ids(t, BASE.with_(as_of=dt.datetime(2024, 3, 31)))
    late = snapshots.ledger_with_line_ids(t, BASE)
    snapshots.merge_ledger_snapshot(spark, root, early, dt.date(2024, 3, 31))
    once = snapshots.merge_ledger_snapshot(spark, root, late, dt.date(2024, 6, 30))
    twice = snapshots.merge_ledger_snapshot(spark, root, late, dt.date(2024, 6, 30))
    assert rows_of(once) == rows_of(twice)
    assert once.count() == late.count()
    assert once.where(F.col("first_seen") == dt.date(2024, 3, 31)).count() > 0


def test_entity_groups_match_union_find(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    links = supplier_links(t).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in links:
        a, b = find(("s", row.supplier_id)), find(row.node)
        if a != b:
            parent[a] = b
    members = {}
    for row in links:
        members.setdefault(find(("s", row.supplier_id)), set()).add(row.supplier_id)
    expected = {s: (min(m), len(m)) for m in members.values() if len(m) >= 2 for s in m}
    got = {r.supplier_id: (r.group_id, r.group_size) for r in supplier_entity_groups(t).collect()}
    assert got == expected


def test_streams_match_lines_and_headers_in_any_order_over_restarts(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)

    def arrive(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def payment(payment_id, voided=0, company=100):
        return (payment_id, company, 7, 6, 1, "P", payment_id, day, day, None, 1, voided)

    def paid():
        rows = jobs.installment_paid(spark, f"file://{tmp_path}", f"file://{tmp_path}/state").collect()
        return {r.installment_id: (r.lines, r.paid_local_total) for r in rows}

    # Made-up payments: 1 is there from the start, 2 comes after its lines, 3 is void.
    arrive("payments", [payment(1), payment(3, voided=1)])
    arrive("payment_lines", [(10, 1, 50, D(5), None), (20, 2, 50, D(7), None), (21, 2, 60, None, None), (30, 3, 50, D(9), None)])
    assert paid() == {50: (1, D(5))}
    arrive("payments", [payment(2)])
    arrive("payment_lines", [(10, 1, 50, D(5), None), (11, 1, None, D(1), None)])
    assert paid() == {50: (2, D(12)), 60: (1, D(0))}
    assert paid() == {50: (2, D(12)), 60: (1, D(0))}


def test_open_balances_of_suppliers_grow_with_streams_in_any_order(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)

    def arrive(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def balances():
        rows = jobs.supplier_open_balance(spark, str(tmp_path), f"{tmp_path}/state").collect()
        return {r.supplier_id: (r.charged, r.paid, r.open) for r in rows}

    def charge(charge_id, supplier_id):
        return (charge_id, 100, supplier_id, 1, 1, "A", charge_id, None, day, day, None, D(1), D(1))

    # Made-up documents: charge 2 and payment 6 come after their installments and lines.
    arrive("companies", [(100, 1, 2, 1)])
    arrive("ap_config", [(100, 9)])
    arrive("charges", [charge(1, 7)])
    arrive("installments", [(10, 1, 1, day, D(100), D(10)), (20, 2, 1, day, D(50), D(0)), (21, 2, 2, day, None, D(0))])
    arrive("payments", [(5, 100, 7, 6, 1, "P", 5, day, day, None, 1, 0)])
    arrive("payment_lines", [(1, 5, 10, D(30), None), (2, 6, 20, D(5), None)])
    assert balances() == {7: (D(110), D(30), D(80))}
    # Matching keeps a few tables, not several state files for each of many partitions.
    assert len([f for f in (tmp_path / "state").rglob("*") if f.is_file()]) < 100
    arrive("charges", [charge(2, 8)])
    arrive("installments", [(10, 1, 1, day, D(100), D(10))])
    arrive("payments", [(6, 100, 9, 6, 1, "P", 6, day, day, None, 1, 0)])
    arrive("payment_lines", [(1, 5, 10, D(30), None)])
    want = {7: (D(110), D(30), D(80)), 8: (D(50), D(0), D(50)), 9: (D(0), D(5), D(-5))}
    assert balances() == want
    assert balances() == want


def test_both_sides_of_open_balances_stream_at_once(spark, data_root, tmp_path):
    events = []

    class Order(StreamingQueryListener):
        def onQueryStarted(self, event):
            events.append("started")

        def onQueryProgress(self, event):
            pass

        def onQueryIdle(self, event):
            pass

        def onQueryTerminated(self, event):
            events.append("ended")

    order = Order()
    spark.streams.addListener(order)
    try:
        assert jobs.supplier_open_balance(spark, f"{data_root}/sf0.001", str(tmp_path)).count() > 0
    finally:
        spark.streams.removeListener(order)
    assert events[:2] == ["started", "started"]


def test_late_payments_change_the_count_of_their_day(spark, tmp_path):
    def arrive(payment_id, day):
        row = (payment_id, 100, 7, 6, 1, "P", payment_id, dt.datetime(2024, 1, day, 9), None, None, 1, 0)
        spark.createDataFrame([row], SCHEMAS["payments"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/payments.parquet")

    def counts():
        return {r.pay_day.day: r.payments for r in jobs.daily_payments(spark, str(tmp_path), f"{tmp_path}/state").collect()}

    arrive(1, day=2)
    arrive(2, day=20)
    assert counts() == {2: 1, 20: 1}
    # Small files share a batch, as each batch writes all state anew.
    assert len(list((tmp_path / "state" / "daily_payments").glob("batch=*"))) == 1
    arrive(3, day=2)
    assert counts() == {2: 2, 20: 1}


def test_ingest_validation_fails_on_schema_mismatch(spark, data_root, tmp_path):
    import shutil

    import pytest

    from payables.sources.tables import TABLE_NAMES, SchemaMismatch

    for name in TABLE_NAMES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    bad = spark.read.parquet(f"{data_root}/sf0.001/doc_types.parquet").withColumn("doc_type_id", F.col("doc_type_id").cast("int"))
    (tmp_path / "doc_types.parquet").unlink()
    bad.coalesce(1).write.parquet(str(tmp_path / "doc_types.parquet"))
    with pytest.raises(SchemaMismatch):
        catalog.source_ingest_validation(spark, str(tmp_path))


def test_monthly_snapshots_go_on_after_a_stop(spark, data_root, monkeypatch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    root = "file://" + scratch_path(spark, "test-stopped", uuid.uuid4().hex).removeprefix("file://")
    compute, years = snapshots.month_end_aging_totals, []

    def stops_in_2024(t, p, first, last):
        years.append(first.year)
        if years == [2023, 2024]:
            raise KeyboardInterrupt
        return compute(t, p, first, last)

    monkeypatch.setattr(snapshots, "month_end_aging_totals", stops_in_2024)
    span = dt.date(2023, 11, 1), dt.date(2024, 2, 29)
    with pytest.raises(KeyboardInterrupt):
        snapshots.write_monthly_snapshots(t, BASE, root, *span)
    stored = snapshots.write_monthly_snapshots(t, BASE, root, *span)
    assert years == [2023, 2024, 2024]
    whole = compute(t, BASE, dt.date(2019, 1, 1), dt.date(2025, 12, 31)).where(F.col("as_of").between(*span))
    assert rows_of(stored) == rows_of(whole.select(stored.columns))


def test_missing_snapshots_of_all_years_take_one_pass(spark, data_root, monkeypatch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    movements, passes = snapshots.charge_movements, []
    monkeypatch.setattr(snapshots, "charge_movements", lambda *args: passes.append(args) or movements(*args))
    root = scratch_path(spark, "test-one-pass", uuid.uuid4().hex)
    assert snapshots.write_monthly_snapshots(t, BASE, root, dt.date(2022, 12, 1), dt.date(2024, 1, 31)).count() == 14
    assert len(passes) == 1


def test_a_rerun_replaces_the_written_report(spark, tmp_path):
    root, day = str(tmp_path), dt.datetime(2024, 6, 30)
    rows = spark.createDataFrame([(100, 1, "a"), (100, 2, "b"), (200, 3, "c")], "company_id long, supplier_id long, label string")
    own = rows.where("company_id = 100").drop("company_id")

    def held():
        stored = spark.read.schema("supplier_id long, label string, as_of date, company_id long").parquet(root)
        return sorted((r.company_id, r.supplier_id) for r in stored.collect())

    reports.write_report(rows, root, day)
    assert held() == [(100, 1), (100, 2), (200, 3)]
    reports.write_report(own.limit(0), root, day, 100)
    assert held() == [(200, 3)]
    reports.write_report(own, root, day, 100)
    reports.write_report(rows.where("company_id = 100"), root, day)
    assert held() == [(100, 1), (100, 2)]


def test_rollup_of_an_empty_report_has_its_total(spark):
    report = spark.createDataFrame([], "supplier_id long, doc_type string, overdue_total decimal(18,2), upcoming_total decimal(18,2), net_balance decimal(18,2)")
    assert [(r.level, r.documents) for r in analysis.aging_rollup(report).collect()] == [("total", 0)]
