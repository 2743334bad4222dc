import datetime as dt
from decimal import Decimal as D

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payables.plans import approximate, models, payment_behaviour
from payables.sources.tables import load_tables
from tests.golden import golden_tables


def test_late_payment_model_beats_chance_on_held_out_half_year(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.1")
    scores = models.late_payment_risk(t, 100, dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1))
    labels = models.installment_features(t, 100).select("installment_id", F.col("late").cast("double"))
    joined = scores.join(labels, "installment_id").where(F.col("late").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late").evaluate(joined)
    assert auc >= 0.62


def test_labels_and_history_use_nothing_later_than_their_date(spark):
    t = golden_tables(spark)
    feats = {r.installment_id: r for r in models.installment_features(t, 100).collect()}
    # Installment 11 was due on 31 May and paid a day later; 21 was due on 1 March, and its only payment is void.
    assert (feats[11].missed, feats[11].late) == (0, 0)
    assert (feats[21].missed, feats[21].late) == (1, None)
    # Deadlines that passed in the first half of the year are history from the second half on.
    assert feats[11].f_history == 0 and feats[41].f_history > 0 and feats[41].f_late_rate > feats[11].f_late_rate


def test_forecast_takes_into_account_how_late_an_installment_is(spark):
    t = golden_tables(spark)
    day = dt.datetime(2023, 1, 1)
    # Made-up history of supplier 1: six installments paid 5 days late, three paid 100 days late.
    delays = [5] * 6 + [100] * 3
    frames = t.as_dict() | {
        "charges": spark.createDataFrame([(900, 100, 1, 1, 1, "X", 1, None, day, None, None, D("1"), D("1"))], t.charges.schema),
        "installments": spark.createDataFrame([(i, 900, i, day, D(10), D(0)) for i in range(9)], t.installments.schema),
        "payments": spark.createDataFrame(
            [(i, 100, 1, 6, 1, "P", i, day + dt.timedelta(days=d), None, None, 1, 0) for i, d in enumerate(delays)], t.payments.schema
        ),
        "payment_lines": spark.createDataFrame([(i, i, i, D(10), None) for i in range(9)], t.payment_lines.schema),
    }
    as_of = dt.datetime(2024, 6, 30)
    due = {1: as_of + dt.timedelta(days=10), 2: as_of - dt.timedelta(days=50), 3: as_of - dt.timedelta(days=400)}
    balances = spark.createDataFrame([(i, 1, d, D(1)) for i, d in due.items()], "installment_id long, supplier_id long, due_date timestamp_ntz, open decimal(18,2)")
    got = {r.installment_id: r for r in models.payment_date_forecast(balances, t.__class__(**frames), 100, as_of).collect()}
    assert {i: r.expected_delay_days for i, r in got.items()} == {1: 5, 2: 100, 3: 400}
    assert got[1].forecast_date == dt.date(2024, 7, 15)
    assert got[2].forecast_date == dt.date(2024, 8, 19)
    assert got[3].forecast_date == dt.date(2024, 7, 1)


def test_anomaly_flags_an_injected_outlier(spark):
    t = golden_tables(spark)
    # Made-up charges for the test: ten ordinary invoices of one supplier and one huge one.
    charges = spark.createDataFrame(
        [(900 + i, 100, 1, 1, 1, "X", i, None, dt.datetime(2024, 1, 1), None, None, D("1"), D("1")) for i in range(11)],
        t.charges.schema,
    )
    installments = spark.createDataFrame(
        [(9000 + i, 900 + i, 1, dt.datetime(2024, 2, 1), D(100 + i) if i < 10 else D(100000), D(0)) for i in range(11)],
        t.installments.schema,
    )
    bigger = t.__class__(**{**t.as_dict(), "charges": t.charges.unionByName(charges), "installments": t.installments.unionByName(installments)})
    flagged = {r.charge_id for r in models.charge_amount_anomalies(bigger).collect()}
    assert 910 in flagged
    assert not flagged & set(range(900, 910))


def test_approximate_distinct_within_five_percent(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    approx = approximate.approx_distinct_suppliers_by_month(t)
    exact = t.charges.groupBy("company_id", F.trunc(F.col("doc_date").cast("date"), "month").alias("month")).agg(
        F.countDistinct("supplier_id").alias("exact")
    )
    rows = approx.join(exact, ["company_id", "month"], "full").collect()
    assert rows and all(abs(r.approx_suppliers - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_rank_bound(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    lines = payment_behaviour.matched_lines(t, same_company=True).where(F.col("due_date").isNotNull())
    got = {r.company_id: r for r in approximate.approx_payment_delay_quantiles(lines).collect()}
    delays = {}
    for r in lines.select("pay_company_id", "delay").collect():
        delays.setdefault(r.pay_company_id, []).append(r.delay)
    for company, values in delays.items():
        values.sort()
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            low = values[max(0, int(-(-(q - 0.01) * n // 1)) - 1)]
            high = values[min(n - 1, int(-(-(q + 0.01) * n // 1)) - 1)]
            assert low <= got[company][name] <= high
