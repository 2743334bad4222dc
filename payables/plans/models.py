"""Predictive and anomaly analyses over payment history.

Features are built with DataFrame aggregates and windows; the model is
Spark ML's logistic regression, trained and applied on the cluster.
History features are "as of" a period start and use only rows dated before
it: an installment's lateness is known once 30 days have passed after its
due date, so only installments whose due date + 30 days precedes the period
feed that period's features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.dates import days_between, ts_lit
from payables.functions.money import AMOUNT
from payables.functions.storage import WorkingTables
from payables.operators.movements import valid_payments, valued_installments
from payables.sources.tables import Tables

LATE_DAYS = 30
#: Share of late installments assumed for a supplier without history, and how many installments it weighs.
PRIOR_RATE = 0.3
PRIOR_WEIGHT = 5.0
#: Days after the due date at which a forecast looks anew at who was still unpaid.
AGE_STEPS = (0, 15, 30, 60, 90, 180, 365, 730)


def first_payments(t: Tables) -> DataFrame:
    """Per paid installment, its earliest valid payment date (any company's payment)."""
    pays = valid_payments(t.payments).select("payment_id", F.col("doc_date").alias("pay_date"))
    lines = t.payment_lines.where(F.col("installment_id").isNotNull()).select("payment_id", "installment_id")
    return lines.join(pays, "payment_id").groupBy("installment_id").agg(F.min("pay_date").alias("first_paid"))


def _period(ts: F.Column) -> F.Column:
    """Half-year index: 2 x year + (0 for January-June, 1 for July-December)."""
    return F.year(ts) * 2 + F.when(F.month(ts) >= 7, 1).otherwise(0)


def installment_features(t: Tables, company_id: int) -> DataFrame:
    """Company installments with labels and leak-free supplier history features.

    ``missed`` is 1 when no valid payment came within 30 days after the due
    date, which is known at ``deadline``; ``late`` is the same for installments
    that were paid at some time, and NULL for the others.  History for an
    installment comes from its supplier's installments whose deadline was
    before the start of the installment's half-year.
    """
    inst = valued_installments(t, company_id, gated=False).where(F.col("due_date").isNotNull())
    inst = inst.select("installment_id", "supplier_id", "due_date").join(first_payments(t), "installment_id", "left")
    inst = (
        inst.withColumn("deadline", F.col("due_date") + F.expr(f"INTERVAL {LATE_DAYS} DAYS"))
        .withColumn("missed", F.coalesce(F.col("first_paid") > F.col("deadline"), F.lit(True)).cast("int"))
        .withColumn("late", F.when(F.col("first_paid").isNotNull(), F.col("missed")))
        .withColumn("period", _period(F.col("due_date")))
    )
    # Written once: history and features look at it three times.
    inst = WorkingTables(t.charges.sparkSession, "installment-features").save(inst, "installments")
    known = inst.select(
        "supplier_id",
        (_period(F.col("deadline")) + 1).alias("period"),
        F.lit(1).alias("n"),
        "missed",
        days_between(F.col("due_date"), F.least("first_paid", "deadline")).alias("delay"),
    )
    # Periods to score have a row as well, so that each installment finds its history by equality.
    asked = inst.select("supplier_id", "period", F.lit(0).alias("n"), F.lit(0).alias("missed"), F.lit(0.0).alias("delay"))
    sums = [F.sum(c).alias(c) for c in ("n", "missed", "delay")]
    upto = Window.partitionBy("supplier_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    history = known.unionByName(asked).groupBy("supplier_id", "period").agg(*sums).select(
        "supplier_id", "period", *(F.sum(c).over(upto).alias(f"hist_{c}") for c in ("n", "missed", "delay"))
    )
    n = F.coalesce(F.col("hist_n"), F.lit(0)).cast("double")
    prior = F.lit(PRIOR_RATE * PRIOR_WEIGHT)
    return inst.join(history, ["supplier_id", "period"], "left").select(
        "installment_id",
        "supplier_id",
        "due_date",
        "deadline",
        "missed",
        "late",
        ((F.coalesce("hist_missed", F.lit(0)) + prior) / (n + F.lit(PRIOR_WEIGHT))).alias("f_late_rate"),
        (F.coalesce("hist_delay", F.lit(0.0)) / F.greatest(n, F.lit(1.0))).alias("f_mean_delay"),
        F.log1p(n).alias("f_history"),
    )


# Supplier history only: every input is known before the scored period
# starts, so scoring uses no row dated inside it (not even the charge).
FEATURES = ["f_late_rate", "f_mean_delay", "f_history"]


def late_payment_risk(
    t: Tables, company_id: int, score_from: dt.datetime, score_to: dt.datetime
) -> DataFrame:
    """Probability that each installment due in [score_from, score_to) is paid > 30 days late.

    Installments without any valid payment are left out, as it is not known how late they will be.
    Trains on the installments whose deadline passed before ``score_from``, so
    no payment after that date is looked at.
    """
    # Written once: scaling, fitting and scoring each read the features.
    feats = WorkingTables(t.charges.sparkSession, "late-payment-risk").save(installment_features(t, company_id), "features")
    train = feats.where(F.col("deadline") < ts_lit(score_from))
    score = feats.where((F.col("due_date") >= ts_lit(score_from)) & (F.col("due_date") < ts_lit(score_to)))
    score = score.where(F.col("late").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="missed", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train.withColumn("missed", F.col("missed").cast("double")))
    scored = model.transform(score)
    return scored.select("installment_id", vector_to_array("probability")[1].alias("late_probability"))


def payment_date_forecast(balances: DataFrame, t: Tables, company_id: int, as_of: dt.datetime) -> DataFrame:
    """Expected payment date of each open installment at the cutoff.

    The expected delay is the approximate median delay between due date and
    first payment of the supplier's installments that were paid before the
    cutoff and were still unpaid when as late as this one is now, in the steps
    of :data:`AGE_STEPS`.  Without any, those of the whole company count, and
    then the installment's own age.  The forecast is the due date plus that
    delay, never before the day after the cutoff.
    """

    def steps_passed(days: F.Column) -> F.Column:
        return sum(F.when(days > step, 1).otherwise(0) for step in AGE_STEPS)

    paid = (
        valued_installments(t, company_id, gated=False)
        .select("installment_id", "supplier_id", "due_date")
        .join(first_payments(t), "installment_id")
        .where((F.col("first_paid") <= ts_lit(as_of)) & F.col("due_date").isNotNull())
        .withColumn("delay", days_between(F.col("due_date"), F.col("first_paid")))
        .select("supplier_id", "delay", F.explode(F.sequence(F.lit(0), steps_passed(F.col("delay")))).alias("step"))
    )
    median = F.percentile_approx("delay", 0.5, 1000)
    per_supplier = paid.groupBy("supplier_id", "step").agg(median.alias("supplier_delay"))
    overall = paid.groupBy("step").agg(median.alias("overall_delay"))
    age = F.coalesce(days_between(F.col("due_date"), ts_lit(as_of)), F.lit(0.0))
    open_ = balances.where(F.col("open") > 0).select("installment_id", "supplier_id", "due_date", "open", steps_passed(age).alias("step"))
    rows = (
        open_.join(per_supplier, ["supplier_id", "step"], "left")
        .join(F.broadcast(overall), "step", "left")
        .withColumn("expected_delay_days", F.coalesce("supplier_delay", "overall_delay", F.greatest(age, F.lit(0.0))))
    )
    base = F.coalesce(F.col("due_date"), ts_lit(as_of))
    expected = F.date_add(base.cast("date"), F.round(F.col("expected_delay_days")).cast("int"))
    earliest = F.date_add(F.lit(as_of.date()), 1)
    return rows.select(
        "installment_id",
        "supplier_id",
        "due_date",
        "open",
        "expected_delay_days",
        F.greatest(expected, earliest).alias("forecast_date"),
    )


def charge_amount_anomalies(t: Tables, threshold: float = 3.5, min_group: int = 5) -> DataFrame:
    """Charges whose total is unusual for their company, supplier and document type.

    Amounts are in the company's own currency.  A charge with an installment of
    unknown amount is not judged.

    Uses the modified z-score ``0.6745 x (x - median) / MAD`` with the
    group's approximate median and median absolute deviation; groups with
    fewer than ``min_group`` charges or no spread are not judged.
    """
    # Dealt out again after the join, so that the installments of one charge are summed in many tasks.
    valued = valued_installments(t, None).repartition("installment_id")
    charges = valued.groupBy("charge_id", "company_id", "supplier_id", "doc_type_id").agg(
        F.when(F.count("amount_local") == F.count("*"), F.sum("amount_local")).cast(AMOUNT).alias("amount")
    ).where(F.col("amount").isNotNull())
    key = ["company_id", "supplier_id", "doc_type_id"]
    x = F.col("amount").cast("double")
    medians = charges.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_charges"), F.percentile_approx(x, 0.5, 10000).alias("group_median")
    )
    dev = charges.join(medians, key).withColumn("abs_dev", F.abs(x - F.col("group_median")))
    mads = dev.groupBy(*key).agg(F.percentile_approx("abs_dev", 0.5, 10000).alias("mad"))
    scored = dev.join(mads, key).where((F.col("group_charges") >= min_group) & (F.col("mad") > 0))
    scored = scored.withColumn("robust_z", F.lit(0.6745) * (x - F.col("group_median")) / F.col("mad"))
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "charge_id", "company_id", "supplier_id", "doc_type_id", "amount", "group_charges", "group_median", "robust_z"
    )
