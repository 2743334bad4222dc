"""Patterns in how payments are made: how long they take, bursts, and circles between suppliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.cycles import strongly_connected
from payables.functions.money import AMOUNT, nz
from payables.operators.movements import valid_payments
from payables.sources.tables import Tables


def time_to_pay_curve(balances: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of installments still unpaid after each number of days past due.

    An installment that is not paid in full counts as at risk for as long as it
    has been observed (the Kaplan-Meier estimate).  Payments are summed per
    installment and day first, so no installment has more rows than days.
    """
    due = F.col("due_date").cast("date")
    usable = balances.where((F.col("value") > 0) & (due <= F.lit(as_of.date()))).select("installment_id", "value", due.alias("due_day"))
    daily = payments.where("installment_id IS NOT NULL").groupBy("installment_id", F.col("effective_date").cast("date").alias("day")).agg(
        F.sum(nz(F.col("amount"))).alias("paid")
    )
    so_far = Window.partitionBy("installment_id").orderBy("day")
    sums = daily.withColumn("paid", F.sum("paid").over(so_far)).join(usable.select("installment_id", "value"), "installment_id")
    settled = sums.where("paid >= value").groupBy("installment_id").agg(F.min("day").alias("paid_day"))
    times = usable.join(settled, "installment_id", "left").select(
        F.greatest(F.datediff(F.coalesce("paid_day", F.lit(as_of.date())), "due_day"), F.lit(0)).alias("days"),
        F.col("paid_day").isNotNull().cast("long").alias("paid"),
    )
    # One row per number of days: small whatever the number of installments.
    per_day = times.groupBy("days").agg(F.count("*").alias("ended"), F.sum("paid").alias("paid"))
    at_least = Window.orderBy(F.desc("days"))
    curve = per_day.withColumn("at_risk", F.sum("ended").over(at_least)).where("paid > 0")
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.orderBy("days"))
    return curve.select("days", "at_risk", "paid", share.alias("unpaid_share"))


def payment_bursts(t: Tables, gap_days: int = 3) -> DataFrame:
    """Runs of two or more payments to a supplier, each at most ``gap_days`` after the one before.

    Payments are first summed by day; the runs are session windows over the days.
    """
    totals = t.payment_lines.groupBy("payment_id").agg(F.sum(nz(F.col("paid_local"))).cast(AMOUNT).alias("paid"))
    headers = valid_payments(t.payments).where("company_id IS NOT NULL AND supplier_id IS NOT NULL AND doc_date IS NOT NULL")
    days = headers.join(totals, "payment_id").groupBy("company_id", "supplier_id", F.col("doc_date").cast("date").alias("day")).agg(
        F.count("*").alias("payments"), F.sum("paid").alias("paid"), F.max("paid").alias("largest")
    )
    # The hour keeps a day exactly at the end of the gap inside, and the next one outside.
    run = F.session_window(F.col("day").cast("timestamp_ntz"), f"{24 * gap_days + 1} hours")
    runs = days.groupBy("company_id", "supplier_id", run).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("payments").alias("payments"),
        F.sum("paid").cast(AMOUNT).alias("paid_total"),
        F.max("largest").cast(AMOUNT).alias("largest"),
    )
    return runs.where("payments >= 2").drop("session_window")


def cross_payment_cycles(cross_payments: DataFrame) -> DataFrame:
    """Suppliers that reach each other over payments made in one's name for the other's installments."""
    links = cross_payments.select("payment_supplier_id", "charge_supplier_id")
    groups = strongly_connected(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("supplier_id"), F.col("component").alias("group_id"), "group_size")
