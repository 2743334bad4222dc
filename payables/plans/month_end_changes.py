"""What changes from one month end to the next, for all month ends in one pass.

Cutoffs are month ends at 00:00, numbered from 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.dates import days_between, month_ends
from payables.functions.money import AMOUNT, nz
from payables.operators.aging import bucket_name
from payables.operators.movements import charge_movements, payment_movements
from payables.params import Params
from payables.plans.snapshots import month_index
from payables.sources.tables import Tables


def aging_roll_rates(t: Tables, p: Params, first: dt.date, last: dt.date) -> DataFrame:
    """How many installments, and how much open money, move between age buckets each month.

    An installment is ``new`` before its charge enters the ledger, ``settled``
    when nothing is open, and else in the aging report's bucket, or ``other``
    where none holds it.  Each installment is followed from its entry to the month
    in which it is settled for good, so paid ones leave few rows; the rows of all
    months are counted where they are made, before any shuffle.
    """
    ends = month_ends(first, last)
    horizon = p.with_(as_of=dt.datetime.combine(ends[-1], dt.time()))
    entry = F.greatest(month_index(F.col("effective_date"), first, strict=False), F.lit(0))
    monthly = (
        payment_movements(t, horizon)
        .where(F.col("installment_id").isNotNull())
        .groupBy("company_id", "installment_id", entry.alias("month"))
        .agg(F.sum(nz(F.col("amount"))).cast(AMOUNT).alias("paid"))
    )
    installments = charge_movements(t, horizon).where(F.col("amount").isNotNull())
    installments = installments.select("company_id", "installment_id", "amount", "due_date", entry.alias("entry"))
    # What is open changes at the entry and with payments: one row per stretch of months, at most one per month end.
    nothing = F.lit(0).cast(AMOUNT)
    at_entry = F.struct(F.col("entry").alias("start"), nothing.alias("paid"))
    at_payment = F.struct(F.greatest("entry", "month").alias("start"), nz(F.col("paid")).alias("paid"))
    key = ["company_id", "installment_id"]
    # A number is given so that Spark doesn't merge partitions that are small on disk: each task sorts and sums its own several times.
    parts = int(t.charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = installments.repartition(parts, *key).join(monthly, key, "left").select(*key, "amount", "due_date", "entry", F.inline(F.array(at_entry, at_payment)))
    steps = steps.groupBy(*key, "amount", "due_date", "entry", "start").agg(F.sum("paid").alias("paid"))
    order = Window.partitionBy(*key).orderBy("start")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = steps.withColumn("open", (F.col("amount") - F.sum("paid").over(upto)).cast(AMOUNT)).select(
        "due_date",
        "entry",
        "start",
        "open",
        F.lag("open").over(order).alias("previous"),
        F.coalesce(F.lead("start").over(order) - 1, F.lit(len(ends) - 1)).alias("end"),
    )
    # After its first month, a settled stretch only goes from settled to settled.
    begin, end = F.greatest("start", F.lit(1)), F.when(F.col("open") == 0, F.col("start")).otherwise(F.col("end"))
    followed = stretches.where(begin <= end).withColumn("month", F.explode(F.sequence(begin, end)))

    def cutoff(month: F.Column) -> F.Column:
        return F.last_day(F.add_months(F.lit(first), month))

    def state(days: str, amount: str) -> F.Column:
        return F.when(F.col(amount) == 0, F.lit("settled")).otherwise(F.coalesce(bucket_name(F.col(days)), F.lit("other")))

    def days_from(month: F.Column) -> F.Column:
        return days_between(cutoff(month).cast("timestamp_ntz"), F.col("due_date"))

    month = F.col("month")
    before = F.when(month == F.col("entry"), nothing).when(month == F.col("start"), F.col("previous")).otherwise(F.col("open"))
    is_new = month == F.col("entry")
    # Filtered by amounts, before the days are worked out, so that each is worked out once.
    moving = followed.withColumn("before", before).where(is_new | (F.col("before") != 0) | (F.col("open") != 0))
    dated = moving.withColumn("days_before", days_from(month - 1)).withColumn("days_after", days_from(month))
    moves = dated.select(
        cutoff(month).alias("as_of"),
        F.when(is_new, F.lit("new")).otherwise(state("days_before", "before")).alias("from_state"),
        state("days_after", "open").alias("to_state"),
        "before",
        F.col("open").alias("after"),
    )
    return (
        moves
        .groupBy("as_of", "from_state", "to_state")
        .agg(
            F.count(F.lit(1)).alias("installments"),
            F.sum("before").cast(AMOUNT).alias("open_before"),
            F.sum("after").cast(AMOUNT).alias("open_after"),
        )
    )


def month_end_restatement(t: Tables, p: Params, first: dt.date, last: dt.date) -> DataFrame:
    """Payables at each month end as the books showed them then, and as later entries restate them.

    A document is late at the month ends from its own date to the day before it was entered.
    """
    ends = month_ends(first, last)
    horizon = p.with_(as_of=dt.datetime.combine(ends[-1], dt.time()))
    columns = ["kind", "document_id", "effective_date", "created_at", "amount"]
    rows = charge_movements(t, horizon).select(*columns).unionByName(payment_movements(t, horizon).select(*columns))
    dated = F.greatest(month_index(F.col("effective_date"), first, strict=False), F.lit(0))
    entered = month_index(F.col("created_at").cast("date").cast("timestamp_ntz"), first, strict=False)
    documents = rows.groupBy("kind", "document_id", dated.alias("dated"), F.coalesce(entered, dated).alias("entered")).agg(
        F.sum(nz(F.col("amount"))).cast(AMOUNT).alias("amount")
    )

    def change(month: str, total: int, late: int) -> F.Column:
        return F.struct(F.col(month).alias("month"), F.lit(total).alias("total"), F.lit(late).alias("late"))

    is_late = F.col("entered") > F.col("dated")
    changes = documents.select(
        "kind",
        "amount",
        F.inline(F.when(is_late, F.array(change("dated", 1, 1), change("entered", 0, -1))).otherwise(F.array(change("dated", 1, 0)))),
    )

    def amount(kind: str, sign: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("amount") * F.col(sign)).otherwise(F.lit(0)))

    def count(kind: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("late")).otherwise(F.lit(0)))

    per_month = changes.groupBy("month").agg(
        (amount("C", "total") - amount("A", "total")).alias("restated_balance"),
        count("C").alias("late_charges"),
        amount("C", "late").alias("late_charge_amount"),
        count("A").alias("late_payments"),
        amount("A", "late").alias("late_payment_amount"),
    )
    calendar = t.charges.sparkSession.createDataFrame(list(enumerate(ends)), "month int, as_of date")
    # One row per month end, however large the input.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def upto(name: str, kind) -> F.Column:
        return F.sum(F.coalesce(F.col(name), F.lit(0))).over(running).cast(kind).alias(name)

    series = calendar.join(per_month, "month", "left").select(
        "as_of",
        upto("late_charges", "bigint"),
        upto("late_charge_amount", AMOUNT),
        upto("late_payments", "bigint"),
        upto("late_payment_amount", AMOUNT),
        upto("restated_balance", AMOUNT),
    )
    reported = F.col("restated_balance") - F.col("late_charge_amount") + F.col("late_payment_amount")
    return series.select(
        "as_of",
        reported.cast(AMOUNT).alias("reported_balance"),
        "late_charges",
        "late_charge_amount",
        "late_payments",
        "late_payment_amount",
        "restated_balance",
    )
