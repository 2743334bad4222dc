"""Months in which the usual amount of a supplier's charges moves to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.money import AMOUNT
from payables.functions.storage import WorkingTables
from payables.functions.windows import running_totals
from payables.operators.movements import valued_installments
from payables.sources.tables import Tables

#: Months on either side of a month that are compared.
SIDE_MONTHS = 6
#: Charges that either side must have.
LEAST_CHARGES = 6
#: Share of pairs from which the later charges count as higher; as lower, from its counterpart down.
SHIFT_SHARE = 0.875


def charge_values(t: Tables, company_id: int) -> DataFrame:
    """``(charge_id, supplier_id, doc_date, value)`` of a company's charges with a value above zero."""
    # Dealt out by installment, so that the installments of one charge are summed in many tasks.
    valued = valued_installments(t, company_id).repartition("installment_id")
    sums = valued.groupBy("charge_id", "supplier_id", "doc_date").agg(
        F.sum("amount_local").cast(AMOUNT).alias("value"), F.count(F.when(F.col("amount_local").isNull(), F.lit(1))).alias("missing")
    )
    return sums.where("missing = 0 AND value > 0").drop("missing")


def _sides(charges: DataFrame) -> DataFrame:
    """How many charges of each value lie before and after each month of a supplier, with running counts in order of value."""
    month = F.year("doc_date") * 12 + F.month("doc_date") - 1
    moved = F.explode(F.sequence(F.lit(1 - SIDE_MONTHS), F.lit(SIDE_MONTHS))).alias("moved")
    placed = charges.where("supplier_id IS NOT NULL AND doc_date IS NOT NULL").select("supplier_id", month.alias("own_month"), "value", moved)
    counts = placed.groupBy("supplier_id", (F.col("own_month") + F.col("moved")).alias("at"), "value").agg(
        F.count(F.when(F.col("moved") > 0, F.lit(1))).alias("before"), F.count(F.when(F.col("moved") <= 0, F.lit(1))).alias("after")
    )
    # Buckets of values, so that a supplier with very many charges spans many tasks.
    bucket = F.floor(F.log2(F.col("value").cast("double")) * 4)
    so_far = {side: f"{side}_so_far" for side in ("before", "after")}
    return running_totals(counts, ["supplier_id", "at"], [F.col("value")], so_far, bucket)


def _median(side: str) -> F.Column:
    """The middle value of a side, or the mean of the middle two, from its running counts."""
    so_far, total = F.col(f"{side}_so_far"), F.col(f"n_{side}")
    lower = F.min(F.when(so_far * 2 >= total, F.col("value")))
    upper = F.min(F.when(so_far * 2 > total, F.col("value")))
    return (lower.cast("double") + upper.cast("double")) / 2


def supplier_amount_shifts(t: Tables, company_id: int) -> DataFrame:
    """Months from which on a supplier's charges are clearly higher or lower than before.

    ``higher_share`` is the share of pairs of an earlier and a later charge in
    which the later one is higher, equal ones counting half.  Of shifts in one
    direction less than :data:`SIDE_MONTHS` months apart the strongest stays, or
    the first of equals.
    """
    # Written once, as the totals and the comparison both read the counts.
    counts = WorkingTables(t.charges.sparkSession, "amount-shifts").save(_sides(charge_values(t, company_id)), "counts")
    totals = counts.groupBy("supplier_id", "at").agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    totals = totals.where((F.col("n_before") >= LEAST_CHARGES) & (F.col("n_after") >= LEAST_CHARGES))
    higher = F.sum(F.col("after") * (2 * F.col("before_so_far") - F.col("before")))
    compared = counts.join(totals, ["supplier_id", "at"]).groupBy("supplier_id", "at", "n_before", "n_after").agg(
        higher.alias("halves"), _median("before").alias("median_before"), _median("after").alias("median_after")
    )
    share = F.col("halves") / (2 * F.col("n_before") * F.col("n_after"))
    shifts = compared.withColumn("higher_share", share).where((F.col("higher_share") >= SHIFT_SHARE) | (F.col("higher_share") <= 1 - SHIFT_SHARE))
    # Whole numbers over one denominator would not fit; shares of equal pairs are equal doubles.
    strength = F.struct(F.abs(F.col("higher_share") - 0.5).alias("strength"), (-F.col("at")).alias("first"))
    near = Window.partitionBy("supplier_id", F.col("higher_share") > 0.5).orderBy("at").rangeBetween(1 - SIDE_MONTHS, SIDE_MONTHS - 1)
    kept = shifts.withColumn("own", strength).withColumn("best", F.max("own").over(near)).where("own = best")
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return kept.select("supplier_id", month.alias("month"), "higher_share", "median_before", "median_after")
