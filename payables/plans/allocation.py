"""First-in-first-out allocation of unassigned advances to open installments.

Per supplier, open installments (oldest due first) and advances (oldest
first) are laid end to end on a running-amount axis.  Installment ``k``
covers ``[I(k-1), I(k))`` and advance ``j`` covers ``[A(j-1), A(j))``; FIFO
gives advance ``j`` to installment ``k`` exactly the length of their
overlap.  Instead of pairing every advance with every installment, the
start points of both sequences are merged into one sorted sequence: each
stretch between consecutive start points lies in exactly one advance and
one installment, found as the latest advance and latest installment
started at or before it.  Work is linear in the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.money import AMOUNT


def fifo_allocation(installments: DataFrame, advances: DataFrame) -> DataFrame:
    """Allocate advances to installments per supplier.

    ``installments``: supplier_id, installment_id, due_date, open (> 0).
    ``advances``: supplier_id, document_id, effective_date, amount (> 0).
    Returns supplier_id, document_id, installment_id, allocated (> 0).
    """
    inst_order = Window.partitionBy("supplier_id").orderBy(
        F.col("due_date").asc_nulls_last(), F.col("installment_id").asc_nulls_last()
    )
    adv_order = Window.partitionBy("supplier_id").orderBy(
        F.col("effective_date").asc_nulls_last(), F.col("document_id").asc_nulls_last()
    )
    inst = installments.withColumn("_end", F.sum("open").over(inst_order.rowsBetween(Window.unboundedPreceding, 0)))
    adv = advances.withColumn("_end", F.sum("amount").over(adv_order.rowsBetween(Window.unboundedPreceding, 0)))
    inst_pts = inst.select(
        "supplier_id",
        (F.col("_end") - F.col("open")).alias("pos"),
        F.col("installment_id").alias("inst"),
        F.lit(None).cast("bigint").alias("adv"),
    )
    adv_pts = adv.select(
        "supplier_id",
        (F.col("_end") - F.col("amount")).alias("pos"),
        F.lit(None).cast("bigint").alias("inst"),
        F.col("document_id").alias("adv"),
    )
    limits = (
        inst.groupBy("supplier_id").agg(F.max("_end").alias("inst_total"))
        .join(adv.groupBy("supplier_id").agg(F.max("_end").alias("adv_total")), "supplier_id")
        .select("supplier_id", F.least("inst_total", "adv_total").alias("limit"))
    )
    points = inst_pts.unionByName(adv_pts).join(limits, "supplier_id")
    seq = Window.partitionBy("supplier_id").orderBy("pos", F.col("inst").asc_nulls_first(), F.col("adv").asc_nulls_first())
    upto = seq.rowsBetween(Window.unboundedPreceding, 0)
    segments = points.select(
        "supplier_id",
        "pos",
        F.last("inst", ignorenulls=True).over(upto).alias("installment_id"),
        F.last("adv", ignorenulls=True).over(upto).alias("document_id"),
        F.least(F.coalesce(F.lead("pos").over(seq), F.col("limit")), F.col("limit")).alias("next_pos"),
    )
    return (
        segments.where(F.col("installment_id").isNotNull() & F.col("document_id").isNotNull() & (F.col("next_pos") > F.col("pos")))
        .groupBy("supplier_id", "document_id", "installment_id")
        .agg(F.sum(F.col("next_pos") - F.col("pos")).cast(AMOUNT).alias("allocated"))
        .where(F.col("allocated") > 0)
    )
