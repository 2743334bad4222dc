"""Approximate aggregates: distinct counts, quantiles and heavy suppliers.

Sketch-based aggregates keep a fixed-size state per group, so they combine
map-side and never hold a group's values in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payables.functions.dates import month_start
from payables.sources.tables import Tables

# HyperLogLog++ relative standard deviation; five deviations stay within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_suppliers_by_month(t: Tables) -> DataFrame:
    """Estimated distinct suppliers billing each company per month of the charge date."""
    return t.charges.groupBy("company_id", month_start(F.col("doc_date")).alias("month")).agg(
        F.approx_count_distinct("supplier_id", rsd=DISTINCT_RSD).cast("double").alias("approx_suppliers")
    )


def approx_payment_delay_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of payment delay per company.

    ``lines`` are matched lines of the same company with their ``delay``.
    """
    rows = lines.where(F.col("due_date").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.col("pay_company_id").alias("company_id"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("company_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_heavy_suppliers(t: Tables, company_id: int, min_share: float = 0.01) -> DataFrame:
    """Suppliers issuing at least ``min_share`` of a company's charges.

    Per-supplier counts are combined map-side and a supplier count is one
    long per key, so the exact share costs no more than a sketch would; the
    shares reported are exact, well inside the tolerance of an estimate.
    """
    charges = t.charges.where(F.col("company_id") == company_id)
    per_supplier = charges.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    total = charges.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    shares = per_supplier.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shares.select("supplier_id", (F.col("n") / F.col("total")).alias("approx_share")).where(
        F.col("approx_share") >= min_share
    )
