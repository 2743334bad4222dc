"""How and when suppliers are paid: delays, terms, cycle times, activity.

These analyses look at all dates, not one cutoff.  "Matched lines" are the
distinct lines of valid payments whose installment exists, joined to that
installment and its charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.dates import days_between, month_start
from payables.functions.money import AMOUNT, converted, local_factor, nz
from payables.operators.movements import valid_payments, valued_installments
from payables.sources.tables import Tables


def matched_lines(t: Tables, company_id: int | None = None, same_company: bool = False) -> DataFrame:
    """Lines of valid payments joined to the installment and charge they name.

    With ``company_id`` both the payment and the charge belong to that
    company; with ``same_company`` they belong to the same one.  Columns are
    prefixed ``pay_`` (payment header) and ``chg_`` (charge header).
    """
    pays = valid_payments(t.payments)
    charges = t.charges
    if company_id is not None:
        pays = pays.where(F.col("company_id") == company_id)
        charges = charges.where(F.col("company_id") == company_id)
    pays = pays.select(
        "payment_id",
        F.col("company_id").alias("pay_company_id"),
        F.col("supplier_id").alias("pay_supplier_id"),
        F.col("currency_id").alias("pay_currency_id"),
        F.col("doc_date").alias("pay_date"),
    )
    charges = charges.select(
        "charge_id",
        F.col("company_id").alias("chg_company_id"),
        F.col("supplier_id").alias("chg_supplier_id"),
        F.col("currency_id").alias("chg_currency_id"),
        F.col("doc_date").alias("chg_date"),
    )
    installments = t.installments.select("installment_id", "charge_id", "due_date").join(charges, "charge_id")
    lines = t.payment_lines.where(F.col("installment_id").isNotNull()).join(pays, "payment_id")
    rows = lines.join(installments, "installment_id")
    if same_company:
        rows = rows.where(F.col("pay_company_id") == F.col("chg_company_id"))
    return rows.withColumn("delay", days_between(F.col("due_date"), F.col("pay_date")))


def payment_delay_by_supplier(lines: DataFrame) -> DataFrame:
    """Per charge supplier: lines, amount paid and the amount-weighted delay in days."""
    rows = lines.where(F.col("due_date").isNotNull() & F.col("paid_local").isNotNull())
    weighted = F.sum(F.col("paid_local").cast("double") * F.col("delay"))
    total = F.sum("paid_local")
    return rows.groupBy(F.col("chg_supplier_id").alias("supplier_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        total.cast(AMOUNT).alias("paid_local_total"),
        F.when(total == 0, None).otherwise(weighted / total.cast("double")).alias("weighted_delay_days"),
    )


def late_payment_lines(lines: DataFrame) -> DataFrame:
    """Lines that paid after the due date, with how many days late."""
    return lines.where(F.col("delay") > 0).select(
        "line_id", "payment_id", "installment_id", F.col("delay").alias("days_late"), F.col("paid_local").cast(AMOUNT)
    )


def payment_terms_profile(t: Tables, company_id: int) -> DataFrame:
    """Per supplier: count, exact median and maximum of granted terms in days.

    Equal terms are counted first; the median is where the counts, in order of
    the term, reach the middle.
    """
    charges = t.charges.where(F.col("company_id") == company_id).select("charge_id", "supplier_id", "doc_date")
    rows = charges.join(t.installments, "charge_id").where(
        F.col("due_date").isNotNull() & F.col("doc_date").isNotNull()
    )
    rows = rows.withColumn("term", days_between(F.col("doc_date"), F.col("due_date")))
    counts = rows.groupBy("supplier_id", "term").agg(F.count(F.lit(1)).alias("n"))
    supplier = Window.partitionBy("supplier_id")
    counts = counts.withColumn("reached", F.sum("n").over(supplier.orderBy("term"))).withColumn("all", F.sum("n").over(supplier))
    lower = F.min(F.when(F.col("reached") * 2 >= F.col("all"), F.col("term")))
    upper = F.min(F.when(F.col("reached") * 2 > F.col("all"), F.col("term")))
    return counts.groupBy("supplier_id").agg(
        F.sum("n").alias("installments"), ((lower + upper) / 2).alias("median_term_days"), F.max("term").alias("max_term_days")
    )


def payment_cycle_times(t: Tables, company_id: int) -> DataFrame:
    """Fully paid charges with the days from the document date to the last payment."""
    # Dealt out again after the join, so that the installments of one charge are summed in many tasks.
    valued = valued_installments(t, company_id).repartition("installment_id")
    charge_value = valued.groupBy("charge_id", "supplier_id", "doc_date").agg(
        F.sum("amount_local").cast(AMOUNT).alias("value"),
        F.count(F.when(F.col("amount_local").isNull(), F.lit(1))).alias("_nulls"),
    ).where(F.col("_nulls") == 0)
    lines = matched_lines(t, company_id)
    paid = lines.groupBy("charge_id").agg(
        F.sum(nz(F.col("paid_local"))).cast(AMOUNT).alias("paid"), F.max("pay_date").alias("last_payment")
    )
    rows = charge_value.join(paid, "charge_id").where((F.col("value") > 0) & (F.col("paid") >= F.col("value")))
    return rows.select(
        "charge_id",
        "supplier_id",
        "value",
        "paid",
        days_between(F.col("doc_date"), F.col("last_payment")).alias("cycle_days"),
    )


def vat_by_month(t: Tables) -> DataFrame:
    """VAT in local currency per company and month of the charge date."""
    companies = t.companies.select("company_id", "local_currency_id")
    rows = t.charges.join(F.broadcast(companies), "company_id", "left").join(t.installments, "charge_id")
    factor = local_factor(F.col("currency_id"), F.col("local_currency_id"), F.col("exchange_rate"), F.col("foreign_rate"))
    # Dealt out again after the join, so that the installments of one charge are summed in many tasks.
    rows = rows.withColumn("vat_local", converted(F.col("vat"), factor)).repartition("installment_id")
    return rows.groupBy("company_id", month_start(F.col("doc_date")).alias("month")).agg(
        F.countDistinct("charge_id").alias("charges"),
        F.coalesce(F.sum("vat_local"), F.lit(0)).cast(AMOUNT).alias("vat_local"),
    )


def period_activity(t: Tables) -> DataFrame:
    """Per company and month: charges issued, valid payments and their amount."""
    zero = F.lit(0).cast(AMOUNT)
    charges = t.charges.select(
        "company_id",
        month_start(F.col("doc_date")).alias("month"),
        F.lit(1).alias("charges"),
        F.lit(0).alias("payments"),
        zero.alias("paid_local"),
    )
    paid = t.payment_lines.groupBy("payment_id").agg(F.sum(nz(F.col("paid_local"))).alias("paid_local"))
    payments = valid_payments(t.payments).join(paid, "payment_id", "left").select(
        "company_id",
        month_start(F.col("doc_date")).alias("month"),
        F.lit(0).alias("charges"),
        F.lit(1).alias("payments"),
        nz(F.col("paid_local")).alias("paid_local"),
    )
    return (
        charges.unionByName(payments)
        .groupBy("company_id", "month")
        .agg(
            F.sum("charges").cast("bigint").alias("charges"),
            F.sum("payments").cast("bigint").alias("payments"),
            F.sum("paid_local").cast(AMOUNT).alias("paid_local"),
        )
    )
