"""Checks of supplier invoices against each other: mistyped numbers, exchange rates, double payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.dates import month_start
from payables.functions.money import AMOUNT, nz
from payables.operators.movements import valid_payments
from payables.plans.audits import repeated_invoice_detection
from payables.sources.tables import Tables

_SAME_INVOICE = ["company_id", "supplier_id", "currency_id", "amount"]


def charge_totals(t: Tables) -> DataFrame:
    """``(charge_id, amount)``: principal and VAT of all installments, for charges where none is missing."""
    value = F.col("principal") + F.col("vat")
    totals = t.installments.where("charge_id IS NOT NULL").groupBy("charge_id").agg(
        F.sum(value).cast(AMOUNT).alias("amount"), F.count(F.when(value.isNull(), F.lit(1))).alias("missing")
    )
    return totals.where("missing = 0").drop("missing")


def _one_slip(one: str, other: str) -> F.Column:
    """Whether two texts of digits differ by one digit replaced, added or missing, or by two neighbours swapped."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(one) - 1),
        lambda i: F.concat(
            F.substring(F.col(one), F.lit(1), i - 1), F.substring(F.col(one), i + 1, F.lit(1)),
            F.substring(F.col(one), i, F.lit(1)), F.substring(F.col(one), i + 2, F.length(one)),
        ) == F.col(other),
    )
    return (F.levenshtein(one, other) == 1) | ((F.length(one) > 1) & (F.length(one) == F.length(other)) & swapped)


def invoice_number_typos(t: Tables) -> DataFrame:
    """Pairs of charges of one company, supplier, currency and amount whose numbers differ by one slip.

    Two numbers one slip apart become equal when at most one digit is left out
    of each, so numbers are joined by what remains of them.  Only a few dozen
    different numbers can share such a remainder.  Charges that repeat one
    number count once in that search and come back at its end.
    """
    charges = t.charges.where("company_id IS NOT NULL AND supplier_id IS NOT NULL AND currency_id IS NOT NULL AND number >= 0")
    rows = charges.join(charge_totals(t), "charge_id").where("amount != 0").select("charge_id", *_SAME_INVOICE, "number", "doc_date")
    digits = F.col("number").cast("string")
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(digits)), lambda i: F.concat(F.substring(digits, F.lit(1), i - 1), F.substring(digits, i + 1, F.length(digits)))
    )
    numbers = rows.select(*_SAME_INVOICE, "number").distinct()
    keyed = numbers.select("*", F.explode(F.array_distinct(F.concat(F.array(digits), shorter))).alias("rest"))
    others = keyed.withColumnRenamed("number", "other_number")
    pairs = keyed.join(others, [*_SAME_INVOICE, "rest"]).where("number < other_number").select(*_SAME_INVOICE, "number", "other_number").distinct()
    texts = pairs.withColumns({"_one": digits, "_other": F.col("other_number").cast("string")})
    slips = texts.where(_one_slip("_one", "_other")).drop("_one", "_other")
    first = rows.withColumnsRenamed({"charge_id": "a", "doc_date": "a_date"})
    second = rows.withColumnsRenamed({"charge_id": "b", "doc_date": "b_date", "number": "other_number"})
    found = slips.join(first, [*_SAME_INVOICE, "number"]).join(second, [*_SAME_INVOICE, "other_number"])
    in_order = F.col("a") < F.col("b")
    return found.select(
        F.least("a", "b").alias("charge_id"),
        F.greatest("a", "b").alias("other_charge_id"),
        "company_id",
        "supplier_id",
        F.when(in_order, F.col("number")).otherwise(F.col("other_number")).alias("number"),
        F.when(in_order, F.col("other_number")).otherwise(F.col("number")).alias("other_number"),
        "amount",
        F.abs(F.datediff("a_date", "b_date")).alias("days_apart"),
    )


def charge_rate_check(t: Tables) -> DataFrame:
    """Each foreign-currency charge's exchange rate and the one that its company used last before it.

    Each moment at which a company has charges gets the rate of the latest
    earlier one.  The search runs within months; a month's first moments take the
    last rate of the months before.  A company with most of the charges so spans
    many tasks.
    """
    dated = t.charges.where("company_id IS NOT NULL AND doc_date IS NOT NULL").withColumn("month", month_start(F.col("doc_date")))
    rated = F.when(F.col("exchange_rate").isNotNull(), F.struct("charge_id", "exchange_rate"))
    moments = dated.groupBy("company_id", "month", "doc_date").agg(F.max(rated).getField("exchange_rate").alias("rate"))
    earlier = Window.partitionBy("company_id", "month").orderBy("doc_date").rowsBetween(Window.unboundedPreceding, -1)
    months = moments.groupBy("company_id", "month").agg(F.max(F.when(F.col("rate").isNotNull(), F.struct("doc_date", "rate"))).getField("rate").alias("last_rate"))
    before = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("company_id", "month", F.last("last_rate", ignorenulls=True).over(before).alias("carried"))
    previous = moments.withColumn("in_month", F.last("rate", ignorenulls=True).over(earlier)).join(carried, ["company_id", "month"])
    previous = previous.select("company_id", "doc_date", F.coalesce("in_month", "carried").alias("previous_rate"))
    companies = F.broadcast(t.companies.select("company_id", "local_currency_id"))
    foreign = t.charges.join(companies, "company_id").where(~F.coalesce(F.col("currency_id") == F.col("local_currency_id"), F.lit(False)))
    rates = foreign.select("charge_id", "company_id", "doc_date", "exchange_rate").join(previous, ["company_id", "doc_date"], "left")
    change = F.when(F.col("previous_rate") != 0, F.col("exchange_rate").cast("double") / F.col("previous_rate").cast("double") - 1)
    return rates.select("charge_id", "company_id", "doc_date", "exchange_rate", "previous_rate", change.alias("change"))


def double_paid_invoices(t: Tables) -> DataFrame:
    """Invoices entered more than once of which two or more entries were paid, with what to claim back.

    Payments of any date and supplier count, as long as they are the invoice's company's own.
    """
    invoice = ["company_id", "supplier_id", "series_key", "number"]
    entries = repeated_invoice_detection(t).where("company_id IS NOT NULL").select(*invoice, F.explode("charge_ids").alias("charge_id"))
    installments = t.installments.select("installment_id", "charge_id").join(entries.select("charge_id", "company_id"), "charge_id")
    payments = valid_payments(t.payments).select("payment_id", F.col("company_id").alias("payer_id"))
    lines = t.payment_lines.select("payment_id", "installment_id", nz(F.col("paid_local")).alias("paid")).join(installments, "installment_id")
    paid = lines.join(payments, "payment_id").where("payer_id = company_id").groupBy("charge_id").agg(F.sum("paid").cast(AMOUNT).alias("paid"))
    groups = entries.join(paid.where("paid > 0"), "charge_id").groupBy(*invoice).agg(
        F.array_sort(F.collect_list("charge_id")).alias("charge_ids"),
        F.sum("paid").cast(AMOUNT).alias("paid_total"),
        (F.sum("paid") - F.max("paid")).cast(AMOUNT).alias("reclaimable"),
    )
    return groups.where(F.size("charge_ids") >= 2)
