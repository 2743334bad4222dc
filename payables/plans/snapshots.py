"""Ledger snapshots kept as tables, and aging totals at every month end.

``merge_ledger_snapshot`` maintains a ledger table across cutoffs with an
upsert that also deletes rows absent from the newer cutoff; each merge
writes a new version folder, so a failed merge leaves the previous version
intact and a repeated merge of the same cutoff changes nothing.

``month_end_aging_totals`` computes the aging totals of every month end in
one pass instead of running one report per cutoff.  Every contribution to a
report group (an installment, a matched payment line, a debit line) changes
at two month ends at most: when it enters, and when it falls due or stops.
Groups go by two hashes of their labels, so that no label is shuffled.
Summing the changes per group and month, then accumulating over months, gives every group's
state at every month end; a group's contribution to the totals then
changes only at its own change months.  All work is linear in the input,
and a hot group collapses to at most one row per month before any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payables.functions.dates import month_ends
from payables.functions.money import AMOUNT, nz
from payables.functions.storage import WorkingTables, exists, names_in
from payables.operators.aging import REPORT_KEY
from payables.operators.movements import LEDGER_COLUMNS, charge_movements, payment_movements
from payables.params import Params
from payables.sources.tables import Tables

SNAPSHOT_KEY = ["kind", "document_id", "installment_id", "line_id"]


def ledger_with_line_ids(t: Tables, p: Params) -> DataFrame:
    """The ledger rows with ``line_id`` (NULL on charge rows), keyed by movement."""
    charges = charge_movements(t, p).select(*LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("line_id"))
    payments = payment_movements(t, p).select(*LEDGER_COLUMNS, "line_id")
    return charges.unionByName(payments)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of a snapshot table; the folder may be in any store that Spark reads."""
    return sorted(int(name[2:]) for name in names_in(spark, root) if name.startswith("v=") and exists(spark, f"{root}/{name}/_SUCCESS"))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version of a snapshot table, or None."""
    versions = _versions(spark, root)
    return spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None


def merge_ledger_snapshot(spark: SparkSession, root: str, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Upsert ``ledger`` (the rows at ``as_of``) into the table under ``root``.

    Rows of the new ledger are inserted or take their new values; rows no
    longer present are deleted; ``first_seen`` keeps the earliest cutoff at
    which a row was present.  Keys are matched null-safely.
    """
    current = read_snapshot(spark, root)
    new = ledger.withColumn("_as_of", F.lit(as_of))
    if current is None:
        merged = new.withColumn("first_seen", F.col("_as_of"))
    else:
        seen = current.select(*[F.col(k).alias(f"_old_{k}") for k in SNAPSHOT_KEY], F.col("first_seen").alias("_old_first"))
        cond = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in SNAPSHOT_KEY]
        merged = new.join(seen, cond, "left").withColumn(
            "first_seen", F.least(F.coalesce("_old_first", "_as_of"), F.col("_as_of"))
        )
    merged = merged.select(*LEDGER_COLUMNS, "line_id", "first_seen")
    versions = _versions(spark, root)
    target = f"{root}/v={versions[-1] + 1 if versions else 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- month-end totals


def month_index(ts: F.Column, first: dt.date, strict: bool) -> F.Column:
    """Index of the first month end at 00:00 that is >= ``ts`` (``>`` when ``strict``).

    Month 0 is the month of ``first``; the cutoff of month ``m`` is its last
    day at 00:00.
    """
    months = (F.year(ts) - first.year) * 12 + (F.month(ts) - first.month)
    last_day = F.last_day(ts.cast("date")).cast("timestamp_ntz")
    after = (ts >= last_day) if strict else (ts > last_day)
    return (months + F.when(after, 1).otherwise(0)).cast("int")


_GROUP = ["group_1", "group_2"]
_MEASURES = ["balance", "nonnull", "debit", "overdue", "upcoming"]
_TOTALS = ["documents", "overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"]


def _group_columns(prefix: str = "") -> list[F.Column]:
    """128 bits that stand for the report group of a row; NULL labels differ from any text."""
    labels = [part for k in REPORT_KEY for part in (F.col(k), F.col(k).isNull())]
    return [F.xxhash64(*labels).alias(f"{prefix}group_1"), F.xxhash64(*reversed(labels)).alias(f"{prefix}group_2")]


def _change(prefix: str, month: F.Column, **measures: F.Column) -> F.Column:
    """Change of a group's measures at a month; none where ``month`` is NULL."""
    zero = {c: F.lit(0).cast("long" if c == "nonnull" else AMOUNT) for c in _MEASURES}
    values = [(measures[c].cast("long" if c == "nonnull" else AMOUNT) if c in measures else zero[c]).alias(c) for c in _MEASURES]
    return F.struct(*[F.col(f"{prefix}{g}").alias(g) for g in _GROUP], month.cast("int").alias("m"), *values)


def _value_changes(prefix: str, start: F.Column, value: F.Column, nonnull: F.Column) -> list[F.Column]:
    """Changes by a value that enters at ``start`` and goes from upcoming to overdue at ``m_due``."""
    aged = F.when(F.col("v").isNotNull() & F.col("m_due").isNotNull(), value).otherwise(F.lit(0))
    late = F.coalesce(F.col("m_due") <= start, F.lit(False))
    return [
        _change(
            prefix, start, balance=value, nonnull=nonnull, overdue=F.when(late, aged).otherwise(F.lit(0)), upcoming=F.when(late, F.lit(0)).otherwise(aged)
        ),
        _change(prefix, F.when(F.col("m_due") > start, F.col("m_due")), overdue=aged, upcoming=-aged),
    ]


def _written_charges(t: Tables, p: Params, last: dt.date) -> DataFrame:
    """What the month ends up to ``last`` need of each installment, worked out and written once."""
    horizon = p.with_(as_of=dt.datetime.combine(month_ends(last, last)[-1], dt.time()))
    rows = charge_movements(t, horizon).select(*_group_columns("c_"), "installment_id", "effective_date", "due_date", "amount")
    return WorkingTables(t.charges.sparkSession, "month-ends").save(rows, "charges")


def _group_changes(charges: DataFrame, payments: DataFrame, first: dt.date, n: int) -> DataFrame:
    """Changes of each report group's measures per month, from 0 to ``n - 1``."""
    entry = F.greatest(month_index(F.col("effective_date"), first, strict=False), F.lit(0))
    due = F.when(F.col("due_date").isNotNull(), month_index(F.col("due_date"), first, strict=True))
    c = charges.select("c_group_1", "c_group_2", "installment_id", F.col("amount").alias("v"), entry.alias("m_c"), due.alias("m_due"))
    lines = payments.select(*_group_columns("p_"), "installment_id", nz(F.col("amount")).alias("a"), entry.alias("m_p"))
    named = lines.where(F.col("installment_id").isNotNull()).join(c, "installment_id", "left")
    advances = lines.where(F.col("installment_id").isNull())

    # Lines naming an installment outside the ledger are debits until it enters
    # (forever if it never does); advances are debits from their payment on.
    is_debit = F.col("m_c").isNull() | (F.col("m_p") < F.col("m_c"))
    one, paid = F.lit(1), -F.col("a")
    debit = [
        _change("p_", F.when(is_debit, F.col("m_p")), nonnull=one, debit=paid),
        _change("p_", F.when(is_debit, F.col("m_c")), nonnull=-one, debit=-paid),
    ]
    both = F.when(F.col("m_c").isNotNull(), F.greatest("m_p", "m_c"))
    charged = c.select(F.inline(F.array(*_value_changes("c_", F.col("m_c"), nz(F.col("v")), F.col("v").isNotNull()))))
    settled = named.unionByName(advances, allowMissingColumns=True).select(F.inline(F.array(*_value_changes("c_", both, paid, F.lit(0)), *debit)))
    return charged.unionByName(settled).where(F.col("m") < n).groupBy(*_GROUP, "m").agg(*[F.sum(c).alias(c) for c in _MEASURES])


def month_end_total_changes(t: Tables, p: Params, first: dt.date, last: dt.date, charges: DataFrame | None = None) -> DataFrame:
    """How the totals of the aging report change at each month end; the first has all from before.

    At most one row per month end, with ``as_of`` and the columns of
    :func:`month_end_aging_totals`.  ``charges`` are those already written for ``last``.
    """
    ends = month_ends(first, last)
    horizon = p.with_(as_of=dt.datetime.combine(ends[-1], dt.time()))
    charges = _written_charges(t, p, last) if charges is None else charges
    deltas = _group_changes(charges, payment_movements(t, horizon), first, len(ends))

    group = Window.partitionBy(*_GROUP).orderBy("m")
    upto = group.rowsBetween(Window.unboundedPreceding, 0)
    state = deltas.select(*_GROUP, "m", *[F.sum(c).over(upto).alias(c) for c in _MEASURES])
    net = F.col("balance") + F.col("debit")
    included = (F.col("nonnull") > 0) & (net != 0)
    shown = [F.lit(1), F.col("overdue"), F.col("upcoming"), F.col("balance"), F.col("debit"), net]
    contributions = state.select(*_GROUP, "m", *[F.when(included, value).otherwise(F.lit(0)).alias(c) for c, value in zip(_TOTALS, shown)])
    changes = contributions.select("m", *[(F.col(c) - F.coalesce(F.lag(c).over(group), F.lit(0))).alias(c) for c in _TOTALS])
    as_of = F.last_day(F.add_months(F.lit(first), F.col("m"))).alias("as_of")
    return changes.groupBy("m").agg(*[F.sum(c).alias(c) for c in _TOTALS]).select(as_of, *_TOTALS)


def month_end_aging_totals(source: Tables | DataFrame, p: Params, first: dt.date, last: dt.date) -> DataFrame:
    """Aging report totals at every month end from ``first`` to ``last``.

    Columns: as_of, documents (report rows), overdue_total, upcoming_total,
    balance, unapplied_debit, net_balance, equal to summing the aging
    report run at each month end (company, currency and basis from ``p``;
    only the document basis is supported).  ``source`` may also be the
    :func:`month_end_total_changes` of a span that includes this one.
    """
    changes = source if isinstance(source, DataFrame) else month_end_total_changes(source, p, first, last)
    calendar = changes.sparkSession.createDataFrame([(d,) for d in month_ends(first, last)], "as_of date")
    upto = calendar.join(F.broadcast(changes.withColumnRenamed("as_of", "_changed")), F.col("_changed") <= F.col("as_of"), "left")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if c == "documents" else AMOUNT).alias(c) for c in _TOTALS]
    return upto.groupBy("as_of").agg(*sums)


def charged_in_window(charges: DataFrame, first: dt.date, last: dt.date, days: int = 90) -> DataFrame:
    """Per month end, the non-NULL amounts of ``charges`` dated in the last ``days`` days up to it."""
    ends = month_ends(first, last)
    n = len(ends)
    rows = charges.where(F.col("amount").isNotNull())
    shifted = F.col("effective_date") + F.expr(f"INTERVAL {days} DAYS")
    spans = rows.select(
        F.greatest(month_index(F.col("effective_date"), first, strict=False), F.lit(0)).alias("start"),
        month_index(shifted, first, strict=False).alias("end"),
        "amount",
    ).where((F.col("start") < F.col("end")) & (F.col("start") < n))
    deltas = spans.select(F.col("start").alias("m"), "amount").unionByName(
        spans.where(F.col("end") < n).select(F.col("end").alias("m"), (-F.col("amount")).alias("amount"))
    )
    per_month = deltas.groupBy("m").agg(F.sum("amount").alias("amount"))
    calendar = charges.sparkSession.createDataFrame([(i, d) for i, d in enumerate(ends)], "m int, as_of date")
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(F.broadcast(per_month), "m", "left").select(
        "as_of", F.sum(F.coalesce("amount", F.lit(0))).over(running).cast(AMOUNT).alias("charged_90d")
    )


def dpo_monthly(t: Tables, p: Params, first: dt.date, last: dt.date) -> DataFrame:
    """Days payable outstanding at each month end: open payables / last-90-day charges x 90."""
    charges = _written_charges(t, p, last)
    changes = month_end_total_changes(t, p, first, last, charges)
    totals = month_end_aging_totals(changes, p, first, last).select("as_of", F.col("net_balance").alias("open_payables"))
    charged = charged_in_window(charges, first, last, 90)
    out = totals.join(charged, "as_of")
    dpo = F.when(F.col("charged_90d") == 0, None).otherwise(
        F.col("open_payables").cast("double") / F.col("charged_90d").cast("double") * 90.0
    )
    return out.select("as_of", "open_payables", "charged_90d", dpo.alias("dpo"))


def write_monthly_snapshots(
    t: Tables, p: Params, root: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Store month-end totals as one ``as_of=<date>`` folder per cutoff and return them.

    A cutoff is complete once its folder is marked so.  Only missing ones are
    computed: the changes of all in one pass over the tables, and from these the
    totals, a year at a time, so that a stop keeps the years before it.
    """
    spark = t.charges.sparkSession

    def folder(day: dt.date) -> str:
        return f"{root}/as_of={day.isoformat()}"

    ends = month_ends(first, last)
    missing = [d for d in ends if not exists(spark, f"{folder(d)}/_SUCCESS")]
    changes = month_end_total_changes(t, p, missing[0], missing[-1]).persist() if missing else None
    for year in sorted({d.year for d in missing}):
        own = [d for d in missing if d.year == year]
        totals = month_end_aging_totals(changes, p, own[0], own[-1]).persist()
        for day in own:
            totals.where(F.col("as_of") == F.lit(day)).drop("as_of").coalesce(1).write.mode("overwrite").parquet(folder(day))
        totals.unpersist()
    if missing:
        changes.unpersist()
    stored = spark.read.option("basePath", root).parquet(*map(folder, ends))
    return stored.select(
        F.col("as_of").cast("date"), "documents", "overdue_total", "upcoming_total", "balance", "unapplied_debit", "net_balance"
    )
