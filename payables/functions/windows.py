"""Running totals and ranks that stay distributed when one key is huge.

A window partitioned by supplier sends all of a supplier's rows to one task,
and a window with no partition sends everything there.  These helpers cut the
order into buckets, work inside each bucket, and add the totals of the buckets
before it.  The bucket of a row depends on the row's own values alone, so it is
the same however often and wherever a plan computes it, and rows that tie always
share a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets into which :func:`descending_rank` cuts the values.
RANK_BUCKETS = 64


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key up to this one, peers included.

    ``bucket`` must never fall along ``order``, NULLs counting as lowest, and be
    equal for rows that tie: the month of a leading date, for example.
    """
    return running_totals(df, keys, order, {value: out}, bucket)


def running_totals(df: DataFrame, keys: list[str], order: list[Column], outs: dict[str, str], bucket: Column) -> DataFrame:
    """Like :func:`running_total` for several values, each with the name of its sum, in the same shuffles."""
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_bucket").agg(*[F.sum(value).alias(f"_total_{out}") for value, out in outs.items()])
    offsets = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_bucket").alias("_of"),
        *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in outs.values()],
    )
    same = F.col("_bucket").eqNullSafe(F.col("_of"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    joined = rows.select("*", *[F.sum(value).over(local).alias(f"_local_{out}") for value, out in outs.items()]).join(offsets, same)
    sums = [(F.col(f"_local_{out}") + F.col(f"_offset_{out}")).cast(df.schema[value].dataType).alias(out) for value, out in outs.items()]
    return joined.select(*df.columns, *sums)


def descending_rank(df: DataFrame, value: str, rank_out: str, running_out: str) -> DataFrame:
    """Rank rows by ``value`` descending (ties share the rank, gaps follow, NULLs last) over all rows,
    with ``running_out`` the sum of ``value`` over rows ranked at or before this one.

    Quantiles of the values are computed once and become constants of the plan.
    """
    shares = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    bounds = sorted(set(df.agg(F.percentile_approx(value, shares)).first()[0] or []))
    above = F.lit(0)
    for bound in bounds:
        above += (F.col(value) < F.lit(bound)).cast("int")
    rows = df.withColumn("_bucket", F.coalesce(above, F.lit(len(bounds) + 1)))
    local = Window.partitionBy("_bucket").orderBy(F.col(value).desc_nulls_last())
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col("_bucket").alias("_of")).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    offsets = totals.select(
        "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"), F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")
    )
    ranked = rows.withColumn("_rank", F.rank().over(local)).withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    return ranked.join(F.broadcast(offsets), F.col("_bucket") == F.col("_of")).select(
        *df.columns, (F.col("_rank") + F.col("_n_before")).cast("int").alias(rank_out), (F.col("_local") + F.col("_s_before")).alias(running_out)
    )
